"""Batch seasonal forecasting, with model selection and confidence labels based on rolling-origin backtests."""
