"""Structured Streaming jobs that incrementally update tables and reports as files arrive.

Trade figures are revised years later, so these jobs do not use watermarks. State that grows with the data
is stored in partitioned tables instead of executor memory. Each job processes the available files and
returns; rerun it with the same job directory to process new ones.
"""
