"""Build and parse forecast documents, each holding one partner's three series forecasts as nested JSON."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    map_from_arrays,
    map_values,
    size,
    struct,
    to_json,
    transform,
)

from quayside.forecasting.series import SERIES_NAMES
from quayside.settings import ForecastSettings, format_utc_timestamp

EXPLANATIONS = {
    "method": "Seasonal ARIMA on log values, picked by rolling-origin backtest against a seasonal-naive baseline.",
    "assumptions": "A short-term projection that expects no shock to prices, exchange rates or policy.",
    "note": "The publisher revises recent months, so the latest figures may still change.",
}

FORECAST_FIELDS = ("forecast", "lower80", "upper80", "lower95", "upper95", "naive")
# Partial schema covering only the fields that are read back from a document.
DOCUMENT_SCHEMA = (
    "series map<string, struct<history: array<struct<month: string, actual: bigint>>, "
    f"forecast: array<struct<month: string, {', '.join(f'{name}: bigint' for name in FORECAST_FIELDS)}>>, "
    "meta: struct<confidence: string>>>, metadata struct<partner: string, generated_at: string>"
)


def get_latest_country_names(facts: DataFrame) -> DataFrame:
    """Return the latest non-null `country_name` per partner code, breaking ties by the name that sorts last."""
    named_facts = facts.filter(
        col("country_code").isNotNull() & col("country_name").isNotNull()
    )
    return named_facts.groupBy("country_code").agg(
        F.max(struct("date", "country_name")).country_name.alias("country_name")
    )


def documents(
    forecasts: DataFrame,
    now: datetime,
    settings: ForecastSettings,
    country_names: DataFrame | None = None,
) -> DataFrame:
    """Return one row per partner with a compact JSON `document`, preserving null fields.

    The partner is labelled with its name from `country_names` (see `get_latest_country_names`), or else its code.
    """
    partner_label = (
        col("country_code")
        if country_names is None
        else coalesce("country_name", "country_code")
    )
    entry = struct(
        array_position(lit(list(SERIES_NAMES)), col("series")).alias("place"),
        "series",
        struct(
            "history",
            transform("forecast", lambda step: step.dropFields("horizon")).alias(
                "forecast"
            ),
            "meta",
        ).alias("content"),
    )
    sorted_entries = array_sort(
        collect_list(entry), lambda a, b: (a["place"] - b["place"]).cast("int")
    )
    metadata = struct(
        lit(format_utc_timestamp(now)).alias("generated_at"),
        partner_label.alias("partner"),
        lit(settings.horizon).alias("horizon_months"),
        *(lit(text).alias(name) for name, text in EXPLANATIONS.items()),
    )
    payload = struct(
        map_from_arrays("entries.series", "entries.content").alias("series"),
        metadata.alias("metadata"),
    )
    partners = forecasts.groupBy("country_code").agg(sorted_entries.alias("entries"))
    if country_names is not None:
        partners = partners.join(country_names, "country_code", "left")
    return partners.select(
        "country_code",
        to_json(payload, {"ignoreNullFields": "false"}).alias("document"),
    )


def parse_document_points(json_docs: DataFrame) -> DataFrame:
    """Flatten the JSON `document` column into history and forecast points, one row per series and month."""
    series = json_docs.select(
        explode(from_json("document", DOCUMENT_SCHEMA)["series"]).alias(
            "series", "content"
        )
    )
    confidence = col("content.meta.confidence")
    history, forecast = (
        series.select(
            "series", lit(kind).alias("kind"), confidence, inline(f"content.{kind}")
        )
        for kind in ("history", "forecast")
    )
    points = history.unionByName(forecast, allowMissingColumns=True)
    return points.select(
        "series", "month", "kind", "actual", *FORECAST_FIELDS, "confidence"
    )


def count_document_points(json_docs: DataFrame) -> DataFrame:
    """Return each JSON `document` with its partner and its history and forecast point counts."""
    parsed = json_docs.withColumn("parsed", from_json("document", DOCUMENT_SCHEMA))
    counts = (
        size(flatten(map_values("parsed.series")[kind])).alias(f"{kind}_points")
        for kind in ("history", "forecast")
    )
    return parsed.select(
        col("parsed.metadata.partner").alias("country_code"), *counts, "document"
    )
