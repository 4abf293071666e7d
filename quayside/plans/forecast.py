"""Forecast job: backtest, select, refit and label models, then publish the forecasts as JSON documents."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, url_encode

from quayside.forecasting.document import get_latest_country_names, documents
from quayside.forecasting.outlook import build_outlooks
from quayside.forecasting.series import build_partner_series, trim_partial_month
from quayside.operators.common import filter_facts
from quayside.operators.conform import conform_facts
from quayside.session import materialize
from quayside.settings import Settings
from quayside.sources.exports import write_text
from quayside.sources.files import HadoopFileSystem, write_files
from quayside.sources.tables import empty_table

log = logging.getLogger(__name__)


def publish_forecast(
    store: DataFrame | None, site_dir: str, settings: Settings
) -> str | None:
    """Write the configured partner's forecast document and return its path, or None if there is no store."""
    if store is None:
        log.warning("There is no store, so no forecast is published")
        return None
    path = f"{site_dir}/json/forecast.json"
    write_text(
        _build_documents(store, settings, settings.partner).select("document"), path
    )
    return path


def publish_all_forecasts(
    store: DataFrame | None, site_dir: str, settings: Settings
) -> str | None:
    """Write `forecast_<code>.json` for every partner to a new directory under `forecasts` and return its path.

    The `forecasts/current.json` pointer is updated last, replacing the previous set atomically. Readers never see
    documents from different runs, or a stale document for a partner that is no longer in the store.
    """
    if store is None:
        log.warning("There is no store, so no forecasts are published")
        return None
    version = f"{settings.now:%Y%m%d}-{uuid.uuid4().hex}"
    output_dir = f"{site_dir}/forecasts/{version}"
    name = concat(lit("forecast_"), url_encode("country_code"), lit(".json"))
    write_files(
        _build_documents(store, settings).select(
            name.alias("name"), col("document").alias("content")
        ),
        output_dir,
    )
    HadoopFileSystem(store.sparkSession).write_record(
        f"{site_dir}/forecasts/current.json", {"folder": version}
    )
    return output_dir


def read_documents(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the output of either publish job as text, one `document` per row."""
    if path is None:
        return empty_table(spark, "document string")
    return spark.read.text(path, wholetext=True).toDF("document")


def _build_documents(
    store: DataFrame, settings: Settings, partner: str | None = None
) -> DataFrame:
    facts = conform_facts(store)
    trimmed_series = materialize(
        trim_partial_month(build_partner_series(facts, partner))
    )
    country_names = (
        get_latest_country_names(filter_facts(facts, partner=partner))
        if settings.name_partners
        else None
    )
    return documents(
        build_outlooks(trimmed_series, settings.forecast),
        settings.now,
        settings.forecast,
        country_names,
    )
