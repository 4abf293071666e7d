"""Job settings and their defaults. The current time is configurable so that runs are reproducible."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import NamedTuple

FIRST_YEAR = 2019
FOCUS_PARTNER = "BR"
TOP_N = 20
SNAPSHOT_MONTHS = 12
DATA_SOURCE = "Monthly customs statistics (customs basis; exports include re-exports)"


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def format_utc_timestamp(timestamp: datetime) -> str:
    """Format a timestamp for publishing as ISO 8601 UTC with second precision. Naive datetimes are treated as UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc)
    return f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"


class TrainingStart(NamedTuple):
    """A candidate training start month and the number of observations in its shortest backtest fold."""

    month: str
    first_fold: int


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for forecast scope, candidate models and accuracy labels.

    The second training start excludes the 2020 downturn. A start is evaluated only for series long
    enough to provide `min_folds` backtest folds.
    """

    horizon: int = 6
    history_points: int = 36
    reliable_mape: float = 15.0
    starts: tuple[TrainingStart, ...] = (
        TrainingStart("2019-01", 49),
        TrainingStart("2021-01", 37),
    )
    ar_orders: tuple[int, ...] = (0, 1)
    min_folds: int = 7
    home_code: str = "CA"

    def __post_init__(self) -> None:
        if not 1 <= self.horizon <= 12:
            raise ValueError("horizon must be between 1 and 12 months")
        if not self.ar_orders or not set(self.ar_orders) <= {0, 1}:
            raise ValueError("ar_orders must hold 0, 1 or both")
        if not self.starts or any(start.first_fold < 18 for start in self.starts):
            raise ValueError(
                "every start needs folds of at least 18 points: differencing takes 13"
            )
        if self.min_folds < 1:
            raise ValueError("min_folds must be at least 1")


@dataclass(frozen=True)
class Settings:
    """Settings for the monthly update and each of its steps."""

    now: datetime = field(default_factory=utc_now)
    first_year: int = FIRST_YEAR
    reprocess_all: bool = False
    partner: str = FOCUS_PARTNER
    name_partners: bool = False
    top_n: int = TOP_N
    snapshot_months: int = SNAPSHOT_MONTHS
    data_source: str = DATA_SOURCE
    forecast: ForecastSettings = ForecastSettings()
