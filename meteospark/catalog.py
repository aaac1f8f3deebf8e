"""Registry of queries and streaming jobs by name, for the CLI and notebooks."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from meteospark.streaming.conditions import LatestConditions, SeasonalAlerts
from meteospark.streaming.corrections import CorrectedDaily
from meteospark.streaming.landing import DownloadIngest, ReadingLanding
from meteospark.streaming.summaries import (
    LiveDailyWeather,
    LivePrecipMode,
    OnTimeHourly,
)
from meteospark.streaming.wind import GaleEpisodes, SlidingWind

Query = Callable[[SparkSession, str], DataFrame]

STREAMING_JOBS = {
    "downloads": DownloadIngest,
    "readings": ReadingLanding,
    "daily": LiveDailyWeather,
    "precip-mode": LivePrecipMode,
    "hourly": OnTimeHourly,
    "conditions": LatestConditions,
    "alerts": SeasonalAlerts,
    "sliding-wind": SlidingWind,
    "gales": GaleEpisodes,
    "corrected-daily": CorrectedDaily,
}

_PACKAGES = (
    "sources",
    "plans",
    "history",
    "quality",
    "climate",
    "models",
    "streaming",
    "steps",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"meteospark.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
