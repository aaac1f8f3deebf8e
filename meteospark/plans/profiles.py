"""Cleaning and validation profiles for the daily job."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from meteospark.functions.limits import SEASONAL_RANGES, SeasonalRanges
from meteospark.sources.downloads import ParsingRules


@dataclass(frozen=True)
class CleaningProfile:
    """Settings for cleaning readings and validating their summaries.

    Attributes:
        filled: The measures whose missing values are imputed.
        fill_by_month: Impute with the mean of the same month of year. Otherwise use the mean of
            all rows, including those without a valid timestamp.
        outliers_fatal: Block publishing if a day is a seasonal outlier, instead of reporting it.
        seasonal_ranges: The minimum and maximum plausible daily mean temperature for each month.
        timestamp_formats: Additional formats to accept: 'iso', or datetime patterns without a time zone.
        unreadable_input_fatal: Fail on an unparseable timestamp or download, instead of excluding it.
        first_offset_only: Treat timestamps as missing unless they have the first row's UTC offset.
        compare_unknown_columns: Include the unknown columns of downloaded files when deduplicating
            readings, instead of ignoring them.
        column_types: SQL types for extra columns, by header. These are then compared by value, not as text.
    """

    filled: tuple[str, ...]
    fill_by_month: bool
    outliers_fatal: bool
    seasonal_ranges: SeasonalRanges = field(
        default_factory=lambda: dict(SEASONAL_RANGES)
    )
    timestamp_formats: tuple[str, ...] = ()
    unreadable_input_fatal: bool = False
    first_offset_only: bool = False
    compare_unknown_columns: bool = False
    column_types: Mapping[str, str] = field(default_factory=dict)

    @property
    def cell_rules(self) -> ParsingRules:
        return ParsingRules(
            self.column_types, self.compare_unknown_columns, self.timestamp_formats
        )


STANDARD = CleaningProfile(
    filled=(
        "temperature_c",
        "humidity",
        "wind_speed_kmh",
        "visibility_km",
        "pressure_millibars",
    ),
    fill_by_month=True,
    outliers_fatal=False,
)

STRICT = CleaningProfile(
    filled=("temperature_c", "humidity", "wind_speed_kmh"),
    fill_by_month=False,
    outliers_fatal=True,
)
