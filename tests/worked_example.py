"""A synthetic CSV export and its manually calculated daily and monthly summaries."""

from datetime import date

from tests.compare import assert_tables_equal

# The first two rows differ only in their hour and are deduplicated, but both contribute to the
# January means used to impute missing values.
EXPORT_CSV = """\
Formatted Date,Precip Type,Temperature (C),Apparent Temperature (C),Humidity,Wind Speed (km/h),\
Visibility (km),Pressure (millibars),Summary
2006-01-01 00:30:00.000 +0100,snow,0,-2,0.5,0,10,1000,a
2006-01-01 01:30:00.000 +0100,snow,0,-2,0.5,0,10,1000,a
2006-01-01 02:30:00.000 +0100,rain,6,4,1.0,0,4,1006,a
2007-01-02 00:00:00.000 +0100,null,,1,0.75,5.4,NaN,1003,a
2006-07-01 00:00:00.000 +0200,rain,42,44,0.25,11.88,16,1010,b
2006-07-02 12:00:00.000 +0200,rain,40,40,0.25,120,16,1020,b
,rain,20,20,0.5,10,10,1000,c
"""
EXPECTED_DAILY = [
    (date(2006, 1, 1), 3, 1, 0.75, 0, 7, 1003, None),
    (date(2006, 7, 1), 42, 44, 0.25, 11.88, 16, 1010, "Light Air"),
    (date(2006, 7, 2), 40, 40, 0.25, 120, 16, 1020, "Violent Storm"),
    (date(2007, 1, 2), 2, 1, 0.75, 5.4, 8, 1003, "Calm"),
]
EXPECTED_MONTHLY = [
    (1, 8 / 3, 1, 0.75, 22 / 3, 1003, None),
    (7, 41, 42, 0.25, 16, 1015, "rain"),
]


def assert_published(spark, output_dir, expected_daily, expected_monthly):
    assert_tables_equal(
        spark.read.parquet(f"{output_dir}/daily_weather"), expected_daily
    )
    assert_tables_equal(
        spark.read.parquet(f"{output_dir}/monthly_weather"), expected_monthly
    )
