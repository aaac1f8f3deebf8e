"""Tests for reading CSV exports. All file contents, including the corrupt ones, are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from meteospark.schema import CSV_HEADERS, READING_COLUMNS
from meteospark.sources import downloads
from meteospark.sources.csv_files import read_exports
from meteospark.sources.tables import read_table
from tests.builders import make_csv_export, make_download, make_input_df, make_reading
from tests.compare import assert_tables_equal

READINGS = [
    make_reading("2024-01-01 00:00", note='a "quoted", \\ note\non two lines'),
    make_reading("2024-01-01 01:00", precip_type=" rain ", humidity=None),
    make_reading(None, temperature_c=-0.000012),
]
EXPECTED_ROWS = [tuple(row[name] for name in READING_COLUMNS) for row in READINGS]
VALID_CSV = make_csv_export(READINGS)
CSV_WITHOUT_DATE_COLUMN = make_csv_export(READINGS, list(CSV_HEADERS)[1:])


def test_read_exports_maps_columns_by_header_and_preserves_extra_columns(
    spark, tmp_path
):
    headers = ["Wind Bearing (deg.)", *reversed(CSV_HEADERS)]
    (tmp_path / "a.csv").write_bytes(
        make_csv_export([row | {headers[0]: "90"} for row in READINGS], headers)
    )
    exports_df = read_exports(spark, str(tmp_path))
    assert_tables_equal(exports_df.select(*READING_COLUMNS), EXPECTED_ROWS)
    assert {row[0] for row in exports_df.collect()} == {"90"}


def test_read_exports_numbers_rows_in_file_and_line_order(spark, tmp_path):
    for name, temperatures in {"b.csv": (3, 4), "a.csv": (1, 2)}.items():
        (tmp_path / name).write_bytes(
            make_csv_export(
                make_reading(None, temperature_c=value) for value in temperatures
            )
        )
    numbered_df = read_exports(
        spark, str(tmp_path), quoted_line_breaks=False, numbered=True
    )
    assert_tables_equal(
        numbered_df.select("row_seq", "temperature_c"), [(1, 1), (2, 2), (3, 3), (4, 4)]
    )


@pytest.mark.parametrize(
    "second_file",
    [
        make_csv_export([make_reading(None, humidity="wet")]),
        make_csv_export(READINGS, list(reversed(CSV_HEADERS))),
        VALID_CSV + b"1,2\n",
    ],
    ids=["bad number", "other header", "short record"],
)
def test_read_exports_fails_on_malformed_file(spark, tmp_path, second_file):
    (tmp_path / "a.csv").write_bytes(VALID_CSV)
    (tmp_path / "b.csv").write_bytes(second_file)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_exports(spark, str(tmp_path)).collect()


def test_large_download_with_malformed_last_record_is_rejected_entirely(spark):
    large_csv = make_csv_export(
        [make_reading("2024-01-01")] * 25_000 + [make_reading(None, note="x" * 200_000)]
    )
    unpacked = downloads.unpack(
        make_input_df(
            spark,
            "downloads",
            [make_download(large_csv), make_download(large_csv + b"cut,off")],
        )
    )
    agg_exprs = ("max(download_id)", "count(DISTINCT record_no)", "max(length(note))")
    assert_tables_equal(
        unpacked.accepted_records().selectExpr(*agg_exprs), [(1, 25_001, 200_000)]
    )
    assert_tables_equal(
        unpacked.rejected().select("download_id", "reason"), [(2, "bad_record")]
    )
