"""Extract CSV records from downloaded bytes, the only step with no built-in Spark reader.

Values are emitted as strings. Casting and validation happen downstream in Spark expressions.
"""

import csv
import io
import json
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa

from meteospark.schema import CSV_HEADERS, READING_COLUMNS, REQUIRED_HEADERS

# Ordered by severity: a download gets the first status that applies to any part of it.
STATUSES = ("unreadable", "missing_column", "bad_record", "ok")
UNREADABLE, MISSING_COLUMN, BAD_RECORD, OK = range(len(STATUSES))

TEXT_COLUMNS = (*READING_COLUMNS, "other_cells")
RECORD_SCHEMA = "finding INT, member STRING, record_no BIGINT, " + ", ".join(
    f"{c} STRING" for c in TEXT_COLUMNS
)

_ARROW_FIELDS = (
    pa.field("finding", pa.int32()),
    pa.field("member", pa.string()),
    pa.field("record_no", pa.int64()),
    *(pa.field(name, pa.string()) for name in TEXT_COLUMNS),
)
_ROWS_PER_BATCH = 10_000
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack_batches(
    batches: Iterator[pa.RecordBatch], keep_other_cells: bool
) -> Iterator[pa.RecordBatch]:
    """Explode ``file_bytes`` into ``RECORD_SCHEMA`` rows, repeating the other columns on each row.

    Each download yields one row per record, plus at least one status-only row.
    Archives are decompressed as a stream, so memory use does not grow with their uncompressed size.
    """
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        rows = (
            (index, *row)
            for index, content in enumerate(batch.column("file_bytes"))
            for row in _iter_download_rows(content.as_py(), keep_other_cells)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            indexes, *columns = zip(*chunk)
            output_batch = batch.drop_columns(["file_bytes"]).take(pa.array(indexes))
            for field, values in zip(_ARROW_FIELDS, columns):
                output_batch = output_batch.append_column(
                    field, pa.array(values, field.type)
                )
            yield output_batch


def _make_status_row(status: int) -> tuple:
    return (status,) + (None,) * (len(_ARROW_FIELDS) - 1)


def _iter_download_rows(
    content: bytes | None, keep_other_cells: bool
) -> Iterator[tuple]:
    if content is None:
        yield _make_status_row(UNREADABLE)
        return
    try:
        for member, stream in _iter_csv_files(content):
            with io.TextIOWrapper(
                stream, encoding="utf-8-sig", newline=""
            ) as text_stream:
                yield from _iter_file_rows(member, text_stream, keep_other_cells)
                # Drain the stream: corruption later in the file takes precedence over an earlier parse error.
                while text_stream.read(1 << 20):
                    pass
    except _CORRUPT_FILE_ERRORS:
        yield _make_status_row(UNREADABLE)
    else:
        yield _make_status_row(OK)


def _iter_csv_files(content: bytes) -> Iterator[tuple[str, BinaryIO]]:
    if not content.startswith(b"PK"):
        yield "", io.BytesIO(content)
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        # For duplicate member names, use the last entry, as extracting the archive would.
        for member in dict.fromkeys(archive.namelist()):
            if member.endswith(".csv"):
                yield member, archive.open(member)


def _iter_file_rows(
    member: str, text_stream: io.TextIOBase, keep_other_cells: bool
) -> Iterator[tuple]:
    records = filter(None, csv.reader(text_stream, strict=True))
    header = []
    try:
        header = next(records, [])
        if not set(REQUIRED_HEADERS) <= set(header):
            yield _make_status_row(MISSING_COLUMN)
            return
        # A missing optional column maps to index -1, the None appended to each record.
        get_known_cells = itemgetter(
            *(header.index(name) if name in header else -1 for name in CSV_HEADERS)
        )
        extra_indexes = {
            name: header.index(name)
            for name in sorted(header)
            if keep_other_cells and name not in CSV_HEADERS
        }
        for record_no, cells in enumerate(records, 1):
            if len(cells) != len(header):
                yield _make_status_row(BAD_RECORD)
                return
            cells.append(None)
            other_cells = (
                json.dumps({name: cells[i] for name, i in extra_indexes.items()})
                if extra_indexes
                else None
            )
            yield OK, member, record_no, *get_known_cells(cells), other_cells
    except csv.Error:
        yield _make_status_row(BAD_RECORD if header else MISSING_COLUMN)
