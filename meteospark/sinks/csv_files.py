"""CSV output for end users and for passing data between pipeline steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Multiline CSV files are not splittable and are read by a single task, so cap the rows per file.
FILE_ROWS = 250_000


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Overwrite the directory ``path`` with CSV files that have a header and empty fields for nulls.

    Strings are written verbatim, including whitespace. If ``order_by`` is given, rows are globally sorted
    when the files are read in file name order.
    """
    (df.orderBy(*order_by) if order_by else df).write.option(
        "maxRecordsPerFile", FILE_ROWS
    ).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
