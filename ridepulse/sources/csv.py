"""CSV sources and exports under declared schemas.

Reading never infers types: the declared schema is applied, the header line
must name the declared columns in order (``enforceSchema`` off), and a
malformed record fails the read.  Values are not trimmed.  Timestamps are
ISO-8601 UTC text with microseconds; an empty unquoted field is null and a
quoted empty field is the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.sources.snapshots import Commit, VersionedTable
from ridepulse.sources.tables import SchemaMismatch

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
}

#: Rows after which a new file begins, as one task reads each file back.
ROWS_PER_FILE = 1_000_000

# An empty string is written as a quoted empty field, so it stays apart from null.
WRITE_OPTIONS = dict(CSV_OPTIONS, emptyValue='""')
# Spark's reader turns a quoted empty field into ``emptyValue`` and then into null
# when it equals ``nullValue``; reading it as a marker first keeps the two apart.
EMPTY_MARKER = "\u0000"
READ_OPTIONS = dict(CSV_OPTIONS, emptyValue=EMPTY_MARKER, enforceSchema="false", mode="FAILFAST")


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Map the empty-field marker of string columns back to the empty string."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(F.col(f.name) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header under ``schema``; a header that does not match fails.

    A field may hold line breaks, so one task reads each file.  Where none does,
    ``multi_line=False`` lets many tasks share a large file.
    """
    options = dict(READ_OPTIONS, multiLine=str(multi_line).lower())
    return restore_empty_strings(spark.read.schema(schema).options(**options).csv(path))


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as CSV files with one header line each into a new folder."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def export_csv(spark: SparkSession, df: DataFrame, export_root: str) -> tuple[Commit, DataFrame]:
    """Publish ``df`` as the current CSV export under ``export_root``.

    Each export is a new folder recorded in the export's commit log, so the
    newest export replaces the earlier one for readers without deleting it.
    Returns the commit and the rows read back from the written files.
    """
    table = VersionedTable(spark, export_root, df.schema, fmt="csv", csv_options=WRITE_OPTIONS)
    commit = table.write(df, kind="csv-export")
    reader = VersionedTable(spark, export_root, df.schema, fmt="csv", csv_options=READ_OPTIONS)
    return commit, restore_empty_strings(reader.read(commit))


def load_csv(table: VersionedTable, path: str, delivery: str | None = None, multi_line: bool = True) -> Commit:
    """Append the CSV files at ``path`` to ``table``, matching columns by their names in the header.

    All files have the same header.  A column that the table lacks raises
    :class:`~ridepulse.sources.tables.SchemaMismatch` before anything is written;
    one that the files lack becomes null.  The rows become visible in one step at the
    end: a load that fails raises and leaves the table as it was, so it can be
    repeated.  With the name of a ``delivery``, one loaded before isn't loaded again,
    also where the earlier run stopped only after its commit.
    """
    latest = table.latest()
    if latest and delivery is not None and f"delivery {delivery}" in latest.progress:
        return latest
    header = table.spark.read.options(header="true", sep=",", escape='"', multiLine="true").csv(path).columns
    types = {field.name: field for field in table.schema.fields}
    if unknown := [name for name in header if name not in types]:
        raise SchemaMismatch(f"{path}: the table has no column {', '.join(unknown)}")
    rows = read_csv(table.spark, path, T.StructType([types[name] for name in header]), multi_line)
    columns = [
        F.col(name) if name in header else F.lit(None).cast(field.dataType).alias(name) for name, field in types.items()
    ]
    return table.write(
        rows.select(*columns),
        latest.covered_start if latest else None,
        latest.covered_end if latest else None,
        "load",
        expect_version=latest.version if latest else 0,
        end_inclusive=latest.end_inclusive if latest else None,
        progress={f"delivery {delivery}": {}} if delivery is not None else None,
        append=True,
    )
