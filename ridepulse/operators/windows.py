"""Table operators for reporting windows.

These select the rows of any table whose time column lies in a span; the
bounds are literals, so the predicate reaches the Parquet scan (and prunes
date partitions when the table is partitioned by a column derived from time).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import reporting_windows as rw
from ridepulse.functions.time import Span, ts_lit


def select_window(df: DataFrame, ts_col: str, span: Span) -> DataFrame:
    """Rows of ``df`` whose ``ts_col`` lies in ``span``; all columns, repeats kept."""
    return df.where(span.contains(ts_col))


def select_with_grace(df: DataFrame, ts_col: str, as_of: datetime | str, offset_minutes: int = rw.IST_MINUTES) -> DataFrame:
    """The last complete local day plus the grace, with an ``in_grace`` flag."""
    span, day_end = rw.daily_backfill(as_of, offset_minutes)
    return select_window(df, ts_col, span).withColumn("in_grace", F.col(ts_col) >= ts_lit(day_end))
