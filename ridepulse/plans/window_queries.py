"""Reporting-window selections over the searches table.

Each query selects the searches of one local-time window computed from
``WINDOW_AS_OF``; the bounds become literals, so the predicate is pushed into
the Parquet scan.  Beside each is the SQL text of the same selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.functions import reporting_windows as rw
from ridepulse.functions.time import Span, utc
from ridepulse.operators.windows import select_window, select_with_grace
from ridepulse.plans import sqltext as q
from ridepulse.sources.tables import Sources

WINDOW_AS_OF = utc("2025-03-20 10:10:00")
BACKFILL_DATES = ("2025-03-01", "2025-03-03")


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Sources(spark, tables_dir).searches


def _sql(span: Span) -> str:
    return f"SELECT bap_sr_id, rider_id, created_at, estimated_distance FROM searches WHERE {q.within('created_at', span)}"


def window_yesterday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches of the local day before the current UTC date."""
    return select_window(_searches(spark, tables_dir), "created_at", rw.yesterday(WINDOW_AS_OF))


WINDOW_YESTERDAY_SQL = _sql(rw.yesterday(WINDOW_AS_OF))


def window_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches over an inclusive range of local dates."""
    return select_window(_searches(spark, tables_dir), "created_at", rw.date_range(*BACKFILL_DATES))


WINDOW_DATE_RANGE_SQL = _sql(rw.date_range(*BACKFILL_DATES))


def window_day_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches from the start of the local day up to now."""
    return select_window(_searches(spark, tables_dir), "created_at", rw.day_to_date(WINDOW_AS_OF))


WINDOW_DAY_TO_DATE_SQL = _sql(rw.day_to_date(WINDOW_AS_OF))


def window_previous_hour_ist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches of the last complete local hour at UTC+05:30."""
    return select_window(_searches(spark, tables_dir), "created_at", rw.previous_hour(WINDOW_AS_OF, rw.IST_MINUTES))


WINDOW_PREVIOUS_HOUR_IST_SQL = _sql(rw.previous_hour(WINDOW_AS_OF, rw.IST_MINUTES))


def window_previous_hour_cdt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches of the last complete local hour at UTC-05:00."""
    return select_window(_searches(spark, tables_dir), "created_at", rw.previous_hour(WINDOW_AS_OF, rw.CDT_MINUTES))


WINDOW_PREVIOUS_HOUR_CDT_SQL = _sql(rw.previous_hour(WINDOW_AS_OF, rw.CDT_MINUTES))


def window_daily_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches of the last complete local day plus a three-hour grace, flagged."""
    return select_with_grace(_searches(spark, tables_dir), "created_at", WINDOW_AS_OF)


def _grace_sql() -> str:
    span, day_end = rw.daily_backfill(WINDOW_AS_OF)
    return (
        "SELECT bap_sr_id, rider_id, created_at, estimated_distance, "
        f"created_at >= {q.ts(day_end)} AS in_grace FROM searches WHERE {q.within('created_at', span)}"
    )


WINDOW_DAILY_BACKFILL_SQL = _grace_sql()


def window_previous_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches of the previous Monday-to-Sunday week in UTC."""
    return select_window(_searches(spark, tables_dir), "created_at", rw.previous_week(WINDOW_AS_OF, 0))


WINDOW_PREVIOUS_WEEK_SQL = _sql(rw.previous_week(WINDOW_AS_OF, 0))


def window_previous_week_shifted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches of the previous Monday-to-Sunday local week at UTC+05:30."""
    return select_window(_searches(spark, tables_dir), "created_at", rw.previous_week(WINDOW_AS_OF, rw.IST_MINUTES))


WINDOW_PREVIOUS_WEEK_SHIFTED_SQL = _sql(rw.previous_week(WINDOW_AS_OF, rw.IST_MINUTES))


def window_month_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches from the local start of the current UTC month up to now."""
    return select_window(_searches(spark, tables_dir), "created_at", rw.month_to_date(WINDOW_AS_OF))


WINDOW_MONTH_TO_DATE_SQL = _sql(rw.month_to_date(WINDOW_AS_OF))
