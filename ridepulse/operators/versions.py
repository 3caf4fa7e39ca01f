"""Versioned-row reads: keep the current version of each key.

A versioned table holds several rows per key; the row with the greatest version
value is current, as a ``FINAL`` read of a replacing table returns it.

The reduction is one aggregate, ``max(struct(version, row))`` grouped by the
key, rather than ``row_number()`` over a window.  The aggregate combines
map-side, so a key holding a large share of the rows is reduced inside each
scan task before the shuffle and never gathered into one task.  Ties on the
version are broken by the remaining columns, so reruns pick the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], version: str | Sequence[str]) -> DataFrame:
    """One row per distinct non-null ``key``: the row with the greatest ``version``.

    Exact repeat rows count once.  Columns and their order are kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    versions = [version] if isinstance(version, str) else list(version)
    rest = [c for c in df.columns if c not in keys and c not in versions]
    ordered = versions + rest
    packed = ", ".join(f"`{c}` AS c{i}" for i, c in enumerate(ordered))
    present = " AND ".join(f"`{k}` IS NOT NULL" for k in keys)
    top = df.where(present).groupBy(*keys).agg(F.expr(f"max(struct({packed})) AS _top"))
    position = {c: i for i, c in enumerate(ordered)}
    return top.selectExpr(*[f"`{c}`" if c in keys else f"_top.c{position[c]} AS `{c}`" for c in df.columns])
