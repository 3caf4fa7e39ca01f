"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links``.

    ``links`` has the columns ``a`` and ``b`` in any order, repeats included.  In
    each round every node joins its smallest neighbour, and the links between
    what has been joined go on, so their nodes at least halve.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found = None
    while True:
        both = links.union(links.select("b", "a"))
        parents = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("parent"))
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = stored(
            parents.join(above, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent")), "parents"
        )
        if found is None:
            found = parents.withColumnRenamed("parent", "component")
        else:
            steps = parents.select(F.col("node").alias("component"), F.col("parent").alias("next"))
            found = found.join(steps, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        ends = [parents.select(F.col("node").alias(end), F.col("parent").alias(f"_{end}")) for end in ("a", "b")]
        links = stored(
            links.join(ends[0], "a").join(ends[1], "b").where("_a <> _b").select(
                F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")
            ).distinct(),
            "links",
        )
        if links.isEmpty():
            return found
        found = stored(found, "components")
