"""Exact duplicates, found by combining copies in three stages.

Each task first merges the copies among its own rows, then rows meet by digest
and salt, and last the winners of the salts meet.  All three stages group by the
whole text, so only identical texts are ever merged.  No stage sees more rows of
a group than there are tasks or salts before it, however many copies a text has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.frames import table, with_plain_names

#: Parts into which the copies of one text are dealt.
SALTS = 32


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs``: its key, the key that stays, the group's size and digest.

    Of equal texts the largest key stays.  A null text counts as an empty one; a
    null key stays only where its whole group has null keys.  Rows that repeat
    both key and text are counted and marked alike.  No rows give no rows.
    """
    rows = docs.select(
        F.col(key).alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("content"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(salts)).cast("int").alias("salt"),
    ).withColumn("digest", F.unhex(F.sha2("content", 256)))
    by_salt = rows.groupBy("digest", "salt", "content").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    winners = by_salt.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.collect_set("salt").alias("salts"),
    )
    # Two texts of one digest would mix up their groups below: stop instead.
    named = winners.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"),
        F.max("group_size").alias("group_size"),
        F.first("salts").alias("salts"),
        F.count(F.lit(1)).alias("contents"),
    )
    named = named.select(
        "digest",
        "keep_id",
        F.when(F.col("contents") == 1, F.col("group_size"))
        .otherwise(F.raise_error(F.lit("two different texts have one SHA-256 digest")).cast("long"))
        .alias("group_size"),
        F.explode("salts").alias("salt"),
    )
    return (
        rows.select("doc_id", "digest", "salt")
        .join(named, ["digest", "salt"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """``docs`` with one row of each distinct text: the one with the largest key.

    Of rows that repeat both key and text, one stays.  Copies meet as in
    :func:`duplicate_groups`, but each text brings its row along, so no text has to
    be moved again to find the rows that stay.
    """
    rows, (own_key, own_text) = with_plain_names(docs, key, text)
    content = F.coalesce(F.col(own_text), F.lit(""))
    others = [F.col(name) for name in rows.columns if name != own_text]
    # A struct of a null key is no null itself, so rows without a key can stay as well.
    top = F.max_by("row", F.struct(f"row.{own_key}")).alias("row")
    found = (
        rows.select(
            F.sha2(content, 256).alias("digest"),
            F.pmod(F.xxhash64(F.col(own_key)), F.lit(salts)).cast("int").alias("salt"),
            content.alias("content"),
            F.struct(*others, F.col(own_text).isNull().alias("no_text")).alias("row"),
        )
        .groupBy("digest", "salt", "content")
        .agg(top)
        .groupBy("digest", "content")
        .agg(top)
    )
    whole = F.when(~F.col("row.no_text"), F.col("content"))
    return found.select(*(whole if name == own_text else F.col(f"row.{name}") for name in rows.columns)).toDF(*docs.columns)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return duplicate_groups(table(spark, tables_dir, "documents"))
