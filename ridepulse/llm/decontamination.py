"""Benchmark passages inside documents, by a prefix-filtered set join.

An item occurs where a window of its words stands in a document word for word.
Comparing every window with every place would be hopeless, so each window is
seen as the set of its shingles, ordered by rarity in the documents.  All of
them must be there, so looking for one is enough to find every candidate: the
rarest, however common the others are.

1. every shingle of the documents that some window has is located (one pass);
2. the counts of those give each window its rarest shingle, the prefix;
3. places of prefixes become candidates where the window fits into the text;
4. the words at each candidate are compared with the window.

Everything is DataFrame work on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.frames import stored, table

#: Words of an item that must stand together in a document.
WINDOW_WORDS = 10
#: Words of a shingle.
SHINGLE_WORDS = 5

# Words are letters, digits and everything beyond ASCII; A-Z count as a-z.
_UPPER = "".join(map(chr, range(0x41, 0x5B)))
_OTHER = "".join(chr(c) for c in range(0x80) if not chr(c).isalnum())


def plain_words(text: Column) -> Column:
    """The words of a text as an array; none for a null."""
    folded = F.translate(F.coalesce(text, F.lit("")), _UPPER + _OTHER, _UPPER.lower() + " " * len(_OTHER))
    return F.array_remove(F.split(folded, " +"), "")


def item_windows(items: DataFrame, key: str, text: str, size: int = WINDOW_WORDS) -> DataFrame:
    """``item_id, phrase, width``: every window of ``size`` words, or the whole of a shorter item."""
    found = items.select(F.col(key).alias("item_id"), plain_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(size))
    found = found.select("item_id", "words", width.alias("width"))
    found = found.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)))
    return found.select("item_id", F.array_join(F.slice("words", "start", "width"), " ").alias("phrase"), "width").distinct()


def _shingles(words: Column, width: int) -> Column:
    """A hash of each sequence of ``width`` words, by place."""
    return F.transform(
        F.sequence(F.lit(1), F.size(words) - width + 1),
        lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(words, at, width)).alias("shingle")),
    )


def _located(rows: DataFrame, widths: list[int]) -> DataFrame:
    """Every shingle of the given widths: the columns of ``rows`` but ``words``, and ``at, shingle``."""
    kept = [name for name in rows.columns if name != "words"]
    parts = [
        rows.where(F.size("words") >= width).select(*kept, F.explode(_shingles(F.col("words"), width)).alias("s"))
        for width in widths
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.select(*kept, "s.at", "s.shingle")


def benchmark_overlaps(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    size: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per row of ``docs``: how much of it stands in benchmark items.

    ``n_hit`` counts the words inside any occurrence of an item's window,
    ``n_items`` the items that occur; ``items_sha256`` is the digest of their
    ids, sorted as strings and joined by commas.  Null and wordless texts or
    items overlap with nothing.  Rows that repeat key and text get equal results;
    those that share a key alone are judged each on its own text.  Other columns
    are ignored.  No items give rows without hits, no documents no rows.
    """
    # A row is known by its key and its text, so repeated or missing keys don't mix texts up.
    texts = docs.select(F.struct(F.col(key).alias("doc_id"), F.xxhash64(text).alias("digest")).alias("row"), F.col(text).alias("text"))
    windows = stored(item_windows(items, item_key, item_text, size), "benchmark-windows")
    shingle_width = F.least(F.col("width"), F.lit(SHINGLE_WORDS))
    # At most SHINGLE_WORDS values: one unless there are very short items.
    widths = [found.width for found in windows.select(shingle_width.alias("width")).distinct().collect()]
    counted = texts.select("row", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    hits = _window_hits(texts, windows, sorted(widths) or [SHINGLE_WORDS])
    return counted.join(hits, "row", "left").select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def _window_hits(texts: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """``row, n_hit, n_items, items_sha256`` of the texts in which a window occurs."""
    phrases = windows.select("phrase", "width").distinct().withColumn("words", F.split("phrase", " "))
    window_shingles = stored(_located(phrases, widths), "benchmark-shingles")

    words = texts.select("row", plain_words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    places = stored(
        _located(words, widths).join(window_shingles.select("shingle").distinct(), "shingle"), "benchmark-places"
    )

    counts = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.struct(F.coalesce("n", F.lit(0)), "shingle", "at")
    prefixes = (
        window_shingles.join(counts, "shingle", "left")
        .groupBy("phrase", "width")
        .agg(F.min(rarity).alias("rarest"))
        .select("phrase", "width", F.col("rarest.shingle").alias("shingle"), (F.col("rarest.at") - 1).alias("before"))
    )
    start = F.col("at") - F.col("before")
    candidates = (
        places.join(prefixes, "shingle")
        .where((start >= 1) & (start + F.col("width") - 1 <= F.col("n_words")))
        .groupBy("row")
        .agg(F.collect_set(F.struct(start.alias("start"), "width", "phrase")).alias("candidates"))
    )
    compared = texts.join(candidates, "row").select("row", "candidates", plain_words(F.col("text")).alias("words"))
    found = compared.select(
        "row",
        F.filter(
            "candidates", lambda c: F.array_join(F.slice(F.col("words"), c["start"], c["width"]), " ") == c["phrase"]
        ).alias("found"),
    )
    found = stored(found.where(F.size("found") > 0).dropDuplicates(["row"]), "benchmark-hits")

    covered = F.flatten(F.transform("found", lambda c: F.sequence(c["start"], c["start"] + c["width"] - 1)))
    covered = found.select("row", F.size(F.array_distinct(covered)).alias("n_hit"))
    occurring = (
        found.select("row", F.explode(F.array_distinct(F.transform("found", lambda c: c["phrase"]))).alias("phrase"))
        .join(windows.select("phrase", "item_id"), "phrase")
        .select("row", F.col("item_id").cast("string").alias("item"))
        .distinct()
        .groupBy("row")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
        .select("row", F.size("items").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    )
    return covered.join(occurring, "row")


def document_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark's items."""
    return benchmark_overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
