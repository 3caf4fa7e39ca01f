"""Texts whose sets of word shingles have a Jaccard similarity of 0.75 or more.

The join works on distinct sets.  Two sets with ``a`` and ``b`` shingles that are
similar enough differ in at most ``(a + b) / 7`` shingles.  PartEnum signatures
turn that into equality: for each band of set sizes the shingle domain is cut into
partitions, and a signature is what a set has in one partition.  Each difference
spoils one partition, so of more partitions than differences at least one
signature is shared; a set gives out one signature more than it can have
differences, those with the smallest hashes.

Shingles of very frequent passages are left out of the partitions, as their
signatures would bring unlike texts together.  A set that then has too few
partitions left gives out single shingles too, the finest partition of all, its
rare ones first.  Shared signatures only name candidates: every link is settled
by comparing whole sets.

Candidates are first held against each other by sketches, which tell nearly all unlike
sets apart and are much smaller: pair by pair where few sets share a signature, else in
a cluster for the smallest set of each signature.  What can still be similar is gathered
in connected clusters and compared by whole sets.  Clusters are compared in blocks of
bounded size that return links alone, not pairs.  In a cluster of many blocks these hold
sets of like size, and only blocks whose sizes can match meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridepulse.llm.components import connected_components
from ridepulse.llm.count_filter import key_filter
from ridepulse.llm.frames import shuffles_freed, stored, table, with_plain_names
from ridepulse.llm.texts import blocks, mix, sequence_hashes, words

SHINGLE = 5
#: Ratio of the largest to the smallest size in a band, and shingles in a partition at its upper end.
BAND, PARTITION = 4, 2.5
#: Most shingles that are left out of partitions, and how often a task must see them.
FREQUENT, OFTEN = 1 << 16, 8
#: Most sets with a common signature that are paired with each other.
FEW = 16
#: Sets in a block, and shingles in it.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 21
#: Ratio of the largest to the smallest size in a size class.  Similar sets lie in one class or
#: in neighbouring ones, as their ratio is 4 / 3 at most; the rest allows for rounding.
SIZE_CLASS = 4 / 3 + 1e-6
#: Largest filter of the sets to be compared; it only saves work.
FILTER_BYTES = 1 << 26

#: Parts of a short sketch, and most shingles in a part of a fine one, on average.
SKETCH, FINE = 256, 4

_FINEST = np.uint64(0xA24BAED4963EE407)


def shingle_sets(texts: pa.Array):
    """The sorted distinct shingles of each text; a text with fewer words has one of all its words."""
    for block in blocks(texts):
        found = words(block, fold_case=True)
        counts = found.counts
        at, hashes = found.windows(SHINGLE)
        bounds = np.searchsorted(at, found.bounds)
        short = sequence_hashes(found.hashes, found.bounds[:-1], found.bounds[1:])
        for i in range(len(block)):
            if counts[i] >= SHINGLE:
                yield np.unique(hashes[bounds[i] : bounds[i + 1]])
            else:
                yield short[i : i + 1] if counts[i] else short[:0]


def set_name(own: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    total = mix(own).sum(dtype=np.uint64) if len(own) else np.uint64(0)
    return int(mix(np.array([total + np.uint64(len(own))], dtype=np.uint64)).view(np.int64)[0])


def sketch(own: np.ndarray, parts: int) -> np.ndarray:
    """How many shingles fall into each of ``parts``, a power of two; 255 at most."""
    return np.minimum(np.bincount(own % np.uint64(parts), minlength=parts), 255).astype(np.uint8)


def fine_parts(size: int) -> int:
    """Parts of a fine sketch.  With few shingles in each, even two large sets that are unlike differ in most."""
    return max(SKETCH, 1 << (-(-size // FINE) - 1).bit_length()) if size else SKETCH


def least_difference(first: bytes, second: bytes) -> int:
    """In how many shingles two sets differ at least, by their sketches."""
    counts = [np.frombuffer(own, np.uint8).astype(np.int64) for own in (first, second)]
    parts = min(len(own) for own in counts)
    # The counts of a shorter sketch are sums of those of a longer one.
    a, b = (np.minimum(own.reshape(-1, parts).sum(axis=0), 255) for own in counts)
    return int(np.abs(a - b).sum())


def set_names(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, the name of its set, the set's size, and its short and fine sketch."""
    made = "node long, n_shingles long, sketch binary, fine_sketch binary"
    schema = StructType(docs.select(*keep).schema.fields + StructType.fromDDL(made).fields)

    def name(batches):
        for batch in batches:
            found = [
                (set_name(own), len(own), sketch(own, SKETCH).tobytes(), sketch(own, fine_parts(len(own))).tobytes())
                for own in shingle_sets(batch.column(len(keep)))
            ]
            if found:
                names, sizes, sketches, fine = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns[: len(keep)],
                        pa.array(names, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(sketches, pa.binary()),
                        pa.array(fine, pa.binary()),
                    ],
                    names=schema.names,
                )

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(name, schema)


def frequent_shingles(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and how often they were seen; at most ``FREQUENT``.

    They only steer which signatures are given out, and every choice finds all links.
    """

    def count(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(0)))
            if sets:
                shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
                often = counts >= OFTEN
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"]
                )

    seen = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = seen.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    order = np.argsort(shingles := rows["shingle"].to_numpy(np.int64).view(np.uint64))
    return shingles[order], rows["n"].to_numpy(np.int64)[order]


def _first(hashes: np.ndarray, number: int) -> np.ndarray:
    return hashes if len(hashes) <= number else np.partition(hashes, number - 1)[:number]


def signatures(own: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The signatures that a set gives out; similar sets share at least one."""
    size = len(own)
    if not size:
        return own
    place = np.minimum(np.searchsorted(frequent, own), max(len(frequent) - 1, 0))
    often = frequent[place] == own if len(frequent) else np.zeros(size, dtype=bool)
    rare = own[~often]
    largest = size * 4 // 3
    band = 0
    while BAND ** (band + 1) <= size:
        band += 1
    found, sure = [], True
    for number in range(band, band + 1 + (largest >= BAND ** (band + 1))):
        partitions = int(np.ceil(BAND ** (number + 1) / PARTITION))
        part = (mix(rare + np.uint64(number)) % np.uint64(partitions)).astype(np.int64)
        order = np.argsort(part)
        edges = np.flatnonzero(np.diff(part[order], prepend=-1))
        whole = np.add.reduceat(mix(rare[order]), edges) if len(rare) else rare
        named = mix(whole + part[order][edges].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(number))
        differences = (size + min(largest, BAND ** (number + 1) - 1)) // 7
        sure &= len(named) > differences
        found.append(_first(named, differences + 1))
    if not sure:
        # Two such sets could share no partition.  Of these, at most a quarter aren't shared.
        seen = np.where(often, counts[place] if len(counts) else 0, 0)
        order = np.lexsort((mix(own), seen))
        found.append(mix(own[order[: size // 4 + 1]] ^ _FINEST))
    return np.concatenate(found)


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Distinct ``a``, ``b`` of sets with a common signature, and whether many share it.

    Of a signature that more than ``FEW`` sets share, only the pairs with one of them are given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, text))

    def give_out(batches):
        frequent, counts = shared.value
        for batch in batches:
            given, nodes, known = [], [], set()
            for own in shingle_sets(batch.column(0)):
                if (name := set_name(own)) not in known:
                    known.add(name)
                    given.append(signatures(own, frequent, counts))
                    nodes.append(name)
            if given:
                names = np.repeat(np.array(nodes, dtype=np.int64), [len(own) for own in given])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(given).view(np.int64)), pa.array(names)], names=["signature", "node"]
                )

    def pair_up(batches):
        last, kept = None, np.zeros((0, 2), dtype=np.int64)
        first: int | None = None  # of a signature that goes on after more than FEW sets
        for batch in batches:
            rows = np.stack([np.asarray(batch.column(0)), np.asarray(batch.column(1))], axis=1)
            rows = np.concatenate([kept, rows])
            rows = rows[np.any(np.diff(rows, axis=0, prepend=rows[:1] ^ 1), axis=1)]
            starts = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[0, 0] ^ 1))
            whole, kept = rows[: starts[-1]], rows[starts[-1] :]
            yield from _pairs(whole, starts[:-1], first if len(whole) and whole[0, 0] == last else None)
            if len(whole):
                first = None if kept[0, 0] != last else first
            if len(kept) > 1 << 16:  # hand on what there is of a signature with very many sets
                leader = first if kept[0, 0] == last and first is not None else int(kept[0, 1])
                yield from _pairs(kept, np.array([0]), leader)
                last, first, kept = kept[0, 0], leader, kept[-1:]
        if len(kept):
            yield from _pairs(kept, np.array([0]), first if kept[0, 0] == last else None)

    return (
        docs.select(text)
        .mapInArrow(give_out, "signature long, node long")
        .repartition("signature")
        .sortWithinPartitions("signature", "node")
        .mapInArrow(pair_up, "a long, b long, many boolean")
        .groupBy("a", "b")
        .agg(F.max("many").alias("many"))
    )


def _pairs(rows: np.ndarray, starts: np.ndarray, leader: int | None):
    """Pairs of the nodes in each group of equal signatures; ``leader`` heads the first group."""
    if not len(rows):
        return
    sizes = np.diff(np.append(starts, len(rows)))
    many = sizes > FEW
    many[0] |= leader is not None
    group = np.repeat(np.arange(len(starts)), sizes)
    parts = []
    for apart in range(1, min(FEW, int(sizes.max()))):
        same = (group[apart:] == group[:-apart]) & ~many[group[apart:]]
        parts.append((rows[:-apart, 1][same], rows[apart:, 1][same], np.zeros(int(same.sum()), dtype=bool)))
    heads = rows[starts, 1].copy()
    if leader is not None:
        heads[0] = leader
    large = many[group]
    parts.append((heads[group[large]], rows[large, 1], np.ones(int(large.sum()), dtype=bool)))
    a, b, flags = (np.concatenate(column) for column in zip(*parts, strict=True))
    pairs = np.unique(np.stack([a, b, flags], axis=1)[a != b], axis=0)
    if len(pairs):
        yield pa.RecordBatch.from_arrays(
            [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(pairs[:, 2] > 0)], names=["a", "b", "many"]
        )


def plausible_pairs(pairs: DataFrame, names: DataFrame, sketches: str) -> DataFrame:
    """The pairs ``a``, ``b`` less those whose sizes or ``sketches`` differ too much for similar sets.

    The parts' counts differ in total by no more than the sets do, so no link is lost.
    """

    def compare(batches):
        for batch in batches:
            most = (np.asarray(batch.column(2)) + np.asarray(batch.column(3))) // 7
            least = [least_difference(*both) for both in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist(), strict=True)]
            chosen = pa.array(np.array(least, dtype=np.int64) <= most)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(chosen), batch.column(1).filter(chosen)], names=["a", "b"])

    nodes = names.select("node", "n_shingles", sketches).dropDuplicates(["node"])
    ends = [nodes.select(F.col("node").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col(sketches).alias(f"s_{end}")) for end in ("a", "b")]
    joined = pairs.join(ends[0], "a").join(ends[1], "b").select("a", "b", "n_a", "n_b", "s_a", "s_b")
    return joined.where("4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)").mapInArrow(compare, "a long, b long")


def chosen_sets(docs: DataFrame, nodes: DataFrame, text: str = "text") -> DataFrame:
    """``node`` and its ``shingles`` as bytes, for all of ``nodes`` and perhaps some others."""
    wanted = stored(nodes.select(F.col("node").alias("key")).distinct(), "compared-sets")
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(wanted, FILTER_BYTES))

    def pick(batches):
        for batch in batches:
            sets = {set_name(own): own for own in shingle_sets(batch.column(0))}
            names = np.array(list(sets), dtype=np.int64)
            names = names[shared.value.may_have(names.view(np.uint64))]
            if len(names):
                chosen = [sets[name].tobytes() for name in names.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(chosen, pa.binary())], names=["node", "shingles"]
                )

    return docs.select(text).mapInArrow(pick, "node long, shingles binary").dropDuplicates(["node"])


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set has in common with each other."""
    owner = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(counts > 1) - 1
    owner, column = owner[counts[column] > 1], common[column[counts[column] > 1]]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = (column >= start) & (column < start + 4096)
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[part], column[part] - start] = 1
        shared += has @ has.T
    return shared


def connecting_links(nodes: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever the matrix ``linked`` connects: each node and the first of its component."""
    np.fill_diagonal(linked, True)
    heads, before = np.arange(len(nodes)), None
    while before is None or (heads != before).any():
        before = heads
        heads = np.where(linked, heads[None, :], len(nodes)).min(axis=1)
        heads = heads[heads]
    moved = heads != np.arange(len(nodes))
    return nodes[heads[moved]], nodes[moved]


def links_by_sets(nodes: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets that are similar enough."""
    sizes, shared = np.array([len(own) for own in sets]), shared_shingles(sets)
    return connecting_links(nodes, 100 * shared >= 75 * (sizes[:, None] + sizes[None, :] - shared))


def links_by_sketches(nodes: np.ndarray, sizes: np.ndarray, sketches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets that can be similar enough by their fine sketches."""
    parts, found = np.array([len(own) for own in sketches]), []
    for number in np.unique(parts):
        # Similar sets have sketches of the same length, or one of twice the other's.
        near = np.flatnonzero((parts == number) | (parts == 2 * number))
        counts = np.stack(
            [np.frombuffer(sketches[i], np.uint8).reshape(-1, number).sum(axis=0, dtype=np.int64) for i in near]
        )
        counts = np.minimum(counts, 255)
        totals, common = counts.sum(axis=1), np.zeros((len(near), len(near)), dtype=np.float32)
        for least in range(1, int(counts.max(initial=0)) + 1):  # the lesser count of each part, one by one
            has = counts >= least
            has = has[:, has.sum(axis=0) > 1].astype(np.float32)
            common += has @ has.T
        most = (sizes[near][:, None] + sizes[near][None, :]) // 7
        found.append(connecting_links(nodes[near], totals[:, None] + totals[None, :] - 2 * common <= most))
    return tuple(np.concatenate(ends) for ends in zip(*found, strict=True))


def in_blocks(clusters: DataFrame) -> DataFrame:
    """The rows ``component``, ``node``, ``n_shingles``, once for each pair of blocks ``low``, ``high`` to compare them in."""
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    size_class = F.floor(F.log("n_shingles") / np.log(SIZE_CLASS))
    classed = clusters.join(clusters.groupBy("component").agg(blocks.alias("blocks")), "component").select(
        "component", "node", "n_shingles", F.when(F.col("blocks") > 1, size_class).otherwise(0).alias("size_class")
    )
    cells = classed.groupBy("component", "size_class").agg(blocks.alias("blocks"))

    def cell(size_class: str, block: Column) -> Column:
        return F.named_struct(F.lit("size_class"), F.col(size_class), F.lit("block"), block)

    # The blocks of each class and of its neighbours: a set meets all of them, but its own only if there are no others.
    near = cells.select(
        "component",
        F.explode(F.sequence(F.col("size_class") - 1, F.col("size_class") + 1)).alias("near"),
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: cell("size_class", b)).alias("met"),
    )
    near = near.groupBy("component", F.col("near").alias("size_class")).agg(F.flatten(F.collect_list("met")).alias("met"))
    others = F.filter("met", lambda met: met != F.col("own"))
    return (
        classed.join(cells.join(near, ["component", "size_class"]), ["component", "size_class"])
        .withColumn("own", cell("size_class", F.pmod(F.xxhash64("node"), F.col("blocks"))))
        .withColumn("other", F.explode(F.when(F.size(others) > 0, others).otherwise(F.array("own"))))
        .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "n_shingles")
    )


def possible_links(stars: DataFrame, names: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect sets which can be similar by their sketches.

    ``stars`` joins the first set ``a`` of each signature to every other one ``b``.  All
    sets with one ``a`` are compared with each other.
    """
    members = stars.select(F.col("a").alias("component"), F.col("b").alias("node"))
    members = members.union(stars.select("a", "a").distinct())
    nodes = names.select("node", "n_shingles", "fine_sketch").dropDuplicates(["node"])
    clusters = stored(members.join(nodes.drop("fine_sketch"), "node"), "sketch-clusters")

    def compare(group: pa.Table) -> pa.Table:
        node, sizes = np.asarray(group.column("node")), np.asarray(group.column("n_shingles"))
        a, b = links_by_sketches(node, sizes, group.column("fine_sketch").to_pylist())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    placed = in_blocks(clusters).join(nodes.drop("n_shingles"), "node")
    return placed.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def links(pairs: DataFrame, docs: DataFrame, names: DataFrame, text: str = "text") -> DataFrame:
    """Links ``a``, ``b`` between similar sets within each connected group of ``pairs``."""
    sizes = names.select("node", "n_shingles").dropDuplicates(["node"])
    clusters = stored(connected_components(pairs).join(sizes, "node"), "clusters")

    def compare(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(own.as_py(), np.uint64) for own in group.column("shingles")]
        a, b = links_by_sets(np.asarray(group.column("node")), sets)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    placed = in_blocks(clusters).join(chosen_sets(docs, clusters, text), "node")
    return placed.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Rows are connected where their shingle sets are similar enough, by way of
    other rows too; the component's id is its smallest key.  A null text, or one
    without words, has no shingles and is connected with nothing.  Repeated rows
    are connected, as they have equal sets.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    with shuffles_freed(docs.sparkSession):
        # Copies of one set are dealt out by salt, so that no key gathers very many rows.
        names = set_names(docs, ["doc_id"]).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(32)))
        names = stored(names, "set-names")
        pairs = stored(candidates(docs), "candidate-pairs")
        few, many = (pairs.where(F.col("many") == flag).select("a", "b") for flag in (False, True))
        few = plausible_pairs(plausible_pairs(few, names, "sketch"), names, "fine_sketch")
        components = connected_components(links(few.union(possible_links(many, names)), docs, names))

    nodes = (
        names.groupBy("node")
        .agg(F.min("doc_id").alias("first"), F.collect_set("salt").alias("salts"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    found = nodes.join(smallest, "component").select("node", "component_id", F.explode("salts").alias("salt"))
    return names.join(found, ["node", "salt"]).select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest key.

    Keys should be distinct: rows that share a key that stays all stay.
    """
    rows, (own_key, own_text) = with_plain_names(docs, key, text)
    kept = similar_documents(rows, own_key, own_text).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return rows.join(kept, F.col(own_key).eqNullSafe(F.col("doc_id")), "left_semi").toDF(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near duplicates that every document belongs to."""
    return similar_documents(table(spark, tables_dir, "documents"))
