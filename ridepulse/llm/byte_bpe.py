"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

Texts are split into pre-tokens, each encoded on its own.  A task gathers the
distinct pre-tokens of a batch of documents and lays their bytes out in one row.
An inverted index holds, for every merge, the places whose neighbours it joins.
Merges are applied in the order of their ranks, each at all of its places, and
only the neighbours of a joined pair are looked at again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridepulse.llm.frames import table
from ridepulse.llm.token_counts import tokenizer_file

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a process keeps, with as many earlier ones, and texts it encodes together.
REMEMBERED, TOGETHER = 1 << 18, 512


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file."""
    return parse_ranks(read_file(path))


def replay_merges(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The token ids of each word, after every merge that applies to it."""
    if not words:
        return []
    tokens: list[bytes | None] = []
    after: list[int] = []  # the next token's place, -1 at the end of a word
    before: list[int] = []
    index: dict[int, list[int]] = {}
    starts = []
    for word in words:
        start, last = len(tokens), len(tokens) + len(word) - 1
        starts.append(start)
        for place in range(start, last + 1):
            byte = word[place - start : place - start + 1]
            tokens.append(byte)
            before.append(place - 1 if place > start else -1)
            after.append(place + 1 if place < last else -1)
            if place < last and (rank := ranks.get(word[place - start : place - start + 2])) is not None:
                index.setdefault(rank, []).append(place)
    waiting = sorted(index)
    while waiting:
        rank = heappop(waiting)
        places = index.pop(rank, None)
        if places is None:
            continue
        places.sort()
        for done, place in enumerate(places):
            left, right = tokens[place], after[place]
            if left is None or right < 0 or ranks.get(joined := left + tokens[right]) != rank:
                continue  # a neighbour was joined to another token meanwhile
            tokens[place], tokens[right] = joined, None
            after[place] = following = after[right]
            earlier = False
            if following >= 0:
                before[following] = place
                if (new := ranks.get(joined + tokens[following])) is not None:
                    if new not in index:
                        heappush(waiting, new)
                    index.setdefault(new, []).append(place)
                    earlier |= new < rank
            if (previous := before[place]) >= 0 and (new := ranks.get(tokens[previous] + joined)) is not None:
                if new not in index:
                    heappush(waiting, new)
                index.setdefault(new, []).append(previous)
                earlier |= new < rank
            if earlier:  # its turn comes before what is left of this merge
                if rank not in index:
                    heappush(waiting, rank)
                index.setdefault(rank, []).extend(places[done + 1 :])
                break
    found = []
    for start, word in zip(starts, words, strict=True):
        ids, place = [], start if word else -1
        while place >= 0:
            ids.append(ranks[tokens[place]])
            place = after[place]
        found.append(ids)
    return found


class ByteBpe:
    """Encodes and decodes texts, and remembers the pre-tokens that it has encoded."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(split).findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.earlier: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: list[str | None]) -> list[list[tuple[int, ...]]]:
        """For each text, the ids of its pre-tokens in order; none for a null or empty one."""
        split = [self.pieces(text or "") for text in texts]
        if len(self.known) > REMEMBERED:
            self.earlier, self.known = self.known, {}
        new = set().union(*split).difference(self.known)
        self.known.update((piece, self.earlier[piece]) for piece in new if piece in self.earlier)
        new = list(new.difference(self.known))
        ids = replay_merges([piece.encode("utf-8") for piece in new], self.ranks)
        self.known.update(zip(new, map(tuple, ids), strict=True))
        return [list(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: list[tuple[int, ...]]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join([self.tokens[one] for piece in ids for one in piece])


@lru_cache(maxsize=1)
def shared_coder(ranks: bytes) -> ByteBpe:
    """The coder of this process, whose later tasks go on with the pre-tokens that it knows."""
    return ByteBpe(parse_ranks(ranks))


def encoded_texts(docs: DataFrame, ranks_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``ids``, the token ids of its text.

    A null or empty text has no ids; repeated rows are encoded each.
    """
    return _encoded(docs, ranks_path, keep, text, "ids array<int>", lambda coder, ids: [[x for p in ids for x in p]])


def decoded_texts(docs: DataFrame, ranks_path: str, keep: list[str], ids: str = "ids") -> DataFrame:
    """The columns ``keep`` of every row with ``text``, what its token ids stand for.

    Bytes that aren't UTF-8 become replacement characters; null ids give an empty text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_file(ranks_path))
    schema = StructType(docs.select(*keep).schema.fields + StructType.fromDDL("text string").fields)

    def run(batches):
        coder = shared_coder(ranks.value)
        for batch in batches:
            texts = [coder.decode([own or ()]).decode("utf-8", "replace") for own in batch.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(texts, pa.string())], names=schema.names
            )

    return docs.select(*keep, F.col(ids).alias("_ids")).mapInArrow(run, schema)


def _digests(coder: ByteBpe, ids: list[tuple[int, ...]]) -> list:
    flat = [one for piece in ids for one in piece]
    return [
        len(flat),
        hashlib.sha256(" ".join(map(str, flat)).encode()).hexdigest(),
        hashlib.sha256(coder.decode(ids)).hexdigest(),
    ]


def _encoded(docs: DataFrame, ranks_path: str, keep: list[str], text: str, made: str, work) -> DataFrame:
    """The columns ``keep`` and what ``work`` makes of each text's ids."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_file(ranks_path))
    made_fields = StructType.fromDDL(made).fields
    schema = StructType(docs.select(*keep).schema.fields + made_fields)

    def run(batches):
        coder = shared_coder(ranks.value)
        for whole in batches:
            for at in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(at, TOGETHER)
                texts = batch.column(len(keep)).to_pylist()
                rows = [work(coder, ids) for ids in coder.encode(texts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns[: len(keep)],
                        *(
                            pa.array(column, to_arrow_type(field.dataType))
                            for column, field in zip(zip(*rows, strict=True), made_fields, strict=True)
                        ),
                    ],
                    names=schema.names,
                )

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)


def encoding_digests(docs: DataFrame, ranks_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """Number and digest of each text's ids, and the digest of the bytes that they decode to."""
    return _encoded(
        docs, ranks_path, keep, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return encoding_digests(table(spark, tables_dir, "documents"), tokenizer_file(RANKS), ["doc_id"])
