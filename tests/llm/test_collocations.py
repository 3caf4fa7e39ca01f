"""Collocations against plain counting, on texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ridepulse.llm.collocations import PhraseIndex, collocations, shards

LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _expected(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        frequent = {phrase: n for phrase, n in own.items() if len(phrase) > 1 and n >= least}
        ranked = []
        for phrase, a in frequent.items():
            if any(len(p) > len(phrase) and phrase in (p[:2], p[1:]) and 100 * n >= 50 * a for p, n in frequent.items()):
                continue
            cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["New", "york", "the", "é", "É", "of", "a", "b c", "ta\x00b"]
    texts = ["\t".join(rng.choice(vocabulary) + rng.choice(["", "", ",", " ", "\n", "!"]) for _ in range(200)) for _ in range(12)]
    texts += [None, "", " ,;\n", "new york city " * 40, "one. two. " * 30, "x " * 5000]
    return [(text, (None, "en", "fr", "und")[i % 4]) for i, text in enumerate(texts)]


@pytest.mark.parametrize("shard_words,most", [(1, 2000), (300, 7), (1 << 19, 2000)])
def test_collocations_equal_plain_counts(spark, rows, shard_words, most):
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "text string, lang string, phrase string, n int").repartition(3)
    found = collocations(docs, least=4, most=most, shard_words=shard_words)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 4, most)


def test_no_texts_no_collocations(spark):
    docs = spark.createDataFrame([(None, None), ("a b", "en")], "text string, lang string")
    assert collocations(docs).collect() == [] and collocations(docs.limit(0)).collect() == []


def test_intervals_have_every_phrase_once():
    symbols = np.array([5, 7, 5, 7, 9, 0, 7, 5, 7, 0, 0, 5, 0], dtype=np.uint64)
    index = PhraseIndex(symbols)
    one = index.single()
    two = index.extend_left(one)
    for size, intervals in enumerate((one, two, index.extend_right(two, 2)), 1):
        windows = [tuple(symbols[i : i + size].tolist()) for i in range(len(symbols) - size + 1)]
        places, counts = index.counts(intervals)
        found = {tuple(symbols[at : at + size].tolist()): n for at, n in zip(places, counts.tolist(), strict=True)}
        assert len(found) == len(places) and found == Counter(window for window in windows if 0 not in window)


def test_phrases_are_named_together():
    batch = pa.RecordBatch.from_pydict({"lang": ["und", "und"], "text": ["Ünder \t the  bridge.Here", "it\tis"]})
    (shard,) = shards([batch], [])
    at = np.flatnonzero(shard.codes)
    named = [name for part in shard.phrases(at[[0, 0, 3, 4]], np.array([3, 1, 1, 2])) for name in part.to_pylist()]
    assert named == ["Ünder the bridge", "Ünder", "here", "it is"]
