"""Benchmark passages against a plain search for every window, on rows made up for these tests."""

import hashlib
import re

import pytest

from ridepulse.llm.decontamination import benchmark_overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

LONG = " ".join(f"w{i}" for i in range(30))
ITEMS = [
    (1, LONG, "x"), (2, "Short ITEM here", "x"), (3, None, "x"), (4, " ?! ", "x"), (5, "the " * 12, "x"),
    (10, LONG, "x"), (6, "één É zwei", "x"), (7, " ".join(f"w{i}" for i in range(9)), "x"),
]
TEXTS = [
    None, "", "?!", LONG, f"before, {LONG.upper()}; after", " ".join(f"w{i}" for i in range(5, 14)),
    " ".join(f"w{i}" for i in range(5, 15)), "a short\nitem-here and short item, here", "the " * 9, "the " * 40,
    "één É zwei", "één é zwei", f"{LONG} " * 50, "nothing of it",
]


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def _expected(text):
    words, hit, found = _words(text), set(), set()
    for item, own, _ in ITEMS:
        own = _words(own)
        size = min(10, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string, doc_id string")


def test_overlaps_equal_a_plain_search(spark, items):
    # Keys are missing and shared, rows repeated, and other columns have the names of made ones.
    rows = [(None if i == 3 else i // 2, text, "clash", 0) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, row string, n_hit int")
    found = [tuple(row) for row in benchmark_overlaps(docs, items).collect()]
    assert sorted(found, key=str) == sorted(((key, *_expected(text)) for key, text, *_ in rows + rows[:5]), key=str)


def test_empty_tables(spark, items):
    docs = spark.createDataFrame([(1, LONG)], "doc_id long, text string")
    assert benchmark_overlaps(docs.limit(0), items).collect() == []
    (row,) = benchmark_overlaps(docs, items.limit(0)).collect()
    assert tuple(row) == (1, 30, 0, 0, hashlib.sha256(b"").hexdigest(), False)


def test_no_python_in_the_plan(spark, items):
    docs = spark.createDataFrame([(1, LONG)], "doc_id long, text string")
    plan = benchmark_overlaps(docs, items)._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan and "CartesianProduct" not in plan
