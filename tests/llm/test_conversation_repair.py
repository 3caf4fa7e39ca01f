"""Repairs against a search through all edits, on conversations made up for these tests."""

import hashlib
import heapq
import itertools
import re

import pytest

from ridepulse.llm.conversation_repair import cheapest_edits, repair_reports, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?\Z")
BEGUN = re.compile(r"s?(ua)*u?\Z")


def _search(signature: str) -> tuple[int, str]:
    """The cheapest edits, found by trying all of them in order of cost and audit."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(signature) and SOUND.match(roles):
            return cost, audit
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        steps = [(5, "I", at, role) for role in "ua"]
        if at < len(signature):
            symbol = signature[at]
            late = 5 if symbol.isupper() else 0
            steps.append((2, "D", at + 1, ""))
            if symbol != "x":
                steps += [(late + 1, "R", at + 1, role) for role in "ua"]
                if symbol != "o" and symbol != "O":
                    steps.append((late, "K", at + 1, symbol.lower()))
        for extra, edit, after, role in steps:
            if BEGUN.match(roles + role):
                heapq.heappush(heap, (cost + extra, audit + edit, after, roles + role))


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    signatures = ["".join(own) for size in range(5) for own in itertools.product("suaoUAx", repeat=size)]
    signatures.sort(key=lambda own: own[::-1])
    for signature, found in zip(signatures, cheapest_edits(signatures), strict=True):
        assert found == _search(signature), signature


TURNS = [
    # In order already.
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    # A repeated turn, a gap and an answer that breaks off.
    (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 8, "assistant", "Because \n"),
    # Nothing that can stay.
    (3, None, None, None), (3, 1, "user", " \t"),
    # Roles that no turn can keep, and an unnumbered turn, which comes first.
    (4, 1, "tool", "42."), (4, None, "user", "Sum?"), (None, 1, "user", "Alone."),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*turn, "clash") for turn in TURNS], "conv_id long, turn long, role string, text string, conv string")


def test_reports(spark, turns):
    keys = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (5,), (None,)], "conv_id long")
    found = {row.conv_id: tuple(row)[1:] for row in repair_reports(turns, keys).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hi!")),
        2: (2, 0, 1, 1, 1, 6, "DDD", digest()),
        3: (0, 2, 0, 0, 1, 4, "DD", digest()),
        4: (0, 0, 0, 0, 1, 1, "KR", digest("user:Sum?", "assistant:42.")),
        5: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 2, "D", digest()),
    }


def test_repaired_turns_and_empty_tables(turns):
    rows = sorted((tuple(row) for row in repaired_turns(turns).where("conv IN (1, 4)").collect()))
    assert rows == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (4, 0, "user", "Sum?"), (4, 1, "assistant", "42."),
    ]
    assert repaired_turns(turns.limit(0)).collect() == [] and repair_reports(turns.limit(0)).collect() == []
