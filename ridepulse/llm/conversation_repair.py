"""Conversations put right with the fewest changes, and the audit trail of how.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, an assistant's last.  Turns can be kept, given another role or
deleted, and empty turns inserted, each at its own cost.

What an ending of a conversation costs depends on the roles and faults of its
turns alone, so conversations become short signatures, of which a corpus has few.
The distinct ones are sorted from their ends; neighbours then share all nodes of
a common ending, an automaton in which each ending exists once.  A node has the
least cost and the next edit for every state that the turns before it can leave
behind, so no ending is worked out twice, however many conversations have it.

Turns are sorted and streamed by conversation, so long ones need no more memory
than a letter for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ridepulse.llm.frames import stored

#: Costs of an edit by its letter, and of a truncated turn that stays.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
#: Parts into which conversations of one signature are dealt.
SALTS = 32

WHITE = " \t\n\x0b\f\r"

# States of the grammar, by the turn that came last, and the role that each asks for next.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_BY_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_NAMES = {USER: "user", ASSISTANT: "assistant"}

Choice = tuple[int, str, int]  # cost from here to the end, next edit, state after it


def _allowed(state: int, role: int) -> bool:
    return role == _NEXT[state] or (state == START and role == SYSTEM)


def _with_inserts(choices: list[Choice | None]) -> list[Choice]:
    """The best choice of each state, given the best ones that don't insert a turn here."""
    for _ in range(3):  # no state is more than three turns from any other
        for state, own in enumerate(choices):
            after = choices[_NEXT[state]]
            if after is not None:
                inserted = (COSTS["I"] + after[0], "I", _NEXT[state])
                choices[state] = inserted if own is None else min(own, inserted)
    return choices


#: The node of the empty ending: a conversation may stop before its first turn or after an assistant's.
END = _with_inserts([(0, "", START), None, None, (0, "", ASSISTANT)])


def node(symbol: str, rest: list[Choice]) -> list[Choice]:
    """The node of an ending that begins with ``symbol`` and goes on with the ending of ``rest``.

    Edits of equal cost are told apart by their letter; no state has two edits of one letter.
    """
    role, fault = _BY_INITIAL.get(symbol.lower()), TRUNCATED_COST if symbol.isupper() else 0
    choices = []
    for state in range(4):
        options = [(COSTS["D"] + rest[state][0], "D", state)]
        if symbol != "x":
            if role is not None and _allowed(state, role):
                options.append((COSTS["K"] + fault + rest[role][0], "K", role))
            options.append((COSTS["R"] + fault + rest[_NEXT[state]][0], "R", _NEXT[state]))
        choices.append(min(options))
    return _with_inserts(choices)


def cheapest_edits(signatures: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Cost and audit of each signature; those sorted from their ends share the most work."""
    nodes, before = [END], ""
    for signature in signatures:
        symbols = signature[::-1]
        shared = 0
        while shared < min(len(symbols), len(before)) and symbols[shared] == before[shared]:
            shared += 1
        del nodes[shared + 1 :]
        for symbol in symbols[shared:]:
            nodes.append(node(symbol, nodes[-1]))
        before = symbols
        audit, at, state = [], len(symbols), START
        while True:
            _, edit, state = nodes[at][state]
            if not edit:
                break
            audit.append(edit)
            at -= edit != "I"
        yield nodes[-1][START][0], "".join(audit)


def _summaries(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and its signature.

    A signature has a letter for each turn: the role's initial (``o`` for other
    roles), upper case where the text is truncated, or ``x`` for one that must go.
    """
    ending = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    copies = Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    initial = F.substring("role", 1, 1)
    marked = turns.repartition("conv").withColumn("copy", F.row_number().over(copies)).withColumn("ending", ending)
    marked = marked.sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "text", "copy").select(
        "conv",
        "turn",
        initial.alias("initial"),
        F.when(F.col("ending") == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
        .otherwise("")
        .alias("fault"),
    )
    made = "gaps long, blank long, duplicate long, truncated long, illegal long, signature string"
    names = ["conv", *(part.split()[0] for part in made.split(", "))]

    def summary(conv, numbers, faults, illegal, letters):
        first, last, distinct = numbers
        gaps = last - first + 1 - distinct if distinct else 0
        return [conv, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, "".join(letters)]

    def summarise(batches):
        own = None
        for batch in batches:
            done = []
            for conv, turn, initial, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if own is None or own[0] != conv:
                    if own is not None:
                        done.append(summary(*own))
                    own = [conv, [None, None, 0], dict.fromkeys(("blank", "duplicate", "truncated", ""), 0), 0, []]
                    before = None
                if turn is not None and turn != own[1][1]:
                    own[1] = [turn if own[1][0] is None else own[1][0], turn, own[1][2] + 1]
                own[2][fault] += 1
                own[3] += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                letter = initial if initial in _BY_INITIAL else "o"
                own[4].append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
            yield from _batches(done, names, batch.schema.field(0).type)
        if own is not None:
            yield from _batches([summary(*own)], names, batch.schema.field(0).type)

    return marked.mapInArrow(summarise, f"conv {turns.schema['conv'].dataType.simpleString()}, {made}")


def _batches(rows: list, names: list[str], key: pa.DataType) -> Iterator[pa.RecordBatch]:
    if rows:
        columns = list(zip(*rows, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], key), *map(pa.array, columns[1:])], names=names)


def _solved(summaries: DataFrame) -> DataFrame:
    """``summaries`` with the cost and the audit of the cheapest repair."""

    def solve(batches):
        for batch in batches:
            found = list(zip(*cheapest_edits(batch.column(0).to_pylist()), strict=True))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(found[0], pa.int64()), pa.array(found[1])], names=["signature", "cost", "audit"]
                )

    salted = summaries.withColumn("salt", F.pmod(F.xxhash64("conv"), F.lit(SALTS)))
    pairs = salted.groupBy("signature", "salt").agg(F.count(F.lit(1)).alias("n"))
    distinct = pairs.groupBy("signature").agg(F.collect_list("salt").alias("salts"))
    by_end = distinct.select("signature").repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
    edits = by_end.mapInArrow(solve, "signature string, cost long, audit string")
    edits = edits.join(distinct, "signature").withColumn("salt", F.explode("salts")).drop("salts")
    return salted.join(edits, ["signature", "salt"]).drop("salt", "signature")


def _edited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Repaired turns ``(conv, role, text)``, after a first one of each conversation without role and text.

    ``rows`` are ``(conv, role, text)`` in order; before the turns of a conversation
    comes its audit as text, without a role.
    """
    conv, edits, state = None, iter(""), START
    for own, role, text in rows:
        if role is None:
            yield from ((conv, *turn) for turn in _inserted(edits, state))
            conv, edits, state = own, iter(text), START
            yield conv, None, None
            continue
        while (edit := next(edits)) == "I":
            state = _NEXT[state]
            yield conv, _NAMES[state], ""
        if edit == "K":
            state = _BY_INITIAL[role[0]]
            yield conv, role, text
        elif edit == "R":
            state = _NEXT[state]
            yield conv, _NAMES[state], text
    yield from ((conv, *turn) for turn in _inserted(edits, state))


def _inserted(edits: Iterator[str], state: int) -> Iterator[tuple[str, str]]:
    """The turns inserted after the last one."""
    for _ in edits:
        state = _NEXT[state]
        yield _NAMES[state], ""


def _turns(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    return rows.select(
        F.col(key).alias("conv"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's audit and then its turns, in order within a partition."""
    heads = audits.select("conv", F.lit(0).alias("kind"), F.col("audit").alias("text"))
    both = turns.withColumn("kind", F.lit(1)).unionByName(heads, allowMissingColumns=True).repartition("conv")
    order = ["conv", "kind", F.col("turn").asc_nulls_first(), "role", "text"]
    return both.sortWithinPartitions(*order).select("conv", "role", "text")


def conversation_audits(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv`` and its faults, cost and audit, for every conversation of ``rows``.

    Turns are taken in order of ``turn``, nulls first, then of role and text.  A null
    role or text counts as one space, and rows with a null key make up one
    conversation.  Each turn has one fault at most: ``blank`` without any text,
    ``duplicate`` where role and text came before, ``truncated`` where the text
    doesn't end a sentence.  ``gaps`` counts the missing turn numbers, ``illegal``
    the neighbouring turns whose roles can't follow each other.  ``audit`` has a
    letter for each edit: keep, rerole, delete or insert; of equally cheap ones the
    first in the alphabet.  Other columns are ignored; no rows give no rows.
    """
    return stored(_solved(stored(_summaries(_turns(rows, key, turn, role, text)), "conversations")), "conversation-audits")


def repaired_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations of ``rows``: ``conv, place, role, text``, places from 0."""
    turns = _turns(rows, key, turn, role, text)
    audits = conversation_audits(rows, key, turn, role, text)
    key_field = turns.schema["conv"].dataType
    key_type = to_arrow_type(key_field)

    def repair(batches):
        done, place = [], 0
        for conv, own_role, own_text in _edited(_rows(batches)):
            if own_role is None:
                place = 0
                continue
            done.append((conv, place, own_role, own_text))
            place += 1
            if len(done) == 1000:
                yield from _batches(done, ["conv", "place", "role", "text"], key_type)
                done = []
        yield from _batches(done, ["conv", "place", "role", "text"], key_type)

    return _with_audits(turns, audits).mapInArrow(repair, f"conv {key_field.simpleString()}, place long, role string, text string")


def repair_reports(
    rows: DataFrame,
    keys: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """:func:`conversation_audits` with ``repaired_sha256``, the digest of the repaired turns.

    The digest is that of the lines ``role:text``.  ``keys`` (by default those of
    ``rows``) has the conversations to report in its column ``key``, repeats
    included; one without turns has no faults and an empty audit and text.
    """
    turns = _turns(rows, key, turn, role, text)
    audits = conversation_audits(rows, key, turn, role, text)
    key_field = turns.schema["conv"].dataType
    key_type = to_arrow_type(key_field)

    def digest(batches):
        names = ["conv", "repaired_sha256"]
        done, own, sha, first = [], None, None, True
        for conv, own_role, own_text in _edited(_rows(batches)):
            if own_role is None:
                if sha is not None:
                    done.append((own, sha.hexdigest()))
                own, sha, first = conv, hashlib.sha256(), True
                if len(done) >= 1000:
                    yield from _batches(done, names, key_type)
                    done = []
                continue
            sha.update(("" if first else "\n").encode() + own_role.encode() + b":" + own_text.encode())
            first = False
        if sha is not None:
            done.append((own, sha.hexdigest()))
        yield from _batches(done, names, key_type)

    digests = _with_audits(turns, audits).mapInArrow(digest, f"conv {key_field.simpleString()}, repaired_sha256 string")
    wanted = (rows if keys is None else keys).select(F.col(key).alias("conv")).distinct()
    for part in (audits, digests):
        part = part.withColumnRenamed("conv", "_conv")
        wanted = wanted.join(part, F.col("conv").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return wanted.select(
        F.col("conv").alias(key),
        *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
