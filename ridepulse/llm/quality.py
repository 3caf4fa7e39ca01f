"""Quality rules on repetition: how much of a text lies in repeated word sequences and lines.

Rolling hashes give all sequences of several lengths at once.  A text fails when
the characters inside sequences of ``n`` words that it had before exceed
a share of its characters, which falls as ``n`` grows, or when repeated lines
hold too many of its lines or characters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ridepulse.llm.frames import map_texts, table
from ridepulse.llm.texts import Block, Words, mix, repeated, sequence_hashes, sums_by_text, text_rows, words

#: Largest share of a text's word characters inside repeated sequences, by their number of words.
SEQUENCE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of lines that repeat an earlier one, and of word characters in such lines.
LINE_LIMIT, LINE_CHARS_LIMIT = 0.30, 0.20
#: Fewest words, and largest percentage of words inside repeated three-word sequences.
MIN_WORDS, REPEAT_WORDS_PERCENT = 50, 50

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, sequence_share double, line_chars_share double"

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def in_repeats(found: Words, size: int, first: bool = True) -> np.ndarray:
    """For each word, whether a sequence of ``size`` words around it is in its text more than once.

    Without ``first``, only the later occurrences of a sequence count.
    """
    at, hashes = found.windows(size)
    text = np.searchsorted(found.bounds, at, side="right").astype(np.uint64)
    at = at[repeated(hashes + mix(text), first)]
    edges = np.bincount(at, minlength=len(found.hashes) + 1) - np.bincount(
        at + size, minlength=len(found.hashes) + 1
    )
    return np.cumsum(edges[:-1]) > 0


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the lines of a block, split at line feeds."""
    feeds = np.flatnonzero(block.data == 0x0A)
    starts = np.sort(np.concatenate([block.offsets[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([feeds, block.offsets[1:]]), kind="stable")
    per_text = 1 + np.diff(np.searchsorted(feeds, block.offsets))
    return starts, ends, text_rows(per_text)


def measures(block: Block) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text of a block."""
    found = words(block)
    n_words = found.counts
    leads = (block.data & 0xC0) != 0x80
    points = np.concatenate([[0], np.cumsum(leads)])
    word_points = points[found.ends] - points[found.starts]
    word_chars = sums_by_text(word_points, found.bounds)
    n_symbols = sums_by_text(_SYMBOLS[block.data], block.offsets)

    starts, ends, line_text = _lines(block)
    first_word, last_word = np.searchsorted(found.starts, starts), np.searchsorted(found.starts, ends)
    filled = last_word > first_word
    starts, ends, line_text = starts[filled], ends[filled], line_text[filled]
    char_sums = np.concatenate([[0], np.cumsum(word_points)])
    line_chars = char_sums[last_word[filled]] - char_sums[first_word[filled]]
    keys = sequence_hashes(_codes(block.data), starts, ends) + mix(line_text.astype(np.uint64) + np.uint64(1))
    again = repeated(keys, first=False)
    n_lines = np.bincount(line_text, minlength=len(block))
    n_dup_lines = np.bincount(line_text[again], minlength=len(block))
    chars = np.maximum(word_chars, 1)
    line_chars_share = np.bincount(line_text[again], weights=line_chars[again], minlength=len(block)) / chars

    n_repeat_words = sums_by_text(in_repeats(found, 3), found.bounds)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > REPEAT_WORDS_PERCENT * n_words)
    repeats = np.zeros(len(block), dtype=bool)
    largest = np.zeros(len(block))
    for size, limit in SEQUENCE_LIMITS.items():
        share = sums_by_text(word_points * in_repeats(found, size, first=False), found.bounds) / chars
        repeats |= share > limit
        largest = np.maximum(largest, share)
    repeats |= (n_dup_lines > LINE_LIMIT * n_lines) | (line_chars_share > LINE_CHARS_LIMIT)
    kept = ~base_failed & ~repeats
    return [
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, largest, line_chars_share,
    ]


def _codes(data: np.ndarray) -> np.ndarray:
    return mix(data.astype(np.uint64) + np.uint64(1))


def repetition_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Repetition measures of every row and whether it passes the rules.

    A null or empty text has no words, so it fails for having too few.  Repeated
    rows are judged one by one; no rows give no rows.
    """
    return map_texts(docs, text, [key], MEASURES, measures)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition_quality(table(spark, tables_dir, "documents"))
