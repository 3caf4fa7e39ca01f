"""The text operators on small rows made up for these tests, odd ones included."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ridepulse.llm import (
    byte_bpe,
    count_filter,
    exact_dedup,
    html_text,
    jaccard_join,
    language,
    packing,
    quality,
    scoring,
    substring_dedup,
    token_counts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, salt string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ba", "Ke", "li", "mo", "né", "ru", "the") for b in ("", "ta", "s", "ing", ".")]
    long = [rng.choice(vocabulary) + str(rng.randrange(400)) for _ in range(400)]
    passage = " ".join(rng.choice(vocabulary) + str(i) for i in range(60))
    near = long[:200] + ["changed"] + long[201:]
    return [
        None, "", " \n\t ", "!?", "one two", "one two", " ".join(long), " ".join(near), " ".join(long).upper(),
        f"before {passage} after", f"{passage}\nother words", "again and " * 120, "x" * 40_000, passage.lower(), "one two",
    ]


@pytest.fixture(scope="module")
def rows():
    return [(i, text, "en" if i % 2 else "fr", "clash") for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_exact_copies(docs, rows):
    found = _by_id(exact_dedup.duplicate_groups(docs))
    for key, text, *_ in rows:
        group = [i for i, other, *_ in rows if (other or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(found[key]) == (key, max(group), len(group), key == max(group), digest)
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted({row.keep_id for row in found.values()})


def test_dropping_copies_moves_texts_twice(spark):
    # Made-up rows: null and empty texts are alike, and a null key stays only without any other.
    docs = spark.createDataFrame([(1, "a", "x"), (3, "a", "y"), (None, "a", "z"), (None, "b", "n"), (5, None, "u"), (4, "", "v")], "doc_id long, text string, source string")
    kept = exact_dedup.drop_copies(docs)
    assert {tuple(row) for row in kept.collect()} == {(3, "a", "y"), (None, "b", "n"), (5, None, "u")}
    plan = spark._jvm.PythonSQLUtils.explainString(kept._jdf.queryExecution(), "simple").split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 2


def _shingles(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents(docs, rows):
    sets = {key: _shingles(text) for key, text, *_ in rows}
    heads = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    heads[a] = heads[b] = min(heads[a], heads[b])
    found = _by_id(jaccard_join.similar_documents(docs))
    assert {key: tuple(row) for key, row in found.items()} == {k: (k, len(sets[k]), heads[k]) for k in sets}


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for size in (*range(1, 40), 100, 255, 256, 1000):
        shared = np.sort(rng.integers(0, 2**63, size, dtype=np.int64).astype(np.uint64))
        for part in range(size // 3 + 1):
            own = shared[part:]
            if len(own) and 4 * len(own) >= 3 * size:
                frequent = shared[: size // 2]
                given = [set(jaccard_join.signatures(s, frequent, np.full(len(frequent), 9))) for s in (shared, own)]
                assert given[0] & given[1], (size, part)


def test_sketches_lose_no_similar_sets():
    random = np.random.default_rng(5)
    for size in (1, 4, 60, 1020, 1030, 5000):
        whole = np.unique(random.integers(0, 2**64, size, dtype=np.uint64))
        unlike = np.unique(random.integers(0, 2**64, size, dtype=np.uint64))
        sets = [whole, whole[: -(-3 * size // 4)], unlike]
        fine = [jaccard_join.sketch(own, jaccard_join.fine_parts(len(own))).tobytes() for own in sets]
        sizes = np.array([len(own) for own in sets])
        assert jaccard_join.least_difference(fine[0], fine[1]) <= sizes[:2].sum() // 7
        a, b = jaccard_join.links_by_sketches(np.arange(3), sizes, fine)
        assert set(zip(a.tolist(), b.tolist(), strict=True)) == {(0, 1)}


def test_repeated_passages(docs, rows):
    split = {key: WORD.findall(text or "") for key, text, *_ in rows}
    seen = Counter(tuple(w[i : i + 35]) for w in split.values() for i in range(len(w) - 34))
    found = _by_id(substring_dedup.repeated_passages(docs, ["doc_id"]))
    for key, words in split.items():
        covered = {k for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for k in range(i, i + 35)}
        assert {k for a, b in found[key].passages for k in range(a, b)} == covered
    assert substring_dedup.drop_passages(docs).columns == docs.columns


def test_tokenizers(docs, rows):
    import tiktoken
    from tokenizers import Tokenizer

    path = token_counts.tokenizer_file(token_counts.TOKENIZER)
    library = Tokenizer.from_file(path)
    counts = _by_id(token_counts.token_counts(docs, path, ["doc_id"]))
    ranks_path = token_counts.tokenizer_file(byte_bpe.RANKS)
    other = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={}
    )
    encoded = byte_bpe.encoded_texts(docs, ranks_path, ["doc_id"])
    decoded = _by_id(byte_bpe.decoded_texts(encoded, ranks_path, ["doc_id"]))
    encoded = _by_id(encoded)
    for key, text, *_ in rows:
        assert counts[key].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids)
        assert encoded[key].ids == other.encode_ordinary(text or "")
        assert decoded[key].text == (text or "")


def test_pretokens_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    from ridepulse.llm.pretokens import PieceIds

    with open(token_counts.tokenizer_file(token_counts.TOKENIZER), encoding="utf-8") as file:
        tokenizer_json = file.read()
    library, ids, rng = Tokenizer.from_str(tokenizer_json), PieceIds(tokenizer_json), random.Random(7)
    parts = [*"abZ'sdtl 1é\u0301\u0130\u03a3\u03c3.!<|>\n\t\x1c\x85\xa0\u2028\u2019\u6f22\u1100\u1161", "<|endoftext|>", "'LL", "\U0001f600"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.encode(text) == b"".join(one.to_bytes(4, "little") for one in expected), ascii(text)


def test_tasks_of_a_process_count_tokens_with_one_tokenizer(monkeypatch):
    import tokenizers

    from ridepulse.llm.pretokens import piece_ids

    with open(token_counts.tokenizer_file(token_counts.TOKENIZER), encoding="utf-8") as file:
        tokenizer_json = file.read()
    library, made = tokenizers.Tokenizer, []

    class Counted:
        @staticmethod
        def from_str(text):
            made.append(text)
            return library.from_str(text)

    monkeypatch.setattr(tokenizers, "Tokenizer", Counted)
    piece_ids.cache_clear()
    words = ["house", "unbelievably", "\u6f22\u5b57", "<|endoftext|>"]
    batch = pa.RecordBatch.from_pydict({"word": [word.encode("utf-8") for word in words], "n": [1] * len(words)})
    expected = [len(library.from_str(tokenizer_json).encode(word, add_special_tokens=False).ids) for word in words]
    for _ in range(3):
        (found,) = token_counts.pieces_added([batch], tokenizer_json)
        assert found.column(2).to_pylist() == expected
    assert len(made) == 1


def test_packing(docs):
    placed = packing.pack_documents(docs.union(docs)).collect()
    ends: dict[int, int] = {}
    for row in sorted(placed, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= packing.CAPACITY
    assert len(ends) <= -(-sum(ends.values()) // packing.CAPACITY) + 1


def test_language(spark, docs):
    made = [(i, ("the house and the garden " if i % 2 else "la maison et le jardin ") * 3, "en" if i % 2 else "fr", "") for i in range(20)]
    model = language.fit(spark.createDataFrame(made, SCHEMA))
    found = _by_id(language.predict(docs, model, ["doc_id"]))
    assert [found[i].lang_pred for i in range(4)] == ["und"] * 4
    own = _by_id(language.predict(spark.createDataFrame(made, SCHEMA), model, ["doc_id"]))
    assert all(own[i].lang_pred == lang for i, _, lang, _ in made)


def test_texts_without_letters_go_with_and_without_labels(docs, rows):
    from pyspark.sql import functions as F

    lettered = [key for key, text, *_ in rows if any(c.isalpha() for c in text or "")]
    for given in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        kept = language.drop_undetermined(given)
        assert kept.columns == docs.columns
        assert sorted(row.doc_id for row in kept.collect()) == lettered


def test_quality(docs, rows):
    found = _by_id(quality.repetition_quality(docs))
    for key, text, *_ in rows:
        words = WORD.findall(text or "")
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
        assert (found[key].n_words, found[key].word_chars, found[key].n_repeat_words) == (
            len(words), sum(map(len, words)), len(covered),
        )
    assert found[6].kept and not found[11].kept


def test_scores(docs, rows):
    from pyspark.sql import functions as F

    found = _by_id(scoring.language_model_scores(docs.withColumn("training", F.col("doc_id") < 10), "training", ["doc_id"]))
    fold = lambda text: WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")) + [None]
    counts = Counter(token for key, text, *_ in rows if key < 10 for token in fold(text))
    for key, text, *_ in rows:
        assert found[key].n_tokens == len(fold(text))
        assert found[key].n_known == sum(counts[token] > 0 for token in fold(text))
        assert found[key].score < 0


@pytest.mark.parametrize("filter_bytes", [0, 60, 1 << 26])
def test_scores_count_every_sequence(docs, rows, monkeypatch, filter_bytes):
    from pyspark.sql import functions as F

    monkeypatch.setattr(scoring, "FILTER_BYTES", filter_bytes)
    found = _by_id(scoring.language_model_scores(docs.withColumn("training", F.col("doc_id") < 10), "training", ["doc_id"]))
    fold = lambda text: [None, *WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")), None]
    counts, pairs = Counter(), Counter()
    for _, text, *_ in rows[:10]:
        counts.update(fold(text)[1:])
        pairs.update(zip(fold(text), fold(text)[1:]))
    edges = [math.ceil(1.5**k - 1e-9) for k in range(40)]

    def rounded(n):
        return next(((a + b - 1) / 2 for a, b in zip(edges, edges[1:]) if a <= n < b), 0)

    for key, text, *_ in rows:
        score = 0
        for a, b in zip(fold(text), fold(text)[1:]):
            share = (rounded(counts[b]) + 1) / (counts.total() + len(counts) + 1)
            before = rounded(counts[a])
            score += math.log10((min(rounded(pairs[a, b]), before) + 2000 * share) / (before + 2000))
        # A filter takes a few unseen sequences for seen ones.
        assert found[key].score == pytest.approx(score, rel=0.005 if filter_bytes else 1e-9)


def test_looked_up_scores_are_stored_before_words_are_looked_up(docs, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(scoring, "FILTER_BYTES", 60)
    found = scoring.language_model_scores(docs.withColumn("training", F.lit(True)), "training", ["doc_id"])
    assert any("/text-scores/" in name for name in found.inputFiles())


def test_looked_up_texts_keep_little_of_what_the_filter_knows(spark):
    rng = random.Random(3)
    made = [(i, " ".join(rng.choice("abcde") for _ in range(500)) + f" rare{i}") for i in range(60)]
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(1)
    model = scoring.fit(docs.where("doc_id < 50"), 25_100, 56)
    asked = scoring._questions(docs, model, spark.sparkContext.broadcast(model.frequent), "doc_id", "text").collect()
    # The last ten texts have a word each that is new; it is asked for, as are the pairs that have it.
    assert 0 < sum(len(row["keys"]) for row in asked if row["keys"]) <= 10 * 3 * 6
    assert sum(len(row["levels"]) for row in asked if row["levels"]) < 60 * 502 / 8


def test_remembered_levels_are_those_of_the_filter(spark):
    made = [(key, 1 + key % 9) for key in range(1, 2000)]
    held = count_filter.build(spark.createDataFrame(made, "key long, level int"), sum(level for _, level in made))
    searched = count_filter.Remembering(held)
    for first in (0, 500, 1000):
        keys = np.arange(first, first + 1500, dtype=np.uint64).repeat(2)
        assert (searched.levels(keys) == held.levels(keys)).all()
    assert len(searched.keys) > 1000


def test_main_text():
    page = (
        "<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>Some &amp; more<br>text<p>End</article>"
        "<div class='comments'><p>Reader says</p></div><footer>Imprint</footer>"
    )
    assert html_text.main_text(page) == "Title\n\nSome & more text\n\nEnd"
    assert html_text.main_text(None) == html_text.main_text("<script>var a</script>") == ""


def test_main_text_keeps_short_blocks():
    long, links = "many words " * 50, "<div><a href=/a>First</a></div><div><a href=/b>Second</a></div>"
    short = "<ul><li>short item</ul><table><tr><td>7</table><div><p>brief</div>"
    kept = f"{long.strip()}\n\nshort item\n\n7\n\nbrief"
    assert html_text.main_text(f"<body><div>{links}</div><div><p>{long}</p>{short}</div>") == kept
    assert html_text.main_text(f"<body><div>{links}</div><div><div><p>{long}</div>{short}</div>") == kept
    assert html_text.main_text(f"<div>{links}</div><article>{long}</article><article>{short}</article>") == kept
    # Long text beside a teaser that is an article.
    assert html_text.main_text(f"<div>{links}</div><div><p>{long}</div><article>teaser</article>") == f"{long.strip()}\n\nteaser"


ARTICLE = "<article class='post tag-search'>{}</article>"


@pytest.mark.parametrize("around", [
    *(wrapper.format(inner) for inner in (ARTICLE, "{}") for wrapper in (
        "<div class='content no-sidebar'>{}</div>", "<div id=page-with-sidebar>{}</div>", "<main class='site-main search'>{}</main>",
    )),
    f"<div class=search><section class=widget>{ARTICLE}</section></div><div class=sidebar>Popular</div><p>Imprint</p>",
])
def test_main_text_in_wrappers_with_names(around):
    text = "many words " * 50
    blocks = f"<h2 id=search>Finding</h2><p>{text}</p><div class=comments><article class=comment>Reader says</article></div>"
    found = html_text.main_text(f"<body><nav>Home</nav>{around.format(blocks)}<div class=site-footer>End</div>")
    assert found == f"Finding\n\n{text.strip()}"


def test_main_text_leaves_comments_and_teasers_out():
    text = "many words " * 50
    rest = "<div id=comments><article>Reader says</article></div><div class=related-posts><article>Next</article></div>"
    assert html_text.main_text(f"<body><div><p>{text}</p></div>{rest}") == text.strip()


@pytest.mark.parametrize("work", [
    exact_dedup.duplicate_groups, jaccard_join.similar_documents, quality.repetition_quality, packing.pack_documents,
    substring_dedup.drop_passages, language.drop_undetermined,
])
def test_empty_table(spark, work):
    assert work(spark.createDataFrame([], SCHEMA)).count() == 0
