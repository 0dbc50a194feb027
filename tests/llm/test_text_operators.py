"""Operators on texts against plain Python over small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loginlens.llm.classlm import exchange, learn_classes, score_texts
from loginlens.llm.lines import LineField, FEATURES, apply_rules, keep_good, learn_field
from loginlens.llm.quality import learn_quality, score_quality
from loginlens.llm.repeats import STRETCH_TYPES, mark_repeats, remove_repeats, without_repeats
from loginlens.llm.similar import similar_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def made_up_texts() -> dict[int, str | None]:
    """Random words, near copies, shared passages, and odd texts."""
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    texts = {i: text(pick.randint(1, 200)) for i in range(60)}
    passage = text(60)
    for i in range(60, 80):
        texts[i] = text(30) + "\n" + passage + " " + text(40)
    original = text(150).split()
    for i in range(80, 110):
        copy = list(original)
        copy[pick.randrange(150)] = "new"
        texts[i] = " ".join(copy)
    odd = [None, "", " \n\t", "Aa", "aA", "x" * 450, "ab" * 300, "a\x00b" * 90, "é" * 150, texts[5], texts[5], "one two three four", " one\nTWO three  four "]
    return texts | dict(enumerate(odd, 200))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns that the operators use themselves must not get in their way
    rows = [(k, v, "size", 7) for k, v in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, text_key int").repartition(5)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_repeated_strings_go(docs, texts):
    got, length = by_id(remove_repeats(docs)), 200
    data = {k: (v or "").encode() for k, v in texts.items()}
    seen = collections.Counter(b[i : i + length] for b in data.values() for i in range(len(b) - length + 1))
    for k, b in data.items():
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        left = bytes(x for x, g in zip(b, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert tuple(got[k])[1:] == (len(b), gone.sum(), runs, hashlib.sha256(left).hexdigest()), k


def test_crowded_anchors_are_split_without_loss(docs):
    assert by_id(remove_repeats(docs, together=3)) == by_id(remove_repeats(docs))


def test_cut_texts_keep_their_columns(docs, texts):
    kept = without_repeats(docs)
    assert kept.columns == docs.columns
    rows = by_id(kept)
    assert 205 not in rows and 209 not in rows  # nothing is left of them
    assert rows[0].text == texts[0] and rows[0].node == "size" and rows[0].text_key == 7


def test_marking_repeats_takes_little_more_than_the_texts():
    # 8,000 made-up stretches: the same random bytes four times around each anchor
    n, pick = 8000, np.random.default_rng(5)
    texts = [pick.bytes(336) for _ in range(n // 4)]
    near, none = np.repeat(np.arange(n // 4), 4), np.zeros(n, np.int32)
    columns = [near, np.arange(n), none, none + 136, none + 136, pa.array([texts[k] for k in near], pa.binary()), none + 1]
    rows = pa.table(columns, schema=STRETCH_TYPES)
    tracemalloc.start()
    found = pa.Table.from_batches(mark_repeats(200)(iter(rows.to_batches())))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(zip(*found.to_pydict().values())) == [(k, 0, 336) for k in range(n)]
    assert most < 8 * n * 336


def test_similar_texts_link(docs, texts):
    got = by_id(similar_components(docs, width=4, percent=85))
    sets = {}
    for k, v in texts.items():
        w = WORD.findall((v or "").translate(LOWER))
        sets[k] = {tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set()
    least = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == {k: (len(s), least[k]) for k, s in sets.items()}
    assert sum(x == 80 for x in least.values()) > 20


def test_rule_counts(spark):
    lines = "same line of text here\n" * 3
    texts = {1: lines + "a # b | c <d>\n\n", 2: None, 3: "w " * 19, 4: " ".join(map(str, range(20))), 5: "é ü" + " x" * 30}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    field = LineField(np.zeros(len(FEATURES)), np.zeros((2, 2)), 0.0)  # all lines are content
    got = by_id(apply_rules(docs, field))
    for k, text in texts.items():
        words = WORD.findall(text or "")
        runs = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        full = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(full) - len(set(full)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and r.kept == (not r.base_failed)


def test_field_finds_boilerplate_lines(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    field = learn_field(docs, labels.filter(~held))
    got = apply_rules(docs, field).join(labels, "doc_id").filter(held).filter("not base_failed").collect()
    assert np.mean([r.kept == bool(r.quality) for r in got]) > 0.95
    assert keep_good(docs, field).columns == docs.columns
    assert learn_field(docs, labels.limit(0)).least_content == 0


def test_field_learns_from_every_labelled_text(spark):
    order = [r.id for r in spark.range(3200).orderBy(F.xxhash64("id"), "id").collect()]
    poor, good = order[:1600], order[1600:]
    plain = "the words of a text that says something\nand goes on for another line."
    # made-up boilerplate in 100 texts only, the last ones in the order of their hashes
    texts = {i: plain for i in order} | {i: "## $$ %% ||\n" * 3 + plain for i in poor[-100:]}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in set(good))) for i in order], "doc_id long, quality int")
    assert learn_field(docs, labels).weights[FEATURES.index("many symbols")] > 0


def test_quality_on_held_out_labels(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_quality(docs, labels.filter(~held))
    scored = score_quality(docs.select("doc_id", "text"), model)
    got = scored.join(labels, "doc_id").filter(held).collect()
    assert np.mean([r.predicted == r.quality for r in got]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert learn_quality(docs, labels.filter("quality = 1")).score(np.zeros(0, int), np.zeros(1, int))[0] > 0.99


def test_language_model(docs, texts):
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    got = by_id(score_texts(docs.select("doc_id", "text"), learn_classes(docs.filter(~held), classes=8)))
    tokens = {k: [*WORD.findall((v or "").translate(LOWER)), None] for k, v in texts.items()}
    counts = collections.Counter(w for k, ws in tokens.items() if zlib.crc32(str(k).encode()) % 7 != 2 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for k, words in tokens.items():
        r = got[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert r.score < 0


def test_less_frequent_words_have_classes_of_their_own(spark):
    # made-up words of two kinds that take turns; all end alike, so only their neighbours tell them apart
    pick = random.Random(5)
    kinds = [[f"{kind}{i}ing" for i in range(900)] for kind in "ab"]
    often = [k[:300] for k in kinds]
    texts = [" ".join(pick.choice(pick.choice((often, kinds))[i % 2]) for i in range(200)) for _ in range(300)]
    model = learn_classes(spark.createDataFrame([(x,) for x in texts], "text string"), classes=4)
    a, b = (" ".join(k[i] for i in range(400, 420)) for k in kinds)
    turns = " ".join(w for pair in zip(a.split(), b.split()) for w in pair)
    got = by_id(score_texts(spark.createDataFrame([(1, turns), (2, f"{a} {b}")], "doc_id long, text string"), model))
    assert math.isclose(got[1].base_score, got[2].base_score)
    assert got[1].score > got[2].score + 20


def test_exchange_puts_like_words_together():
    moves = np.zeros((9, 9))
    for a, b in ((range(1, 5), range(5, 9)), (range(5, 9), range(1, 5))):  # two kinds of words take turns
        moves[np.ix_(a, b)] = 10
    of = exchange(moves, 3)
    assert len(set(of[1:5])) == 1 and len(set(of[5:])) == 1 and of[1] != of[5]


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    for df in (remove_repeats(none), similar_components(none), score_texts(none.select("doc_id", "text"), learn_classes(none))):
        assert df.count() == 0
