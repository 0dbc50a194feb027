"""Quality rules: counts of suspicious text, and a content share by line labels.

A linear-chain conditional random field labels each line as content or
boilerplate; Viterbi decoding gives the best sequence for a whole text. The
share of word characters in content lines decides whether a text is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm.textarrays import Texts, Words, find_words, mixed, span_hash, text_slices, window_hashes
from loginlens.session import materialize

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
NOT_CONTINUED = np.arange(256) & 0xC0 != 0x80  # bytes that begin a character
UPPER, LOWER, DIGITS, MARKS = (np.zeros(256, bool) for _ in range(4))
UPPER[ord("A") : ord("Z") + 1] = LOWER[ord("a") : ord("z") + 1] = DIGITS[ord("0") : ord("9") + 1] = True
MARKS[list(b"!?;:=/\\{}[]()_~^+\"'")] = True

FEATURES = [
    "always", "few words", "many words", "some symbols", "many symbols", "many marks", "many capitals",
    "many digits", "repeats an earlier line", "few different words", "very few different words", "ends a sentence",
]


@dataclass
class Measures:
    """Counts per text, and the features and word characters of its lines."""

    counts: dict[str, np.ndarray]
    lines: np.ndarray
    line_chars: np.ndarray
    line_row: np.ndarray


def _sums(running: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return running[bounds[1:]] - running[bounds[:-1]]


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _seen_before(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether an earlier element of the same row has the same key."""
    own = mixed(keys + mixed(rows.astype(np.uint64) + np.uint64(1)))
    later = np.ones(len(keys), bool)
    later[np.unique(own, return_index=True)[1]] = False
    return later


def repeated_words(hashes: np.ndarray, words: Words, width: int = 8) -> np.ndarray:
    """Whether each word lies in a run of ``width`` words that its text has twice."""
    runs, first = window_hashes(hashes, words.row, width)
    own = mixed(runs + mixed(words.row[first].astype(np.uint64) + np.uint64(1)))
    _, group, size = np.unique(own, return_inverse=True, return_counts=True)
    first = first[size[group] > 1]
    change = np.bincount(first, minlength=len(hashes) + 1) - np.bincount(first + width, minlength=len(hashes) + 1)
    return np.cumsum(change)[: len(hashes)] > 0


def measure(texts: Texts) -> Measures:
    data, words = texts.data, find_words(texts)
    running = texts.prefix_hash()
    hashes = span_hash(running, words.start, words.end)
    word_bounds = np.concatenate([[0], np.cumsum(words.counts)])

    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.start] = 1
    in_word[words.end] -= 1
    letters = _running(np.cumsum(in_word[:-1], dtype=np.int8).astype(bool) & NOT_CONTINUED[data])
    symbols = _running(SYMBOLS[data])

    breaks = np.flatnonzero(data == 10)
    ends = np.sort(np.concatenate([breaks, texts.bounds[1:]]), kind="stable")
    starts = np.sort(np.concatenate([breaks + 1, texts.bounds[:-1]]), kind="stable")
    row = np.repeat(np.arange(texts.rows), np.diff(np.searchsorted(breaks, texts.bounds)) + 1)
    first_word, last_word = np.searchsorted(words.start, starts), np.searchsorted(words.start, ends)
    full = last_word > first_word
    starts, ends, row, first_word, last_word = (x[full] for x in (starts, ends, row, first_word, last_word))
    again = _seen_before(span_hash(running, starts, ends), row)

    counts = {
        "n_words": words.counts,
        "word_chars": _sums(letters, texts.bounds),
        "n_symbols": _sums(symbols, texts.bounds),
        "n_dup_lines": np.bincount(row[again], minlength=texts.rows),
        "n_repeat_words": _sums(_running(repeated_words(hashes, words)), word_bounds),
    }

    chars = letters[ends] - letters[starts]
    part = lambda kind, of=chars: (lambda r: (r[ends] - r[starts]) / np.maximum(of, 1))(_running(kind[data]))
    size = last_word - first_word
    line_of_word = np.repeat(np.arange(len(starts)), size)
    new = _running(~_seen_before(hashes, line_of_word))
    different = (new[last_word] - new[first_word]) / size
    upper, last = part(UPPER), data[words.end[last_word - 1] - 1] if len(starts) else data[:0]
    features = [
        np.ones(len(starts), bool), size < 4, size > 12, part(SYMBOLS) > 0.02, part(SYMBOLS) > 0.1, part(MARKS) > 0.1, upper > 0.5,
        part(DIGITS) > 0.2, again, (size > 7) & (different < 0.6), (size > 7) & (different < 0.3), np.isin(last, list(b".!?:")),
    ]
    return Measures(counts, np.stack(features, 1).astype(np.float64), chars, row)


@dataclass
class LineField:
    """A trained field: ``weights`` by feature and ``moves`` from label to label
    (0 content, 1 boilerplate), and the least content share of a kept text."""

    weights: np.ndarray
    moves: np.ndarray
    least_content: float


def _in_step(rows: np.ndarray) -> Iterator[np.ndarray]:
    """The first lines of all texts, then their second ones and so on."""
    if not len(rows):
        return
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    size = np.diff(np.append(first, len(rows)))
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    left = len(first)
    for step in range(int(size[0])):
        left = int(np.searchsorted(-size[:left], -step, "left"))
        yield first[:left] + step


def label_lines(field: LineField, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The best labels of all lines (Viterbi): true for content."""
    score = np.zeros((len(rows), 2))
    score[:, 1] = features @ field.weights
    came = np.zeros((len(rows), 2), np.int8)
    steps = list(_in_step(rows))
    for now in steps[1:]:
        paths = score[now - 1][:, :, None] + field.moves
        came[now] = paths.argmax(1)
        score[now] += paths.max(1)
    label = score.argmax(1)
    for now in reversed(steps[1:]):
        follows = came[now, label[now]]
        label[now - 1] = follows
    return label == 0


def _expected(scores: np.ndarray, moves: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: the chance of boilerplate per line, and of each move."""
    steps = list(_in_step(rows))
    ahead, behind = np.stack([np.zeros(len(rows)), scores], 1), np.zeros((len(rows), 2))
    for now in steps[1:]:
        ahead[now] += np.logaddexp.reduce(ahead[now - 1][:, :, None] + moves, axis=1)
    for now in reversed(steps[1:]):
        emit = np.stack([np.zeros(len(now)), scores[now]], 1)
        behind[now - 1] = np.logaddexp.reduce(moves + (emit + behind[now])[:, None, :], axis=2)
    both = ahead + behind
    total = np.logaddexp(both[:, 0], both[:, 1])
    later = np.concatenate([np.zeros(0, int), *steps[1:]])
    emit = np.stack([np.zeros(len(later)), scores[later]], 1)
    pair = ahead[later - 1][:, :, None] + moves + (emit + behind[later])[:, None, :] - total[later][:, None, None]
    return np.exp(both[:, 1] - total), np.exp(pair).sum(0)


def fit_field(features: np.ndarray, rows: np.ndarray, poor: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Train a field on texts that are marked poor or good as a whole.

    Lines of good texts are content. In poor texts, lines that good texts have as
    often are content too; a first model without moves finds them. The field is
    then fitted to these labels by gradient ascent on their likelihood. Returns its
    ``weights`` and ``moves``.
    """
    weights, moves, target = np.zeros(features.shape[1]), np.zeros((2, 2)), poor[rows].astype(float)
    for _ in range(steps):
        weights += 4 * (features.T @ (target - 1 / (1 + np.exp(-features @ weights))) / len(rows) - 1e-4 * weights)
    target *= features @ weights > 0
    later = np.flatnonzero(np.diff(rows, prepend=-1) == 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (target[later - 1].astype(int), target[later].astype(int)), 1)
    for _ in range(steps):
        chance, expected = _expected(features @ weights, moves, rows)
        weights += 4 * (features.T @ (target - chance) / len(rows) - 1e-4 * weights)
        moves += 4 * ((seen - expected) / len(rows) - 1e-4 * moves)
    return weights, moves


def content_share(content: np.ndarray, chars: np.ndarray, rows: np.ndarray, texts: int) -> np.ndarray:
    """The share of word characters in content lines; 1 for a text without words."""
    whole = np.bincount(rows, chars, texts)
    return np.where(whole > 0, np.bincount(rows, chars * content, texts) / np.maximum(whole, 1), 1.0)


def _bits(kinds: np.ndarray) -> np.ndarray:
    return (kinds[:, None] >> np.arange(len(FEATURES)) & 1).astype(float)


def _lines_of(texts: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kinds and word characters of all lines of measured texts, and their texts."""
    kinds, chars = (pc.list_flatten(texts.column(c)).to_numpy().astype(np.int64) for c in ("kinds", "chars"))
    return kinds, chars, np.repeat(np.arange(texts.num_rows), pc.list_value_length(texts.column("kinds")).to_numpy())


def measured_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, for each line with a word, its ``kinds`` (features as bits) and ``chars``."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                got = measure(texts)
                bounds = pa.array(np.searchsorted(got.line_row, np.arange(texts.rows + 1)), pa.int32())
                kinds = got.lines.astype(np.int64) @ (1 << np.arange(len(FEATURES)))
                columns = [pa.ListArray.from_arrays(bounds, pa.array(x, kind)) for x, kind in ((kinds, pa.int16()), (got.line_chars, pa.int32()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, texts.rows), *columns], names=["doc_id", "kinds", "chars"])

    return docs.select("doc_id", "text").mapInArrow(lines, f"doc_id {dict(docs.dtypes)['doc_id']}, kinds array<short>, chars array<int>")


def learn_field(docs: DataFrame, labels: DataFrame, kept_share: float = 0.98, group_size: int = 3000) -> LineField:
    """Train on all texts of ``docs`` that ``labels`` (``doc_id, quality``: 1 good, 0 poor)
    marks as a whole. Without texts of both kinds, all lines are content.

    Each task fits a field to a group of about ``group_size`` texts, and the result is
    their mean, weighted by lines. The least content share is as high as keeps
    ``kept_share`` of all good texts, up to 0.9, in steps of 1/10000.
    """
    marked = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", (F.col("quality") == 0).alias("poor"))
    measured = materialize(measured_lines(docs).join(marked, "doc_id"))
    texts, poor_texts = measured.agg(F.count("poor"), F.count_if("poor")).first()
    if poor_texts in (0, texts):
        return LineField(np.zeros(len(FEATURES)), np.zeros((2, 2)), 0.0)

    def fit(group: pa.Table) -> pa.Table:
        kinds, _, row = _lines_of(group)
        poor = group.column("poor").to_numpy().astype(bool)
        found = np.concatenate([x.ravel() for x in fit_field(_bits(kinds), row, poor)]) if len(kinds) else np.zeros(0)
        return pa.table({"place": np.arange(len(found)), "total": found * len(kinds), "lines": np.full(len(found), len(kinds))})

    grouped = measured.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(-(-texts // group_size))))
    means = grouped.applyInArrow(fit, "place long, total double, lines long").groupBy("place").agg(F.sum("total") / F.sum("lines"))
    found = np.array([mean for _, mean in sorted(means.collect())] or np.zeros(len(FEATURES) + 4))
    field = LineField(found[: len(FEATURES)], found[len(FEATURES) :].reshape(2, 2), 0.0)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, chars, row = _lines_of(batch)
            share = content_share(label_lines(field, _bits(kinds), row), chars, row, batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.floor(10_000 * share).astype(np.int64))], names=["share"])

    counts = measured.filter("not poor").mapInArrow(shares, "share long").groupBy("share").count().collect()
    share, n = np.array(sorted(counts)).T
    field.least_content = float(min(0.9, share[np.searchsorted(np.cumsum(n), int((1 - kept_share) * n.sum()), "right")] / 10_000))
    return field


def _judged(column: pa.Array, field: LineField, least_words: int, most_repeated: int) -> Iterator[tuple[Texts, list[np.ndarray]]]:
    """For slices of a column: the counts, ``base_failed``, ``content_share`` and ``kept``."""
    for texts in text_slices(column):
        got = measure(texts)
        n, repeated = got.counts["n_words"], got.counts["n_repeat_words"]
        share = content_share(label_lines(field, got.lines, got.line_row), got.line_chars, got.line_row, texts.rows)
        failed = (n < least_words) | (100 * repeated > most_repeated * n)
        yield texts, [*(x.astype(np.int64) for x in got.counts.values()), failed, share, ~failed & (share >= field.least_content)]


def apply_rules(docs: DataFrame, field: LineField, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``content_share`` and ``kept`` for
    each row of ``docs`` (``doc_id, text``).

    A text fails with fewer than ``least_words`` words or more than
    ``most_repeated`` percent of its words repeated; null and empty texts have no
    words and fail. Repeated rows are judged each.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, columns in _judged(batch.column("text"), field, least_words, most_repeated):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, texts.rows), *map(pa.array, columns)], names=names)

    kinds = [dict(docs.dtypes)["doc_id"], *["long"] * 5, "boolean", "double", "boolean"]
    return docs.select("doc_id", "text").mapInArrow(judge, ", ".join(map(" ".join, zip(names, kinds))))


def keep_good(docs: DataFrame, field: LineField, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, columns in _judged(batch.column("text"), field, least_words, most_repeated):
                yield batch.slice(texts.first, texts.rows).filter(pa.array(columns[-1]))

    return docs.mapInArrow(keep, docs.schema)
