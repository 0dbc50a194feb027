"""Language-model scores from word classes.

Exchange clustering puts words into classes so that the class of a word says most
about the next one's. A text's probability is the product of moves from class to
class and of words within their class. Every word that occurs often enough to tell
its class is clustered by itself, all others by their last characters. The most
frequent ones are exchanged one by one; then all are moved together, by counts of
the classes beside them in every training text, until that gains little more.
Clustered words go to all tasks as one table; counts of the rest are joined by word.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm.storage import stored
from loginlens.llm.textarrays import LOWER_CODES, Texts, Words, find_words, mixed, span_hash, text_slices

#: Endings that stand for rare words, and how many of the most frequent words are
#: exchanged one by one to begin with. Number 0 is the end of a text, which also
#: comes before the first word; endings follow, then words by falling frequency.
ENDINGS, HEAD = 512, 511
FIRST_WORD = 1 + ENDINGS

#: Clustering ends once all words' moves gain less than this for each token.
LEAST_GAIN = 0.01

#: Groups that words are dealt into to find their classes.
GROUPS = 1024


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)


def word_hashes(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, their hashes in lower case, and the number of their ending."""
    words = find_words(texts)
    hashes = span_hash(texts.prefix_hash(LOWER_CODES), words.start, words.end).view(np.int64)
    letters = [_lower(texts.data[np.maximum(words.end - k, words.start)]) << np.uint64(8 * k) for k in (1, 2, 3)]
    ending = mixed(letters[0] | letters[1] | letters[2]) % np.uint64(ENDINGS) if len(hashes) else np.zeros(0, np.uint64)
    return words, hashes, ending.astype(np.int64) + 1


def count_words(docs: DataFrame) -> DataFrame:
    """``word, unit, count`` of all lower-case words of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_hashes(texts)[1:] for texts in text_slices(batch.column("text"))]
            if found:
                words, endings = (np.concatenate(x) for x in zip(*found))
                word, first, count = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([word, endings[first], count], names=["word", "unit", "count"])

    rows = docs.select("text").mapInArrow(count, "word long, unit long, count long")
    return rows.groupBy("word").agg(F.max("unit").alias("unit"), F.sum("count").alias("count"))


class WordTable:
    """A sorted table of words in arrays."""

    def __init__(self, words: np.ndarray, values: np.ndarray):
        order = np.argsort(words)
        self.words, self.values = words[order], values[order]

    def get(self, words: np.ndarray, otherwise: np.ndarray | int) -> np.ndarray:
        if not len(self.words):
            return np.broadcast_to(otherwise, len(words)).copy()
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.values[at], otherwise)


def find_units(texts: Texts, words: Words, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units of all tokens, and where each text ends."""
    ends = np.cumsum(words.counts)
    return np.insert(units, ends, 0), ends + np.arange(1, texts.rows + 1)


def number_words(docs: DataFrame, known: WordTable) -> DataFrame:
    """``units``: the units of each ``text`` and its end, as 32-bit numbers."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words, hashes, endings = word_hashes(texts)
                tokens, ends = find_units(texts, words, known.get(hashes, endings))
                bounds = 4 * np.concatenate([[0], ends])
                buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(tokens.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), texts.rows, buffers)], names=["units"])

    return docs.select("text").mapInArrow(number, "units binary")


def unit_moves(batches: Iterator[pa.RecordBatch], most: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Units of numbered texts: those before, and those that follow them."""
    for batch in batches:
        if batch.num_rows:
            column = batch.column("units")
            bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1] // 4
            tokens = np.concatenate([[0], np.frombuffer(column.buffers()[2], np.int32)[bounds[0] : bounds[-1]]])
            for at in range(0, len(tokens) - 1, most):
                after = tokens[at + 1 : at + 1 + most]
                yield tokens[at : at + len(after)], after


def count_moves(numbered: DataFrame, of: np.ndarray, size: int) -> np.ndarray:
    """How often each of ``size`` classes follows each other one; ``of`` has the
    class of each unit."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = None
        for before, after in unit_moves(batches):
            own = np.bincount(of[before].astype(np.int64) * size + of[after], minlength=size * size)
            moves = own if moves is None else moves + own
        if moves is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(moves.reshape(size, -1)), pa.list_(pa.int64()))], names=["unit", "next"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for unit, row in zip(batch.column("unit").to_pylist(), batch.column("next")):
                sums[unit] = sums.get(unit, 0) + row.values.to_numpy()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array(list(sums.values()), pa.list_(pa.int64()))], names=["unit", "next"])

    schema = "unit long, next array<long>"
    rows = numbered.mapInArrow(count, schema).repartition("unit").mapInArrow(add, schema).toArrow()  # one row a class
    moves = np.zeros((size, size))
    for unit, row in zip(rows.column("unit").to_pylist(), rows.column("next")):
        moves[unit] = row.values.to_numpy()
    return moves


def _information(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(moves: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """The class of each unit. Unit 0 has a class of its own; each other one moves
    to where the likelihood of all moves is highest, until none does."""
    total = moves.sum(0) + moves.sum(1)
    rank = np.empty(len(moves), int)
    rank[np.argsort(-total[1:], kind="stable") + 1] = np.arange(len(moves) - 1)
    of = 1 + rank % (classes - 1)
    of[0] = 0
    member = np.eye(classes)[of]
    table = member.T @ moves @ member
    for _ in range(rounds):
        moved = 0
        for unit in np.argsort(rank[1:]) + 1:
            if not total[unit]:
                continue
            own, after, before, loop = of[unit], moves[unit] @ member, moves[:, unit] @ member, moves[unit, unit]
            after[own] -= loop
            before[own] -= loop  # moves to the other units only
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= loop
            rows, columns = table.sum(1), table.sum(0)
            gain = (_information(table + after) - _information(table)).sum(1) + (_information(table.T + before) - _information(table.T)).sum(1)
            corner = np.diag(table)
            gain += _information(corner + after + before + loop) - _information(corner + after) - _information(corner + before) + _information(corner)
            gain -= _information(rows + after.sum() + loop + before) - _information(rows + before)
            gain -= _information(columns + before.sum() + loop + after) - _information(columns + after)
            gain[0] = -np.inf
            new = int(gain.argmax()) if gain.max() > gain[own] + 1e-6 else own
            table[new] += after
            table[:, new] += before
            table[new, new] += loop
            if new != own:
                of[unit], moved = new, moved + 1
                member[unit] = 0
                member[unit, new] = 1
        if not moved:
            break
    return of


def move_chances(table: np.ndarray) -> np.ndarray:
    """The chance of each class after each other one."""
    size = table.sum(0) + 1
    return (table + size / size.sum()) / (table.sum(1, keepdims=True) + 1)


def likelihood(table: np.ndarray) -> float:
    """What the classes' moves add to the likelihood of all texts."""
    return _information(table).sum() - _information(table.sum(0)).sum() - _information(table.sum(1)).sum()


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers by place of their bytes, which compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def best_classes(numbered: DataFrame, of: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class in which each unit's moves from and to the present classes are most likely."""
    classes, each = len(table), -(-len(of) // GROUPS)
    slots = 2 * classes + 1  # classes before, classes after, and the unit itself
    chance, size = np.log(move_chances(table)), np.log(table.sum(0) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.searchsorted(keys, np.arange(GROUPS + 1) * each * slots)
            full = np.flatnonzero(np.diff(cuts))
            spans = [slice(cuts[g], cuts[g + 1]) for g in full]
            columns = [full, [_planes(np.diff(keys[x], prepend=g * each * slots)) for g, x in zip(full, spans)], [_planes(counts[x]) for x in spans]]
            return pa.RecordBatch.from_arrays([pa.array(columns[0]), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["part", "steps", "counts"])

        held, n = [], 0
        for before, after in unit_moves(batches):
            same = before == after
            start = lambda unit: (unit % GROUPS * each + unit // GROUPS).astype(np.int64) * slots
            held += [start(after) + np.where(same, 2 * classes, of[before]), (start(before) + classes + of[after])[~same]]
            n += len(after)
            if n >= 1 << 22:
                yield packed()
                held, n = [], 0
        if held:
            yield packed()

    def choose(rows: pa.Table) -> pa.Table:
        sums = np.zeros(each * slots)
        for steps, counts in zip(rows.column("steps").to_pylist(), rows.column("counts").to_pylist()):
            sums[np.cumsum(_numbers(steps))] += _numbers(counts)
        sums = sums.reshape(each, slots)
        before, after, own = sums[:, :classes], sums[:, classes:-1], sums[:, -1:]
        total = before.sum(1, keepdims=True) + own
        fit = before @ chance + after @ chance.T + own * np.diag(chance) - total * size
        best = np.where(total[:, 0] > 0, fit[:, 1:].argmax(1) + 1, 0)
        return pa.table({"part": rows.column("part")[:1], "best": pa.array([best.astype(np.int16).tobytes()], pa.binary())})

    counted = numbered.mapInArrow(count, "part long, steps binary, counts binary")
    rows = counted.groupBy("part").applyInArrow(choose, "part long, best binary").toArrow()
    best = np.zeros((each, GROUPS), np.int16)
    for part, own in zip(rows.column("part").to_pylist(), rows.column("best").to_pylist()):
        best[:, part] = np.frombuffer(own, np.int16)
    best = best.ravel()[: len(of)]
    return np.where((best > 0) & (np.arange(len(of)) > 0), best, of)


def cluster(numbered: DataFrame, endings: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit, and how often each class follows each other one.

    ``endings`` has the ending of each clustered word, by falling frequency.
    """
    first = np.concatenate([np.arange(FIRST_WORD + min(HEAD, len(endings))), endings[HEAD:]])
    of = exchange(count_moves(numbered, first, FIRST_WORD + HEAD), classes)[first].astype(np.int16)
    table = count_moves(numbered, of, classes)
    while True:
        new = best_classes(numbered, of, table)
        moved = count_moves(numbered, new, classes)
        gain = likelihood(moved) - likelihood(table)
        if gain <= 0:
            return of, table
        of, table = new, moved
        if gain < LEAST_GAIN * table.sum():
            return of, table


@dataclass
class ClassModel:
    known: WordTable  # units of the clustered words
    counts: np.ndarray  # of each unit, 0 for endings
    move: np.ndarray  # log10 of the chance of a class after another, less that of its size
    of: np.ndarray
    train_tokens: int
    distinct: int
    texts: int
    rare: DataFrame


def learn_classes(docs: DataFrame, classes: int = 48, least: int = 5) -> ClassModel:
    """Train on ``text`` of all rows of ``docs``; a null text counts as empty.
    Words that occur ``least`` times are clustered by themselves."""
    counts = stored(count_words(docs), "word-counts")
    texts = docs.count()
    rare = counts.filter(F.col("count") < least)
    often = counts.filter(F.col("count") >= least).toArrow()
    word, ending, count = (often.column(c).to_numpy() for c in ("word", "unit", "count"))
    order = np.lexsort((word, -count))
    word, ending, count = word[order], ending[order], count[order]
    known = WordTable(word, np.arange(FIRST_WORD, FIRST_WORD + len(word), dtype=np.int32))

    of, table = cluster(stored(number_words(docs, known), "numbered-words"), ending, classes)
    words = np.concatenate([np.zeros(FIRST_WORD), np.ones(len(word))])
    words[0] = 1
    for row in rare.groupBy("unit").agg(F.count("*").alias("n")).collect():
        words[row["unit"]] = row["n"]
    size, distinct = table.sum(0), np.bincount(of, words, classes)
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    move = np.log10(move_chances(table)) - np.log10(size + distinct + 1)
    return ClassModel(known, np.concatenate([np.zeros(FIRST_WORD, np.int64), count]), move, of, total["n"] + texts, total["v"] + (texts > 0), texts, rare.select("word", "count"))


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """All columns of ``docs`` but ``text``, then ``n_tokens, n_known,
    train_tokens, base_score, score``: log10 probabilities of the text and its end
    by single words with one added to each count, and by word classes.

    Null and empty texts consist of their end. Repeated rows are scored each.
    """
    others = [c for c in docs.columns if c != "text"]
    known, unit_counts, move, of = model.known, model.counts, model.move, model.of
    end_known, end_log = int(model.texts > 0), float(np.log10(model.texts + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words, hashes, endings = word_hashes(texts)
                units = known.get(hashes, endings)
                tokens, ends = find_units(texts, words, units)
                before = np.concatenate([[0], tokens[:-1]])
                sums = lambda x, at: np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], at])])
                word_ends = np.cumsum(words.counts)
                count = unit_counts[units]
                rare = hashes[count == 0]
                rare_counts = sums(count == 0, word_ends)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare_counts)]), pa.int32()), pa.array(rare))
                own = batch.slice(texts.first, texts.rows)
                columns = [*(own.column(c) for c in others), pa.array(secrets.randbits(62) + np.arange(texts.rows)), pa.array(words.counts + 1)]
                columns += [pa.array(sums(count > 0, word_ends) + end_known), pa.array(sums(np.log10(count + 1), word_ends) + end_log), pa.array(sums(move[of[before], of[tokens]], ends)), lists]
                yield pa.RecordBatch.from_arrays(columns, names=[*others, "_row", "n_tokens", "_known", "_logs", "_moves", "_rare"])

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "_row long, n_tokens long, _known long, _logs double, _moves double, _rare array<long>"])
    parts = stored(docs.mapInArrow(score, schema), "text-scores")  # fixes the random row numbers
    rare = (
        parts.select("_row", F.explode("_rare").alias("word"))
        .join(model.rare, "word")
        .groupBy("_row")
        .agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("count") + 1)).alias("_more_logs"))
    )
    logs = F.col("_logs") + F.coalesce("_more_logs", F.lit(0.0))
    return parts.drop("_rare").join(rare, "_row", "left").select(
        *others,
        "n_tokens",
        (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(float(model.train_tokens + model.distinct + 1)))).alias("base_score"),
        (logs + F.col("_moves")).alias("score"),
    )
