"""Phrases whose words occur together far more often than their parts do apart.

Every word begins a window of up to four words. Sorted by their text, windows are
one stream in which each phrase stands as a run of rows that begin with it, so a
single pass over the sorted ranges counts the phrases of every length. Candidates
are then kept in two orders, by their beginnings and by their endings, and each
order is merged in step with the stream of counts: no hash table holds phrases.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.llm.storage import stored
from loginlens.llm.textarrays import Texts, span_hash

#: A to Z become small, a tab a space, and what ends a piece of text a zero byte.
FOLD = bytes(c + 32 if 65 <= c <= 90 else 0 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))

#: Bytes of one text that are cut at a time, and windows that are combined at a time.
STRETCH, TOGETHER = 1 << 20, 1 << 20


def escaped(text: bytes) -> bytes:
    """Free the zero byte, which is less than any other, for use between words."""
    return text.replace(b"\1", b"\1\2").replace(b"\0", b"\1\1") if b"\0" in text or b"\1" in text else text


def word_windows(text: bytes, group: bytes, longest: int) -> Iterator[list[bytes]]:
    """For each word, ``group`` and up to ``longest`` words of its piece from there on,
    between zero bytes. A piece's end gives ``group`` alone."""
    text, at, words = escaped(text).translate(FOLD), 0, []
    while at < len(text):
        end = text.find(b" ", at + STRETCH) if len(text) - at > STRETCH else -1
        end = end if end >= 0 else len(text)
        words += text[at:end].replace(b"\0", b" \0 ").split()
        at = end
        if at == len(text):
            words += [b"\0"] * (longest - 1)
        runs = zip(repeat(group), *(words[k:] for k in range(longest)))
        yield [run.partition(b"\0\0")[0] for run in map(b"\0".join, runs)]
        words = words[max(0, len(words) - longest + 1) :]


def cut_windows(docs: DataFrame, longest: int, bounds: list[bytes], every: int = 1) -> DataFrame:
    """``part, window, times`` for the windows of all texts (``lang, text``), combined as
    far as a task holds them together. ``part`` is the range between ``bounds``."""

    def combined(windows: list[bytes]) -> pa.RecordBatch:
        counts = pa.array(windows, pa.binary()).value_counts()
        counts = counts.filter(pc.greater_equal(pc.find_substring(counts.field("values"), b"\0"), 0))
        counts = counts.take(pc.sort_indices(counts.field("values")))
        window, times = counts.field("values"), counts.field("counts")
        ends = [bisect_left(window, bound, key=lambda x: x.as_py()) for bound in bounds]
        part = np.repeat(np.arange(len(bounds) + 1, dtype=np.int32), np.diff([0, *ends, len(window)]))
        return pa.RecordBatch.from_arrays([part, window, times], names=["part", "window", "times"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            for group, text in zip(batch.column("lang"), batch.column("text")):
                for windows in word_windows(text.as_py() or b"", escaped(group.as_py()), longest):
                    held += windows[::every]
                    if len(held) >= TOGETHER:
                        yield combined(held)
                        held = []
        yield combined(held)

    columns = [F.coalesce("lang", F.lit("und")).cast("binary").alias("lang"), F.col("text").cast("binary").alias("text")]
    return docs.select(*columns).mapInArrow(cut, "part int, window binary, times long")


def range_bounds(docs: DataFrame, longest: int, ranges: int) -> list[bytes]:
    """Windows that divide the stream into about equal ranges. They come from some texts
    for each range and only balance the load: every window has its range, whatever they are."""
    share = min(1.0, 20 * ranges / max(docs.count(), 1))
    seen = cut_windows(docs.sample(share, seed=5), longest, [], every=50).select("window").distinct().toArrow()
    windows = sorted(seen.column("window").to_pylist())
    return sorted({windows[len(windows) * i // ranges] for i in range(1, ranges)}) if windows else []


def runs_of(batch: pa.RecordBatch, longest: int, least: int) -> pa.RecordBatch:
    """Counts of what sorted windows begin with, at every length. Runs below ``least``
    are left out unless they may go on before or after the batch."""
    column = batch.column("window").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    texts = Texts(0, np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])
    start, end, times = texts.bounds[:-1], texts.bounds[1:], batch.column("times").to_numpy()
    running = texts.prefix_hash()
    breaks = np.flatnonzero(texts.data == 0)
    first = np.searchsorted(breaks, start)
    parts = np.searchsorted(breaks, end) - first
    breaks = np.append(breaks, np.zeros(longest + 1, np.int64))
    found = []
    for level in range(longest + 1):  # the group alone, then with one word more each time
        rows = np.flatnonzero(parts >= level)
        if not len(rows):
            break
        to = np.where(parts[rows] > level, breaks[first[rows] + level], end[rows])
        same = span_hash(running, start[rows], to)
        heads = np.flatnonzero(np.append(True, (same[1:] != same[:-1]) | (np.diff(rows) > 1)))
        total = np.add.reduceat(times[rows], heads)
        wanted = total >= least
        wanted[[0, -1]] = True
        heads, total = heads[wanted], total[wanted]
        found.append((start[rows][heads], to[heads], total))
    begin, to, total = map(np.concatenate, zip(*found))
    whole = texts.data.tobytes()
    return pa.RecordBatch.from_arrays([pa.array([whole[s:e] for s, e in zip(begin.tolist(), to.tolist())], pa.binary()), total], names=["run", "total"])


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """``lang, phrase, words, total`` for all phrases that occur ``least`` times or
    more in texts of their language; a null ``phrase`` counts all its words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield runs_of(batch, longest, least)

    bounds = range_bounds(docs, longest, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = cut_windows(docs, longest, bounds).repartitionById(len(bounds) + 1, "part").select("window", "times").sortWithinPartitions("window")
    runs = ordered.mapInArrow(count, "run binary, total long").groupBy("run").agg(F.sum("total").alias("total"))
    plain = lambda c: F.replace(F.replace(c, F.lit("\1\1"), F.lit("\0")), F.lit("\1\2"), F.lit("\1"))
    parts = F.transform(F.split(F.decode("run", "UTF-8"), "\0"), plain)
    frequent = runs.filter(F.col("total") >= least).select(parts.alias("_parts"), "total")
    words = F.size("_parts") - 1
    phrase = F.when(words > 0, F.array_join(F.slice("_parts", 2, F.greatest(words, F.lit(1))), " "))
    return frequent.select(F.col("_parts")[0].alias("lang"), phrase.alias("phrase"), words.alias("words"), "total")


def _divided(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` for phrases of two words or more, by the cut
    with the lowest score."""
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = (
        counts.filter("words > 1")
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .select("lang", "phrase", F.col("total").alias("a"), "k", part(F.lit(1), F.col("k")).alias("_first"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("_rest"))
    )
    stream = counts.filter("words > 0").select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), "total").hint("merge")
    for side, name in (("_first", "l"), ("_rest", "r")):
        same = (F.col("lang") == F.col("_lang")) & (F.col(side) == F.col("_part"))
        cuts = cuts.join(stream, same).withColumnRenamed("total", name).drop("_lang", "_part", side)
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")  # beyond 64 bits
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return cuts.groupBy("lang", "phrase", "a").agg(lowest.alias("_cut")).select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")


def _extended(counts: DataFrame) -> DataFrame:
    """``lang, phrase`` and ``_longer``, the count of the most frequent phrase that has
    one word more on either side."""
    words = F.split("phrase", " ")
    shorter = F.explode(F.array(*[F.array_join(F.slice(words, F.lit(start), F.col("words") - 1), " ") for start in (1, 2)]))
    return counts.filter("words > 2").select(F.col("lang").alias("_lang"), shorter.alias("_part"), "total").groupBy("_lang", "_part").agg(F.max("total").alias("_longer"))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the first ``top`` phrases of each language
    in ``docs`` (``lang, text``).

    ``a``, ``l`` and ``r`` count the phrase, its first part and the rest, ``n`` all words
    of the language. A phrase is dropped where one that holds it occurs ``covered``
    percent as often; with one word more suffices, for counts only fall with length.
    Null languages count as ``und``; null and empty texts have no words; repeated
    rows count each, and equal scores go by ``a`` and the phrase.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    longer = _extended(counts).hint("merge")
    same = (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_part"))
    alone = _divided(counts).join(longer, same, "left").filter(F.coalesce(100 * F.col("_longer") < covered * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    sizes = counts.filter("words = 0").select(F.col("lang").alias("_of"), F.col("total").alias("n"))
    return ranked.join(sizes, F.col("lang") == F.col("_of")).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
