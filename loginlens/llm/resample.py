"""Drawing documents that resemble a target, by importance resampling.

Words and pairs of words fall into buckets. An array holds what each bucket gains
in the target against all documents; a document's weight is the mean gain of its
features. Noise that depends on the document alone turns weights into the scores
of a draw without replacement. The scores are stored, and repeated exact counts
over them bisect the score, then the id of tied documents, down to the last one
drawn. Only drawn rows are sorted, in ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm.storage import stored

#: Bytes of one text whose words are held at a time.
STRETCH = 1 << 20

#: A to Z become small, and every ASCII character but letters and digits a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

#: Thresholds that one counting job tries: six halvings at once.
CUTS = 63

LAST_ID = (1 << 63) - 1


def feature_buckets(text: bytes, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each stretch of a text, its number of words and the buckets of its
    words and of the pairs that end in it."""
    text, at, last = text.translate(WORD_BYTES), 0, None
    while at < len(text):
        end = text.find(b" ", at + STRETCH) if len(text) - at > STRETCH else -1
        end = end if end >= 0 else len(text)
        words = text[at:end].split()
        at = end
        if not words:
            continue
        single = list(map(crc32, words))
        # a pair's checksum goes on from that of its first word
        if last is None:
            pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
        else:
            pairs = map(crc32, words, map(crc32, repeat(b" "), chain([last], single)))
        last = single[-1]
        yield len(words), np.fromiter(chain(single, pairs), np.int64) % buckets


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for value in pc.fill_null(batch.column("text").cast(pa.large_binary()), b""):
        yield value.as_py()


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch):
                for _, found in feature_buckets(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([used, total[used]], names=["bucket", "features"])

    sums = texts.select("text").mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    rows = sums.toArrow()  # one row a bucket at most
    counts = np.zeros(buckets, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("features").to_numpy()
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratios of smoothed shares in the target and in all documents."""
    many, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    ratios = ((t + 1) * (all_documents + many) / ((s + 1) * (all_target + many)) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for each row of ``docs``."""

    def mean_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), np.int64)
            for row, text in enumerate(_texts(batch)):
                for words, found in feature_buckets(text, len(gains)):
                    rows[:, row] += words, len(found), gains[found].sum()
            weight = rows[2] // np.maximum(rows[1], 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows[0], rows[1], weight], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(mean_gains, "doc_id long, n_words long, n_features long, weight long")


def last_within(rows: DataFrame, column: str, most: int) -> int | None:
    """The greatest value ``v`` of a long column with at most ``most`` rows up to it,
    or null where there is none: each job counts exactly at several thresholds."""
    found = rows.agg(F.min(column), F.max(column)).first()
    low, high = found[0], found[1]
    if low is None:
        return None
    low -= 1  # at most ``most`` rows lie up to low, more than that up to high + 1
    high += 1
    while high - low > 1:
        cuts = sorted({low + (high - low) * i // (CUTS + 1) for i in range(1, CUTS + 1)} - {low})
        counts = rows.agg(*[F.count_if(F.col(column) <= cut) for cut in cuts]).first()
        low = max([low, *[cut for cut, n in zip(cuts, counts) if n <= most]])
        high = min([high, *[cut for cut, n in zip(cuts, counts) if n > most]])
    return low if low >= found[0] else None


def draw_highest(scores: DataFrame, allowed, count: int) -> DataFrame:
    """Add ``rank`` (1, 2, ...) to the ``count`` rows with the highest ``score`` among
    the ``allowed``, ties to smaller ``doc_id``; null elsewhere. ``scores`` is stored,
    and its column ``_row`` tells equal rows apart."""
    placed = scores.withColumns({"_down": -F.col("score"), "_id": F.coalesce("doc_id", F.lit(LAST_ID)), "_allowed": F.coalesce(allowed, F.lit(False))})
    choice = placed.filter("_allowed")
    whole = last_within(choice, "_down", count)  # every row down to this score is drawn
    above = F.lit(False) if whole is None else F.col("_down") <= whole
    left = count - choice.filter(above).count()
    edge = choice.filter(~above).agg(F.min("_down")).first()[0]
    drawn = above
    if left and edge is not None:
        tied = choice.filter(F.col("_down") == edge)
        last = last_within(tied, "_id", left - 1)
        # the next id completes the draw; where it has several rows, some are too many
        after = tied.filter(F.lit(True) if last is None else F.col("_id") > last).agg(F.min("_id")).first()[0]
        drawn = above | ((F.col("_down") == edge) & (F.col("_id") <= after))
    drawn = F.col("_allowed") & drawn
    order = ["_down", "_id", "_row"]
    ranges = placed.filter(drawn).repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumn("_place", F.monotonically_increasing_id()), "drawn-ranges")
    task = F.shiftright("_place", 33)
    sizes = [(row[0], row[1]) for row in ranges.groupBy(task).count().orderBy(task).toLocalIterator()]  # one row a task
    starts, total = [], 0
    for number, size in sizes:
        starts.append((number, total))
        total += size
    offsets = scores.sparkSession.createDataFrame(starts, "_task long, _start long")
    rank = F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    ranked = ranges.join(F.broadcast(offsets), task == F.col("_task")).withColumn("rank", F.when(rank <= count, rank))
    rest = placed.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*scores.columns, "rank").unionByName(rest.select(*scores.columns, "rank")).drop("_row")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs`` (``doc_id,
    text``), drawn towards the texts of ``target``.

    Of the rows with ``least_words`` words or more, ``percent`` percent are drawn and
    have a rank. Null and empty texts have no features and weight 0. Null ids share
    one noise value and come last in ties; repeated rows count each and are drawn each.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    noise = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weigh(docs, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise))))
    scores = stored(scored.withColumn("_row", F.monotonically_increasing_id()), "document-scores")
    allowed = F.col("n_words") >= least_words
    return draw_highest(scores, allowed, scores.filter(allowed).count() * percent // 100).select("doc_id", "n_features", "weight", "score", "rank")
