"""Texts linked by the Jaccard similarity of their word n-grams.

Under any global order of the n-grams, two similar sets share one of their first
few. Pairs must do so under several orders before their sets are compared. The
orders put frequent n-grams last, so passages that many texts have in common
bring hardly any pairs together; within equal frequency they go by different
hashes. Texts with equal sets are one node from the start. Every other text is
compared with the most typical one it meets first, and then only with texts that
aren't in its component yet, so large groups of near copies don't make all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm.storage import stored
from loginlens.llm.textarrays import LOWER_CODES, find_words, mixed, span_hash, text_slices, window_hashes
from loginlens.operators.components import connected_components

#: Counters for the rough frequency of n-grams, and how many travel together.
COUNTERS, TOGETHER = 1 << 22, 1 << 16

#: Further orders that a pair must pass, by the seeds of their hashes.
OTHER_ORDERS = (0x51ED270B, 0x2545F491)

FILTER_WORDS = 1 << 20


@dataclass
class Grams:
    """The distinct n-grams of texts: sorted hashes per row, and a key of each set."""

    values: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray


def gram_sets(texts, width: int) -> Grams:
    words = find_words(texts)
    hashes = span_hash(texts.prefix_hash(LOWER_CODES), words.start, words.end)
    grams, first = window_hashes(hashes, words.row, width)
    rows = words.row[first]
    ends = np.cumsum(words.counts)
    for row in np.flatnonzero((words.counts > 0) & (words.counts < width)):  # the whole sequence is its only n-gram
        whole = np.uint64(words.counts[row])
        for h in hashes[ends[row] - words.counts[row] : ends[row]]:
            whole = mixed(np.array([whole]) + h)[0]
        grams, rows = np.append(grams, whole), np.append(rows, row)
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    grams, rows = grams[new], rows[new]
    bounds = np.searchsorted(rows, np.arange(texts.rows + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams ^ np.uint64(0xABCDEF)))])
    keys = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
    return Grams(grams, bounds, keys.view(np.int64))


def prefix_size(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many first n-grams must hold a common one."""
    return np.where(sizes > 0, sizes + 1 + (-percent * sizes) // 100, 0)


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Counters in steps of about a tenth. Each also counts the n-grams that share
    it, which only blurs the order and leaves it one."""
    return np.round(8 * np.log2(1.0 + counts)).astype(np.uint8)


def ordered(grams: np.ndarray, levels: np.ndarray, seed: int) -> np.ndarray:
    """A sort key for each n-gram: rare ones first, equal ones by hash."""
    level = levels[(grams % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
    return level << np.uint64(56) | mixed(grams ^ np.uint64(seed)) >> np.uint64(8)


def _profile(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """``doc_id, row_key, node, size`` of each text, and the frequency levels."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        names = ["doc_id", "row_key", "node", "size", "part", "counts"]
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                found = gram_sets(texts, width)
                np.add.at(counts, (found.values % np.uint64(COUNTERS)).astype(np.int64), 1)
                own = batch.slice(texts.first, texts.rows)
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("row_key"), found.keys, np.diff(found.bounds), pa.nulls(texts.rows, pa.int32()), pa.nulls(texts.rows, pa.binary())], names=names)
                kind = own.column("doc_id").type
        if counts.any():
            parts = np.minimum(counts, 65535).astype("<u2").reshape(-1, TOGETHER)
            none = pa.nulls(len(parts), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.nulls(len(parts), kind), none, none, none, pa.array(np.arange(len(parts)), pa.int32()), pa.array([x.tobytes() for x in parts])], names=names)

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), "<u2").astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([frequency_levels(x).tobytes() for x in sums.values()])], names=["part", "levels"])

    kind = dict(docs.dtypes)["doc_id"]
    rows = stored(docs.mapInArrow(profile, f"doc_id {kind}, row_key long, node long, size long, part int, counts binary"), "gram-profile")
    parts = rows.filter("part is not null").select("part", "counts").repartition("part").mapInArrow(level, "part int, levels binary").toArrow()
    levels = np.zeros((COUNTERS // TOGETHER, TOGETHER), np.uint8)
    for part, row in zip(parts.column("part").to_pylist(), parts.column("levels")):
        levels[part] = np.frombuffer(row.as_buffer(), np.uint8)
    return rows.filter("part is null").drop("part", "counts"), levels.ravel()


def _possible(size, place, other_size, other_place, percent: int):
    """Whether sets can be similar whose first common n-gram has these places."""
    most = np.minimum(size - place, other_size - other_place)
    return 100 * most >= percent * (size + other_size - most)


def _meetings(docs: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """``gram, node, size, place, typical`` for n-grams that begin several sets.
    ``typical`` is the node of like size with the fewest rarer n-grams."""

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                found = gram_sets(texts, width)
                sizes = np.diff(found.bounds)
                rows = np.repeat(np.arange(texts.rows), sizes)
                key = ordered(found.values, levels, 0)
                order = np.lexsort((key, rows))
                place = np.arange(len(rows)) - found.bounds[rows]
                once = np.zeros(texts.rows, bool)
                once[np.unique(found.keys, return_index=True)[1]] = True
                first = (place < prefix_size(sizes, percent)[rows]) & once[rows]
                rows = rows[first]
                yield pa.RecordBatch.from_arrays([found.values[order][first].view(np.int64), found.keys[rows], sizes[rows].astype(np.int32), place[first].astype(np.int32)], names=["gram", "node", "size", "place"])

    def meet(rows: pa.Table) -> pa.RecordBatch:
        gram, node, size, place = (rows.column(c).to_numpy() for c in ("gram", "node", "size", "place"))
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (node[1:] != node[:-1])
        gram, node, size, place = gram[new], node[new], size[new], place[new]
        _, group, count = np.unique(gram, return_inverse=True, return_counts=True)
        several = count[group] > 1
        gram, node, size, place, group = gram[several], node[several], size[several], place[several], group[several]
        like = np.floor(np.log(size) / np.log(100 / percent)).astype(np.int64) if len(size) else size
        order = np.lexsort((node, place, like, group))
        first = np.ones(len(order), bool)
        first[1:] = (group[order][1:] != group[order][:-1]) | (like[order][1:] != like[order][:-1])
        typical = np.empty_like(node)
        typical[order] = node[order][first][np.cumsum(first) - 1]
        fits = np.empty(len(order), bool)
        lead = np.flatnonzero(first)[np.cumsum(first) - 1]
        fits[order] = _possible(size[order], place[order], size[order][lead], place[order][lead], percent)
        return pa.RecordBatch.from_arrays([gram, node, size, place, pa.array(np.where(fits, typical, node))], names=["gram", "node", "size", "place", "typical"])

    rows = docs.select("text").mapInArrow(begin, "gram long, node long, size int, place int")
    together = rows.repartition("gram").sortWithinPartitions("gram", "node")
    return stored(together.mapInArrow(by_gram(meet), "gram long, node long, size int, place int, typical long"), "gram-meetings")


def by_gram(judge, most: int = 1 << 18):
    """Apply ``judge`` to tables of whole n-grams from rows sorted by them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= most:
                table = pa.Table.from_batches(held)
                gram = table.column("gram").to_numpy()
                cut = int(np.searchsorted(gram, gram[-1]))
                if cut:
                    yield judge(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                rows -= cut
        if held:
            yield judge(pa.Table.from_batches(held))

    return run


def _strangers(meetings: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a first n-gram but no component yet."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        gram, node, size, place, component = (rows.column(c).to_numpy() for c in ("gram", "node", "size", "place", "component"))
        out = [np.zeros((2, 0), np.int64)]
        bounds = np.flatnonzero(np.diff(gram, prepend=gram[0] - 1 if len(gram) else 0, append=gram[-1] + 1 if len(gram) else 0)) if len(gram) else []
        for start, end in zip(bounds[:-1], bounds[1:]):
            own = component[start:end]
            if (own == own[0]).all():
                continue
            groups, group, count = np.unique(own, return_inverse=True, return_counts=True)
            # the largest group meets the others from their side
            for i in np.flatnonzero(group != count.argmax()) + start:
                other = np.flatnonzero((own != component[i]) & _possible(size[i], place[i], size[start:end], place[start:end], percent)) + start
                out.append(np.stack([np.minimum(node[i], node[other]), np.maximum(node[i], node[other])]))
        both = np.unique(np.concatenate(out, 1), axis=1)
        return pa.RecordBatch.from_arrays([both[0], both[1]], names=["a", "b"])

    found = meetings.join(components.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
    mixed_grams = found.withColumn("component", F.coalesce("component", "node")).drop("_node", "typical")
    open_grams = mixed_grams.groupBy("gram").agg(F.min("component").alias("_least"), F.max("component").alias("_most")).filter("_least < _most").select("gram")
    rows = mixed_grams.join(open_grams, "gram").repartition("gram").sortWithinPartitions("gram", "node")
    return rows.mapInArrow(by_gram(pairs), "a long, b long").distinct()


def _sets_of(docs: DataFrame, profile: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node, grams`` for the wanted nodes, from one text of each, and for few others."""
    texts = profile.join(wanted, "node").groupBy("node").agg(F.min("row_key").alias("row_key"))
    spot = F.pmod("row_key", F.lit(FILTER_WORDS))
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(row_key, 58) as int))")
    rows = texts.groupBy(spot.alias("spot")).agg(F.bit_or(bit).alias("bits")).toArrow()  # FILTER_WORDS rows at most
    bits = np.zeros(FILTER_WORDS, np.int64)
    bits[rows.column("spot").to_numpy()] = rows.column("bits").to_numpy()
    bits = bits.view(np.uint64)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("row_key").to_numpy()
            marked = bits[key % FILTER_WORDS] >> (key.view(np.uint64) >> np.uint64(58)) & np.uint64(1)
            for part in text_slices(batch.column("text").filter(pa.array(marked.astype(bool)))):
                found = gram_sets(part, width)
                lists = [found.values[s:e].tobytes() for s, e in zip(found.bounds[:-1], found.bounds[1:])]
                yield pa.RecordBatch.from_arrays([found.keys, pa.array(lists, pa.binary())], names=["node", "grams"])

    return docs.select("row_key", "text").mapInArrow(sets, "node long, grams binary")


def _links(pairs: DataFrame, docs: DataFrame, profile: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar."""
    pairs = stored(pairs, "candidate-pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            columns = [batch.column(c) for c in ("a_grams", "b_grams")]
            for row in range(batch.num_rows):
                a, b = (np.frombuffer(c[row].as_buffer(), np.uint64) for c in columns)
                if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                    continue
                first = lambda x, seed: x[np.argsort(ordered(x, levels, seed))[: prefix_size(np.array(len(x)), percent)]]
                if not all(np.isin(first(a, seed), first(b, seed)).any() for seed in OTHER_ORDERS):
                    continue
                common = len(a) + len(b) - len(np.union1d(a, b))
                linked[row] = 100 * common >= percent * (len(a) + len(b) - common)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(linked))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = _sets_of(docs, profile, wanted, width)
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("grams").alias(f"{side}_grams")), side)
    return stored(pairs.mapInArrow(compare, "a long, b long"), "similar-pairs")


def similar_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    Texts link when their sets of ``width``-word n-grams (lower case) have a
    Jaccard similarity of ``percent`` or more; a shorter text's words are its
    one n-gram. ``component_id`` is the least ``doc_id`` that links reach. Null
    and empty texts have no n-grams and link with nothing. Repeated rows link.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    profile, levels = _profile(docs, width)
    meetings = _meetings(docs, levels, width, percent)
    compared = (docs, profile, levels, width, percent)
    near = meetings.filter("node != typical").select(F.least("node", "typical").alias("a"), F.greatest("node", "typical").alias("b")).distinct()
    links = _links(near, *compared)
    components = stored(connected_components(links), "first-components")
    more = _links(_strangers(meetings, components, percent), *compared)
    # links found later join whole components, so only these are gone through again
    for side in "ab":
        known = components.select(F.col("node").alias("_node"), "component")
        more = more.join(known, F.col(side) == F.col("_node"), "left").withColumn(side, F.coalesce("component", side)).drop("_node", "component")
    merged = connected_components(more).select(F.col("node").alias("_first"), F.col("component").alias("_merged"))
    components = components.select(F.col("node").alias("_node"), "component")
    placed = profile.join(components, F.col("node") == F.col("_node"), "left").withColumn("component", F.coalesce("component", "node"))
    placed = placed.join(merged, F.col("component") == F.col("_first"), "left").withColumn("component", F.coalesce("_merged", "component"))
    full = F.col("size") > 0
    least = placed.filter(full).groupBy(F.col("component").alias("_component")).agg(F.min("doc_id").alias("_least"))
    return placed.join(least, full & (F.col("component") == F.col("_component")), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(full, F.col("_least")).otherwise(F.col("doc_id")).alias("component_id")
    )
