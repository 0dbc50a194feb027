"""Removal of byte strings that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor, the stretch of ``ANCHOR`` bytes
in it with the least hash, so equal strings have equal anchors at equal places.
Stretches around anchors that occur once can't repeat. The others are gathered by
anchor and form small collections of aligned texts, whose suffixes are sorted
column by column: each round puts one more symbol in front of every text,
carries the Burrows-Wheeler order on by a stable sort of these symbols, and
updates the common prefixes of neighbours. A string repeats where a neighbour's
common prefix is long enough. Anchors with too many stretches for one task are
split further: there each string goes by a hash of its own, and meets its equals
as a neighbour in sorted rows, of which none are held.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm.pieces import ragged
from loginlens.llm.storage import stored
from loginlens.llm.textarrays import BASE_INVERSE, Texts, mixed, powers, release_unused, span_hash, text_slices

ANCHOR = 64

#: Texts whose suffixes are sorted together. Strings around an anchor that has more
#: are compared by hash.
TOGETHER = 16_384

#: Words of 64 bits in the table of texts that may hold a repeated string.
FILTER_WORDS = 1 << 17


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def find_anchors(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """For each run of strings of ``length`` bytes with one anchor: the row, the
    anchor's hash, the run's first string, its last one and the anchor's place."""
    n = len(texts.data)
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64, np.int64))
    running = texts.prefix_hash()
    hashes = mixed((running[ANCHOR:] - running[:-ANCHOR]) * powers(BASE_INVERSE, n)[: n - ANCHOR + 1])
    bits = np.uint64(max(n.bit_length(), 1))
    place = np.arange(len(hashes), dtype=np.uint64)
    least = least_in_window((hashes >> bits << bits) | place, length - ANCHOR + 1)
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    sizes = np.diff(texts.bounds)
    strings = np.maximum(sizes - length + 1, 0)
    row = np.repeat(np.arange(texts.rows), strings)
    first = np.repeat(texts.bounds[:-1] - np.cumsum(strings) + strings, strings) + np.arange(len(row))
    new = np.flatnonzero((np.diff(at[first], prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    last = np.append(new[1:], len(first))[: len(new)] - 1
    base = texts.bounds[row[new]]
    return row[new], hashes[at[first[new]]], first[new] - base, first[last] - base, at[first[new]] - base


def repeated_strings(group: np.ndarray, symbols: np.ndarray, length: int) -> np.ndarray:
    """Where strings of ``length`` symbols occur in another text of their group.

    ``symbols`` has a row per column of the aligned texts, with 0 where a text has
    no symbol; ``group`` is sorted. Returns a mask of the same shape.
    """
    columns, n = symbols.shape
    order, common = np.arange(n), np.zeros(n, np.int32)  # common[i]: prefix shared by texts i - 1 and i
    found = np.zeros(symbols.shape, bool)
    base = group.astype(np.int64) * 256
    for column in range(columns - 1, -1, -1):
        front = symbols[column, order]
        key = base[order] + front
        same = key[1:] == key[:-1]
        if (key[1:] < key[:-1]).any():
            by = np.argsort(key, kind="stable")
            key = key[by]
            same = key[1:] == key[:-1]
            pair = np.flatnonzero(same)
            shared = np.zeros(n, np.int32)
            if len(pair):
                # the least common prefix of all that stood between the two
                edges = np.stack([by[pair] + 1, by[pair + 1] + 1], 1).ravel()
                shared[pair + 1] = np.minimum.reduceat(np.append(common, 0), edges)[::2]
            order, common, front = order[by], shared, front[by]
        common[1:] = np.where(same & (front[1:] > 0), common[1:] + 1, 0)
        common[0] = 0
        long = common >= length
        if long.any():
            found[column, order[long]] = True
            found[column, order[np.flatnonzero(long) - 1]] = True
    return found


def _spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true values in each column of ``mask``: column, start, end."""
    edges = np.diff(np.pad(mask.T.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    column, start = np.nonzero(edges == 1)
    return column, start, np.nonzero(edges == -1)[1]


def aligned(stretches: pa.Array, lead: np.ndarray, width: int) -> np.ndarray:
    """The bytes of each stretch after ``lead`` empty places, as a column of ``width``
    symbols. No array on the way takes more than the result."""
    bounds = np.frombuffer(stretches.buffers()[1], np.int32)[stretches.offset :][: len(stretches) + 1]
    data = np.frombuffer(stretches.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    place = np.arange(width, dtype=np.int32)
    inside = (place >= lead[:, None]) & (place < (lead + np.diff(bounds))[:, None])
    symbols = np.zeros(inside.shape, np.uint8)
    # a byte 0 would look like a missing one; 255 never occurs in UTF-8
    symbols[inside] = np.where(data == 0, np.uint8(255), data)
    return np.ascontiguousarray(symbols.T)


STRETCH = "near long, text_key long, first long, last int, anchor int, stretch binary, copies int"
STRETCH_TYPES = pa.schema([("near", pa.int64()), ("text_key", pa.int64()), ("first", pa.int64()), ("last", pa.int32()), ("anchor", pa.int32()), ("stretch", pa.binary()), ("copies", pa.int32())])


def single_strings(texts: Texts, row: np.ndarray, keys: np.ndarray, near: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> pa.Table:
    """The strings of the given runs, each dealt out by its hash and without copies.

    Of equal ones only one goes on; runs of those known to repeat already are
    dealt out by text.
    """
    sizes = last + 1
    run = np.repeat(np.arange(len(row)), sizes)
    start = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = texts.bounds[row[run]] + start
    string = (span_hash(texts.prefix_hash(), at, at + length) ^ mixed(near.view(np.uint64))[run]).view(np.int64)
    _, one, which, copies = np.unique(string, return_index=True, return_inverse=True, return_counts=True)
    again = np.flatnonzero(copies[which] > 1)
    new = np.flatnonzero((np.diff(again, prepend=-2) != 1) | (np.diff(run[again], prepend=-1) != 0))
    begin, end = again[new], again[np.append(new[1:], len(again))[: len(new)] - 1]
    columns = [
        (string[one], keys[run[one]], start[one], np.zeros(len(one)), np.zeros(len(one))),
        (keys[run[begin]], keys[run[begin]], start[begin], end - begin, np.full(len(begin), 2)),
    ]
    by, key, first, last, copies = (np.concatenate(x) for x in zip(*columns))
    none = np.zeros(len(by), np.int32)
    return pa.table([by, key, first, last.astype(np.int32), none, pa.nulls(len(by), pa.binary()), copies.astype(np.int32)], schema=STRETCH_TYPES)


def cut_stretches(length: int):
    """Stretches around repeated anchors, and single strings around crowded ones. Of equal ones in a batch, one goes on
    with the number of its copies; the others are known to repeat already and go
    on without their bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = None
        for batch in batches:
            keys, anchors = batch.column("text_key").to_numpy(), batch.column("anchors")
            counts = np.diff(anchors.offsets.to_numpy())
            struct = anchors.flatten()
            near, place = (struct.field(i).to_numpy() for i in range(2))
            crowded = struct.field(2).to_numpy(zero_copy_only=False)
            row_start = np.cumsum(counts) - counts
            again = np.diff(keys, prepend=keys[0]) == 0  # copies of a text come one after another
            again[0] = previous is not None and keys[0] == previous
            previous = keys[-1]
            for texts in text_slices(batch.column("text"), 1 << 19):
                rows = np.flatnonzero(~again[texts.first : texts.first + texts.rows])
                take = ragged(np.arange(len(near)), row_start[texts.first + rows], counts[texts.first + rows])
                row = np.repeat(rows, counts[texts.first + rows])
                many = crowded[take]
                if many.any():
                    own = place[take[many]]
                    yield from single_strings(texts, row[many], keys[texts.first + row[many]], near[take[many]], own >> 16, (own >> 8) & 255, length).to_batches()
                    take, row = take[~many], row[~many]
                if not len(take):
                    continue
                first, last, anchor = place[take] >> 16, (place[take] >> 8) & 255, place[take] & 255
                sizes = last + length
                data = ragged(texts.data, texts.bounds[row] + first, sizes)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                own = Texts(0, data, bounds)
                content = span_hash(own.prefix_hash(), bounds[:-1], bounds[1:]) ^ mixed(near[take].view(np.uint64) + anchor.astype(np.uint64))
                _, one, which, copies = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
                goes_on = np.zeros(len(take), bool)
                goes_on[one] = True
                stretches = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(take), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
                columns = [near[take], keys[texts.first + row], first, last.astype(np.int32), anchor.astype(np.int32), stretches.cast(pa.binary()), copies[which].astype(np.int32)]
                whole = pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=STRETCH_TYPES)
                yield from whole.filter(pa.array(goes_on)).to_batches()
                if not goes_on.all():
                    # no bytes, and dealt out by text instead of anchor
                    rest = whole.filter(pa.array(~goes_on))
                    rest = rest.set_column(5, "stretch", pa.nulls(rest.num_rows, pa.binary())).set_column(0, "near", rest.column("text_key"))
                    yield from rest.to_batches()

    return cut


def mark_repeats(length: int):
    """Spans of repeated strings, from stretches sorted by anchor."""

    def judge(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        near, key, first, last, anchor, copies = (rows.column(c).to_numpy() for c in ("near", "text_key", "first", "last", "anchor", "copies"))
        stretch = rows.column("stretch").combine_chunks() if rows.num_rows else pa.array([], pa.binary())
        stretch = stretch.chunk(0) if isinstance(stretch, pa.ChunkedArray) else stretch
        known = (copies > 1) | stretch.is_null().to_numpy(zero_copy_only=False)
        out = [(key[known], first[known], first[known] + last[known] + length)]
        full = np.flatnonzero(stretch.is_valid().to_numpy(zero_copy_only=False))
        _, group, size = np.unique(near[full], return_inverse=True, return_counts=True)
        full, group = full[size[group] > 1], group[size[group] > 1]
        if len(full):
            lead = length - ANCHOR - anchor[full]  # anchors stand in one column
            symbols = aligned(stretch.take(pa.array(full)), lead, 2 * length - ANCHOR)
            text, start, end = _spans(repeated_strings(group, symbols, length))
            begin = first[full][text] + start - lead[text]
            out.append((key[full][text], begin, begin + end - start - 1 + length))
        return pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*out)], names=["text_key", "start", "end"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = single = STRETCH_TYPES.empty_table()
        for batch in batches:
            release_unused()
            rows = pa.Table.from_batches([batch]).cast(STRETCH_TYPES)
            alone = rows.column("copies").to_numpy() == 0
            if alone.any():
                # equal strings are neighbours; the last one may have its equal in the next batch
                single = pa.concat_tables([single.slice(max(single.num_rows - 1, 0)), rows.filter(pa.array(alone))])
                near, key, first = (single.column(c).to_numpy() for c in ("near", "text_key", "first"))
                same = np.concatenate([[False], near[1:] == near[:-1], [False]])
                found = same[1:] | same[:-1]
                yield pa.RecordBatch.from_arrays([key[found], first[found], first[found] + length], names=["text_key", "start", "end"])
            held = pa.concat_tables([held, rows.filter(pa.array(~alone))])
            while held.num_rows > TOGETHER:
                near = held.column("near").to_numpy()
                ends = np.flatnonzero(np.diff(near)) + 1  # anchors stay together
                if not len(ends):
                    break
                cut = ends[max(np.searchsorted(ends, TOGETHER, "right") - 1, 0)]
                yield judge(held.slice(0, cut))
                held = held.slice(cut)
        yield judge(held)

    return mark


def drop_spans(with_text: bool):
    """Cut the repeated spans of each text out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            for texts in text_slices(batch.column("text")):
                kept, removed, runs = [], [], []
                for row in range(texts.rows):
                    data = texts.data[texts.bounds[row] : texts.bounds[row + 1]]
                    own = spans[texts.first + row]
                    if own:
                        change = np.zeros(len(data) + 1, np.int64)
                        np.add.at(change, [s["start"] for s in own], 1)
                        np.add.at(change, [s["end"] for s in own], -1)
                        gone = np.cumsum(change[:-1]) > 0
                        runs.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                        data = data[~gone]
                    else:
                        runs.append(0)
                    kept.append(data.tobytes())
                    removed.append(int(texts.bounds[row + 1] - texts.bounds[row]) - len(data))
                columns = [batch.column("row").slice(texts.first, texts.rows), pa.array(np.diff(texts.bounds)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array([sha256(x).hexdigest() for x in kept])]
                names = ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                if with_text:
                    columns, names = [*columns, pa.array([x.decode("utf-8", "ignore") for x in kept])], [*names, "kept_text"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return cut


def marked_among(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``marked``: whether a row's ``text_key`` may be one of ``keys``. The table
    behind it has at most ``FILTER_WORDS`` rows; with very many keys it lets more rows
    through, but never drops one."""
    spot = F.pmod("text_key", F.lit(FILTER_WORDS))
    place = "cast(shiftrightunsigned(text_key, 58) as int)"
    table = keys.groupBy(spot.alias("_spot")).agg(F.bit_or(F.expr(f"shiftleft(1L, {place})")).alias("_bits"))
    found = F.coalesce(F.expr(f"shiftrightunsigned(_bits, {place}) & 1 = 1"), F.lit(False))
    return keyed.join(F.broadcast(table), spot == F.col("_spot"), "left").withColumn("marked", found).drop("_spot", "_bits")


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with what ``remove_repeats`` leaves of each ``text``; texts of
    which nothing is left go. Other columns stay as they are."""
    kept = _remove(docs, [c for c in docs.columns if c != "text"], length, with_text=True)
    return kept.filter("kept_text != ''").select(*(F.col("kept_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def remove_repeats(docs: DataFrame, length: int = 200, together: int = TOGETHER) -> DataFrame:
    """Remove each byte that a string of ``length`` bytes covers which also starts
    at another place of ``docs`` (``doc_id, text``), in the same text or another.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for each row.
    Null and empty texts have no bytes. Rows that repeat are texts of their own,
    so from ``length`` bytes on nothing of them is left. Around anchors that occur
    more than ``together`` times, strings are compared by hash.
    """
    return _remove(docs, ["doc_id"], length, with_text=False, together=together).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def _remove(docs: DataFrame, columns: list[str], length: int, with_text: bool, together: int = TOGETHER) -> DataFrame:
    """The given columns as ``row``, the counts, and ``kept_text`` if wanted,
    without characters that were cut in part."""
    if not ANCHOR < length <= ANCHOR + 192:
        raise ValueError(f"length must lie between {ANCHOR + 1} and {ANCHOR + 192}")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct(*columns).alias("row"), text.alias("text"), F.xxhash64(text, F.octet_length(text)).alias("text_key"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for texts in text_slices(batch.column("text")):
                row, near, first, last, at = find_anchors(texts, length)
                place = first << 16 | (last - first) << 8 | (at - first)
                yield pa.RecordBatch.from_arrays([near.view(np.int64), keys[texts.first + row], place], names=["near", "text_key", "place"])

    places = stored(keyed.select("text_key", "text").mapInArrow(anchors, "near long, text_key long, place long"), "anchors")
    repeated = places.groupBy("near").count().filter("count > 1").select("near", (F.col("count") > together).alias("crowded"))
    anchored = stored(places.join(repeated, "near").groupBy("text_key").agg(F.collect_set(F.struct("near", "place", "crowded")).alias("anchors")), "repeated-anchors")
    # texts without a repeated anchor stay where they are; both joins below read one shuffle of the others
    keyed = marked_among(keyed, anchored)
    alone, keyed = keyed.filter("not marked").drop("marked"), keyed.filter("marked").drop("marked")
    stretches = keyed.join(anchored, "text_key").select("text_key", "text", "anchors", "row").mapInArrow(cut_stretches(length), STRETCH)
    spans = stretches.repartition("near").sortWithinPartitions("near").mapInArrow(mark_repeats(length), "text_key long, start long, end long")
    size = F.octet_length("text").cast("long")
    copies = keyed.select("text_key", size.alias("end")).groupBy("text_key", "end").count().filter(f"count > 1 and end >= {length}")
    spans = spans.unionByName(copies.select("text_key", F.lit(0).cast("long").alias("start"), "end"))
    by_text = spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    schema = f"row {dict(keyed.dtypes)['row']}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept_text string" if with_text else "")
    spanned = keyed.join(by_text, "text_key", "left").select("row", "text", "spans")
    alone = alone.select("row", "text", F.lit(None).cast(dict(spanned.dtypes)["spans"]).alias("spans"))
    return spanned.unionByName(alone).mapInArrow(drop_spans(with_text), schema)
