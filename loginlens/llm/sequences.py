"""Token ids as equal-length sequences in Arrow files.

A data file is an Arrow file of two fixed-size-list columns: ``input_ids`` and
``mask`` (true for tokens, false for the padding of a file's last sequence).
Sequence ``i`` lies in batch ``i // SEQUENCES_A_BATCH`` at a fixed place, so a
reader maps the file and slices it without copying. An index file beside it
names each document's first token and length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.llm.bpe import byte_symbols
from loginlens.llm.pieces import PieceTable, cut_before_space
from loginlens.llm.storage import one_task_each, open_new, shared_folder, stored, task_file
from loginlens.llm.textarrays import Texts, text_slices

SEQUENCES_A_BATCH = 256

#: Words that a worker remembers before it starts afresh.
REMEMBERED = 400_000

#: How byte-level BPE tokenizers of this kind split a text before merging.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, or else in TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class ByteLevelEncoder:
    """Encodes with a byte-level BPE tokenizer of the tokenizers library.

    New words go straight to the library's model; text with special tokens goes
    through the whole tokenizer.
    """

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = regex.compile(BYTE_LEVEL_WORDS)
        self.symbols = str.maketrans(byte_symbols())
        self.special = tuple(x["content"] for x in json.loads(definition)["added_tokens"])
        self.known: dict[str, list[int]] = {}
        self.pieces = PieceTable(self.learn)

    def learn(self, pieces: list[str]) -> list[list[int]]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, tokenize, out = self.known, self.tokenizer.model.tokenize, []
        for piece in pieces:
            if any(x in piece for x in self.special):
                out.append(self.tokenizer.encode(piece, add_special_tokens=False).ids)
                continue
            ids = []
            for word in self.words.findall(piece):
                if word not in known:
                    known[word] = [x.id for x in tokenize(word.encode().decode("latin-1").translate(self.symbols))]
                ids += known[word]
            out.append(ids)
        return out

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        return self.pieces.encode(texts, *cut_before_space(texts))


@lru_cache(maxsize=1)
def byte_level_encoder(definition: str) -> ByteLevelEncoder:
    """The worker's encoder; it lives on from task to task."""
    return ByteLevelEncoder(definition)


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, uri: str, length: int, kind: np.dtype):
        self.length, self.kind, self.sink = length, kind, open_new(uri)
        values = pa.from_numpy_dtype(kind)
        self.schema = pa.schema([("input_ids", pa.list_(values, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.held, self.size = [], 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.kind))
        self.size += len(ids)
        if self.size >= (full := self.length * SEQUENCES_A_BATCH):
            stream = np.concatenate(self.held)
            whole = len(stream) // full * full
            for at in range(0, whole, full):
                self._write(stream[at : at + full], full)
            self.held, self.size = [stream[whole:]], len(stream) - whole

    def _write(self, ids: np.ndarray, tokens: int) -> None:
        mask = pa.array(np.arange(len(ids)) < tokens)
        self.file.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(x, type=f.type) for x, f in zip((pa.array(ids), mask), self.schema)], schema=self.schema))

    def close(self) -> None:
        rest = np.concatenate([np.zeros(0, self.kind), *self.held])
        if len(rest):
            self._write(np.pad(rest, (0, -len(rest) % self.length)), len(rest))
        self.file.close()
        self.sink.close()


def write_sequences(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Encode ``text`` of every row, end each with ``end_id`` and write all ids
    in ascending ``doc_id`` order. Returns the manifest ``part, file, index_file,
    tokens``; parts follow the order.

    A null text counts as empty and leaves its end only; a null ``doc_id`` comes
    first; repeated rows are written each.
    """
    folder = shared_folder(docs.sparkSession, "sequences")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, tokens = byte_level_encoder(tokenizer), None, 0
        kind = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        name = task_file(folder, ".arrow")
        index_name = name.removesuffix(".arrow") + ".index.arrow"
        fields = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        for batch in batches:
            if writer is None:
                writer, index_sink = SequenceWriter(name, length, kind), open_new(index_name)
                index = pa.ipc.new_file(index_sink, fields)
            sizes = []
            for texts in text_slices(batch.column("text")):
                ids, counts = encoder.encode(texts)
                writer.add(np.insert(ids, np.cumsum(counts), end_id))
                sizes.append(counts + 1)
            sizes = np.concatenate([np.zeros(0, np.int64), *sizes])
            starts = tokens + np.concatenate([[0], np.cumsum(sizes)])
            index.write_batch(pa.record_batch([batch.column("doc_id"), starts[:-1], sizes], schema=fields))
            tokens = int(starts[-1])
        if writer:
            for x in (writer, index, index_sink):
                x.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [name], "index_file": [index_name], "tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "part int, file string, index_file string, tokens long"), "sequence-manifest")


def document_tokens(data, index) -> Iterator[tuple[int, int, int, int]]:
    """``doc_id, start, n_tokens, crc32`` of each document of a data file, from
    slices of its batches; the CRC is that of the ids as 32-bit integers."""
    batch = at = 0
    ids = np.zeros(0, np.uint16)
    for rows in (index.get_batch(i) for i in range(index.num_record_batches)):
        for doc_id, start, size in zip(*(c.to_pylist() for c in rows.columns)):
            crc, left = 0, size
            while left:
                if at == len(ids):
                    ids, at, batch = data.get_batch(batch).column("input_ids").flatten().to_numpy(), 0, batch + 1
                part = ids[at : at + left]
                crc, at, left = zlib.crc32(part.astype("<u4"), crc), at + len(part), left - len(part)
            yield doc_id, start, size, crc


def read_documents(manifest: DataFrame) -> DataFrame:
    """Each written document: ``doc_id, start, n_tokens, ids_crc32``, where
    ``start`` counts the ids of all documents before it."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for file, index_file, before in zip(*(batch.column(c).to_pylist() for c in ("file", "index_file", "before"))):
                opened = [pa.ipc.open_file(files.open_input_file(path)) for files, path in map(fs.FileSystem.from_uri, (file, index_file))]
                rows = list(document_tokens(*opened))
                if rows:
                    doc_id, start, size, crc = zip(*rows)
                    yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_id, pa.int64()), "start": pa.array(np.array(start) + before), "n_tokens": pa.array(size, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())})

    return one_task_each(placed, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
