"""Byte-pair encoding with a deterministic automaton over tokens.

The automaton's states are the tokens just read, its arcs the tokens that may
follow. It starts with the base symbols, any of which follows any other. Each
merge (u, v) in turn adds a gadget: an arc ``uv`` beside every path that reads u
and then v, a state behind it that goes on as the one behind v did, and the arc
v is taken out of the state behind u. At the end every word has exactly one path,
its encoding. Gadgets are kept as three arrays, and an arc is looked up through
the gadgets that made its ends; answers are remembered in the transition table.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loginlens.llm.pieces import PieceTable, ragged
from loginlens.llm.textarrays import Texts, find_words, text_slices

#: Words and transitions that a worker remembers before it starts afresh.
REMEMBERED = 300_000

def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files:
    itself if it is printable, else the next one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class MergeAutomaton:
    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.ids, self.word_end = vocabulary, word_end
        self.made: dict[str, int] = {}  # when a token's gadget was added; base symbols: never
        self.cut: dict[tuple[str, str], int] = {}  # when an arc was taken out
        self.halves: dict[str, tuple[str, str]] = {}
        for time, (u, v) in enumerate(merges):
            self._add_gadget(u, v, time)
        self.longest = max(map(len, vocabulary))
        self.table: dict[tuple[str, str], bool] = {}

    def _add_gadget(self, u: str, v: str, time: int) -> None:
        self.cut[u, v] = time
        self.made.setdefault(u + v, time)
        self.halves.setdefault(u + v, (u, v))

    def follows(self, state: str, token: str) -> bool:
        """Whether the finished automaton has an arc ``token`` out of ``state``."""
        known = self.table.get((state, token))
        if known is None:
            if len(self.table) > REMEMBERED:
                self.table.clear()
            known = self.table[state, token] = self._arc(state, token)
        return known

    def _arc(self, state: str, token: str) -> bool:
        made, cut, before = self.made, self.cut, float("inf")
        while True:
            if cut.get((state, token), before) < before:
                return False
            of_state, of_token = made.get(state, -1), made.get(token, -1)
            if of_state < 0 and of_token < 0:
                return True
            if of_state > of_token:  # the state went on as the one behind its second half did then
                state, before = self.halves[state][1], of_state
            else:  # the arc was laid beside the path through its first half, u u u being read as (u u) u
                token, before = self.halves[token][0], of_token + 0.5

    def encode(self, symbols: str) -> list[str]:
        """The tokens of a word, given in byte symbols: for each of its
        beginnings the one arc that ends there and may follow the state before."""
        ids, follows, table, size = self.ids, self.follows, self.table, len(symbols)
        last = [""] * (size + 1)
        for end in range(1, size + 1):
            ending = self.word_end if end == size else ""
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                token = symbols[start:end] + ending
                if token in ids:
                    state = last[start]
                    known = table.get((state, token)) if start else True
                    if follows(state, token) if known is None else known:
                        last[end] = token
                        break
        labels = []
        while size:
            labels.append(last[size])
            size -= len(last[size]) - (len(self.word_end) if not labels[1:] else 0)
        return labels[::-1]


class WordTokenizer:
    """Encodes and decodes as the tokenizer of ``definition``: composed, lower
    case text, split into words by its pattern, each word a path of the automaton."""

    def __init__(self, definition: str):
        import regex

        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.symbols = str.maketrans(byte_symbols())
        self.known: dict[str, list[int]] = {}
        self.pieces = PieceTable(lambda pieces: list(map(self.piece_ids, pieces)))
        labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        each = [labels.get(i, "").encode() + b" " for i in range(max(labels) + 1)]
        self.label_sizes = np.array(list(map(len, each)))
        self.label_starts = np.cumsum(self.label_sizes) - self.label_sizes
        self.labels = np.frombuffer(b"".join(each), np.uint8)

    def piece_ids(self, piece: str) -> list[int]:
        """The ids of a piece of text that white space ends."""
        known, out, at = self.known, [], 0
        if len(known) > REMEMBERED:
            known.clear()
        for special in [*self.specials.finditer(piece), None]:
            plain = unicodedata.normalize("NFC", piece[at : special.start() if special else len(piece)])
            plain = plain.lower() if plain.isascii() else "".join(map(str.lower, plain))
            for word in self.words.findall(plain):
                if word not in known:
                    tokens = self.automaton.encode(word.encode().decode("latin-1").translate(self.symbols))
                    known[word] = list(map(self.automaton.ids.__getitem__, tokens))
                out += known[word]
            if special:
                out.append(self.special[special[0]])
                at = special.end()
        return out

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        words = find_words(texts)
        return self.pieces.encode(texts, words.start, words.end)

    def decode(self, ids: np.ndarray) -> bytes:
        """The arc labels of the ids, each with a space after it."""
        return ragged(self.labels, self.label_starts[ids], self.label_sizes[ids]).tobytes()


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer; it lives on from task to task."""
    return WordTokenizer(definition)


def encode_and_decode(docs: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for each row of ``docs``
    (``doc_id, text``), and with ``with_ids`` also ``ids`` and ``decoded``.

    ``decoded`` joins the tokens by spaces, as the tokenizer has no other rule.
    The digests are those of the ids as little-endian 32-bit integers and of the
    decoded text. A null text counts as empty; empty texts have no tokens;
    repeated rows give a row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_tokenizer(tokenizer)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids, counts = coder.encode(texts)
                ends = np.cumsum(counts)
                rows = [ids[e - n : e] for e, n in zip(ends.tolist(), counts.tolist())]
                decoded = [coder.decode(x)[:-1] for x in rows]
                columns = [batch.column("doc_id").slice(texts.first, texts.rows), pa.array(counts, pa.int64())]
                columns += [pa.array([sha256(x.astype("<u4")).hexdigest() for x in rows]), pa.array([sha256(x).hexdigest() for x in decoded])]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns += [pa.array([x.astype(np.int32) for x in rows], pa.list_(pa.int32())), pa.array([x.decode() for x in decoded])]
                    names += ["ids", "decoded"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>, decoded string" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(run, schema)
