"""Archives, mixes, searches and tokens against plain Python."""

from __future__ import annotations

import collections
import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loginlens.llm.bpe import MergeAutomaton, encode_and_decode
from loginlens.llm.mixing import mix_sources, repeat_documents
from loginlens.llm.sequences import read_documents, tokenizer_file, write_sequences
from loginlens.llm.topk import best_of_block, top_k
from loginlens.llm.warc import plan_revisits, read_archives, write_archives

ODD_TEXTS = [
    None, "", " ", "a  b", "\n a\n\n b ", "It's <|endoftext|> x<|endoftext|>y", "İstanbul ΣΑΣ é 日本語 12345 ... !!!",
    "\x1c a\x1db \xa0x", "<|startoftext|>a", "aaaa aaaaa aaaaaaaaaa zzzz", "a\xa0 b　 c、 d", "Hello world, hello World", "x" * 5000,
]


def test_archives_round_trip(spark):
    long = b"line\r\n\r\nWARC/1.1\r\n" * 200
    rows = [(1, "http://a", b"small"), (2, "http://b", b"small"), (3, "http://c", long), (7, "http://d\r\nX: y", long), (7, None, long), (5, None, None), (None, "http://e", long)]
    records = plan_revisits(spark.createDataFrame(rows, "record_key long, target_uri string, payload binary"))
    urn = lambda c: F.concat(F.lit("urn:test:"), F.col(c).cast("string"))
    records = records.withColumns({"record_id": F.coalesce(urn("record_key"), F.lit("urn:test:none")), "refers_to": urn("refers_to")})
    manifest = write_archives(records)
    chunks = read_archives(manifest, chunk_bytes=1000).collect()
    assert max(len(c.chunk) for c in chunks) == 1000
    ends = collections.Counter((c.record_id, c.record_type, c.refers_to, c.payload_bytes, c.payload_digest) for c in chunks if c.is_last)
    sha = lambda b: hashlib.sha1(b).hexdigest()
    name = "urn:test:{}".format
    assert ends == collections.Counter([
        (name(1), "response", None, 5, sha(b"small")), (name(2), "response", None, 5, sha(b"small")), (name(5), "response", None, 0, sha(b"")),
        *[(name(7), "response", None, len(long), sha(long))] * 2, *[(name(k), "revisit", name(7), len(long), sha(long)) for k in (3, "none")],
    ])
    whole = sorted((c.chunk_no, c.chunk) for c in chunks if c.record_id == name(7))
    assert b"".join(c for _, c in whole[::2]) == long
    assert read_archives(write_archives(records.limit(0))).count() == 0


def test_mix_meets_its_targets(spark):
    sizes = {"a": 40, "b": 10, "c": 300, None: 90}
    rows = [(i, " w" * (i % 50), s) for s, n in sizes.items() for i in range(n)]
    rows = [(i, text, s, "x") for i, (_, text, s) in enumerate(rows)] + [(9999, None, "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mix = mix_sources(docs)
    got = mix.collect()
    assert sorted(got) == sorted(mix_sources(docs.repartition(7)).collect())
    words, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        words[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    weight, full, left = {"a": 5, "b": 2, "c": 1, None: 5}, {}, 1.5 * sum(words.values())
    while True:  # full sources leave the rest to the others
        level = left / sum(w for s, w in weight.items() if s not in full)
        over = [s for s, w in weight.items() if s not in full and w * level > 2 * words[s]]
        if not over:
            break
        for s in over:
            full[s] = 2 * words[s]
            left -= full[s]
    for s, w in weight.items():
        assert target[s] == pytest.approx(full.get(s, w * level))
        assert abs(taken[s] - target[s]) <= 64
    copies = sum(r.copies for r in got)
    assert repeat_documents(docs, mix).count() == copies > 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_top_k_is_exact(spark):
    random = np.random.default_rng(1)
    vectors = random.integers(-9, 9, (700, 24)).astype(float)
    vectors[300:320] = vectors[10]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900, None, "x"), (910, [1.0, None], "x"), (920, [float("nan")] * 24, "x"), (930, [float("inf")], "x"), (None, [1.0] * 24, "x")]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>, score string")
    got = collections.defaultdict(list)
    for r in top_k(df, F.col("vec_id") % 10 == 0, 20).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    for q in range(0, 700, 10):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(700) if i != q)[:20]
        assert got[q] == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert len(got) == 70
    assert top_k(df.limit(0), F.col("vec_id") % 10 == 0, 20).count() == 0


def test_repeated_queries_are_searched_once(spark):
    random = np.random.default_rng(3)
    vectors = random.integers(-9, 9, (200, 8)).astype(float)
    vectors[0] *= 9  # its own rows would fill the best places
    ids = [*range(200)] + [0] * 30 + [10]
    rows = [(i, vectors[i if n < 230 else 11].tolist()) for n, i in enumerate(ids)]
    found = top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 10 == 0, 20).collect()
    best = lambda q, vector: sorted((-int(vector @ np.array(v)), i) for i, v in rows if i != q)[:20]
    got = collections.Counter((r.query_id, r.rank, r.vec_id, r.score) for r in found)
    searches = [(q, vectors[q]) for q in range(0, 200, 10)] + [(10, vectors[11])]
    assert got == collections.Counter((q, n, i, -s) for q, v in searches for n, (s, i) in enumerate(best(q, v), 1))


def test_documents_without_ids_are_mixed_alike_in_each_run(spark):
    rows = [(None if n % 2 else n % 5, " ".join(["word"] * (n % 9) + [f"w{n}"]), "a") for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    runs = [sorted((r["size"], r.taken) for r in mix_sources(docs.repartition(n), share=0.4).collect()) for n in (1, 5, 8)]
    assert runs[0] == runs[1] == runs[2] and 0 < sum(t for _, t in runs[0]) < sum(s for s, _ in runs[0])


def test_bounds_drop_no_candidate():
    random = np.random.default_rng(2)
    columns = random.normal(size=(32, 3000)) * np.linspace(9, 0.1, 32)[:, None]
    query, ids, score = best_of_block(np.arange(5), columns[:, :5], np.arange(3000), columns, 7, width=500)
    for q in range(5):
        exact = columns[:, q] @ columns
        exact[q] = -np.inf
        assert ids[query == q].tolist() == np.argsort(-exact)[:7].tolist()


def test_sequences_round_trip(spark):
    definition = tokenizer_file("byte_bpe_50k.json")
    rows = [(i * 3 % 1000, t, "x") for i, t in enumerate(ODD_TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(4)
    got = read_documents(write_sequences(docs, definition, end_id=2, length=16)).orderBy("doc_id").collect()
    library, start = Tokenizer.from_str(definition), 0
    for (doc_id, text, _), r in zip(sorted(rows, key=lambda x: x[0]), got, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_documents(write_sequences(docs.limit(0), definition, 2)).count() == 0


def test_word_tokens_equal_the_library(spark, sf01):
    definition = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    some = [r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").orderBy("doc_id").limit(60).collect()]
    texts = dict(enumerate(ODD_TEXTS + some))
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, ids int")
    got = encode_and_decode(docs, definition, with_ids=True).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.ids, r.n_tokens, r.decoded) == (ids, len(ids), decoded)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest() and r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_automaton_reads_runs_from_the_left():
    automaton = MergeAutomaton({"a": 0, "b": 1, "aa": 2, "ab": 3, "aab": 4}, [("a", "a"), ("a", "b"), ("aa", "b")], "")
    assert automaton.encode("aaa") == ["aa", "a"]
    assert automaton.encode("aaaab") == ["aa", "aab"]
    assert automaton.encode("ab") == ["ab"]
