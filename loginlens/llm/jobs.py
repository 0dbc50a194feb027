"""The corpus operators applied to the stored tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.bpe import encode_and_decode
from loginlens.llm.classlm import learn_classes, score_texts
from loginlens.llm.lines import apply_rules, learn_field
from loginlens.llm.mixing import mix_sources
from loginlens.llm.phrases import collocations
from loginlens.llm.quality import learn_quality, score_quality
from loginlens.llm.repeats import remove_repeats
from loginlens.llm.resample import resample
from loginlens.llm.sequences import read_documents, tokenizer_file, write_sequences
from loginlens.llm.similar import similar_components
from loginlens.llm.topk import top_k
from loginlens.llm.urls import ALLOW, BLOCK, judge_urls
from loginlens.llm.warc import plan_revisits, read_archives, write_archives
from loginlens.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _fold(folds: int, number: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == number


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and describe their payloads as read back."""
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    number = lambda c: F.nullif(F.regexp_replace(c, "^urn:page:", ""), F.lit("")).cast("long")
    pages = read_table(spark, folder, "pages").select(F.col("page_id").alias("record_key"), F.col("url").alias("target_uri"), F.col("html").cast("binary").alias("payload"))
    records = plan_revisits(pages, least_bytes=1000).withColumns({"record_id": urn("record_key"), "refers_to": F.when(F.col("refers_to").isNotNull(), urn("refers_to"))})
    chunks = read_archives(write_archives(records), with_chunks=False).filter("is_last")
    return chunks.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    mix = mix_sources(_documents(spark, folder), weights=(5, 2, 1), share=1.5, most_repeats=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "shard")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding, in whole steps of 1/64."""
    whole = lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 64).cast("double"))
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.transform("embedding", whole).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences and find them again in the files."""
    manifest = write_sequences(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_documents(manifest)


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into word tokens and decode it again."""
    return encode_and_decode(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 over four-word shingles."""
    return similar_components(_documents(spark, folder), width=4, percent=85)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of all documents and whether the rules keep them."""
    docs = _documents(spark, folder)
    return apply_rules(docs, learn_field(docs, read_table(spark, folder, "labels")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings that occur elsewhere too."""
    return remove_repeats(_documents(spark, folder), length=200)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels is held out."""
    docs, labels, held_out = _documents(spark, folder), read_table(spark, folder, "labels"), _fold(5, 0)
    model = learn_quality(docs, labels.filter(~held_out))
    return score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a seventh is held out of training."""
    docs = _documents(spark, folder).select("doc_id", _fold(7, 2).alias("held_out"), "text")
    return score_texts(docs, learn_classes(docs.filter("not held_out")))


#: What is known of whole domains and of parts of their sites.
URL_RULES = ((ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"), (ALLOW, "com/fr/"), (BLOCK, "com/de/"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(_documents(spark, folder))


def resembling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn towards the benchmark's texts."""
    return resample(_documents(spark, folder), read_table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take, by rules for urls and by the reputation of hosts."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)
