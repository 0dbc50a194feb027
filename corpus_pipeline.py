"""From raw documents to tokens of a training corpus, in five stages.

Each stage takes the session, the documents that the stage before kept and the
folder of the stored tables, and all but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.bpe import encode_and_decode
from loginlens.llm.lines import keep_good, learn_field
from loginlens.llm.mixing import mix_sources, repeat_documents
from loginlens.llm.repeats import without_repeats
from loginlens.llm.sequences import tokenizer_file
from loginlens.llm.similar import similar_components
from loginlens.llm.storage import stored
from loginlens.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs, learn_field(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near duplicates of each other, the one with the
    least id. Rows without an id stay."""
    others = similar_components(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur elsewhere too."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, as often as the mix of sources takes them."""
    return repeat_documents(docs, stored(mix_sources(docs), "mix"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, ids_sha256, decoded_sha256`` of every document."""
    return encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True).drop("decoded")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", drop_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
