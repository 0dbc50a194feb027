"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of equal-token blocks. Each block goes to the source with the
highest quotient ``target / (2 * blocks so far + 1)``, which gives every shard
an integer quota per source. A source's documents are put in a seeded order, its
words are numbered along that order, and the quota takes its blocks from the
front, starting again when a source is used up. Only DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"

#: Parts of the seeded order within which running word counts are formed.
ORDER_PARTS = 4096


def cycled_weights(weights: tuple[int, ...]) -> Column:
    """Weights dealt to the sources in code point order, a null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))


def source_targets(sources: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size, weight``.

    The targets share ``share`` times all words by weight. None exceeds
    ``most_repeats`` times its source; what a full source can't take goes to the
    others by weight. With full sources first, that is the level at which the
    rest of the words meets the rest of the weights.
    """
    full_first = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    rest = full_first.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(all_rows) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0))) / F.sum("weight").over(rest)
    open_level = F.when(F.col("_cap") / F.col("weight") > F.col("_level"), F.struct(F.col("_cap") / F.col("weight"), "_level"))
    return (
        sources.withColumn("_cap", F.col("source_size") * most_repeats)
        .withColumn("_level", level)
        .withColumn("_level", F.min(open_level).over(all_rows)["_level"])
        .withColumn("target", F.coalesce(F.least(F.col("_cap").cast("double"), F.col("weight") * F.col("_level")), F.col("_cap").cast("double")))
        .drop("_cap", "_level")
    )


def shard_quotas(targets: DataFrame, block_tokens: int, shards: int) -> DataFrame:
    """Per source an array ``quotas``: its blocks in the first 1, 2, ... shards.

    A lower and an upper divisor bound each source's blocks from both sides; only
    the few blocks in between (about two a source) are ranked by quotient.
    """
    total = targets.agg(F.sum("target").alias("_total"), F.count("*").alias("_sources"))
    each = (
        targets.filter("target > 0")
        .crossJoin(F.broadcast(total))  # one row
        .withColumn("_shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("_seats", F.floor(F.ceil(F.col("_total") / block_tokens) * F.col("_shard") / shards))
    )
    slack = F.col("_sources") / 2 + 0.5
    seats_at = lambda seats: F.floor(F.col("target") * F.greatest(seats, F.lit(0.0)) / F.col("_total") + 0.5)
    each = each.withColumns({"_sure": seats_at(F.col("_seats") - slack), "_most": seats_at(F.col("_seats") + slack)})
    shard = Window.partitionBy("_shard")
    contested = (
        each.withColumn("_open", F.col("_seats") - F.sum("_sure").over(shard))
        .withColumn("_seat", F.explode(F.sequence("_sure", "_most")))
        .withColumn("_rank", F.row_number().over(shard.orderBy((F.col("target") / (2 * F.col("_seat") + 1)).desc(), F.col("source").asc_nulls_last())))
    )
    return (
        contested.groupBy("source", "_shard")
        .agg((F.first("_sure") + F.count_if(F.col("_rank") <= F.col("_open"))).alias("_blocks"))
        .groupBy("source")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("_shard", "_blocks"))), lambda x: x["_blocks"]).alias("quotas"))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: int = 2,
    block_tokens: int = 32,
    shards: int = 16,
    seed: int = 17,
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text, source``): ``doc_id, source,
    size, source_size, target, taken, copies, shard``.

    ``size`` counts words, ``taken`` the words that the mix takes, repeats
    counted: at most ``most_repeats`` times ``size``. ``copies`` is how often the
    mix takes the document's beginning, for users who mix whole documents, and
    ``shard`` the first shard that does so. Null and empty texts have size 0 and
    are not taken; a null source is a source of its own; repeated rows count each, and rows that
    share an id or have none are put in order by their texts.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            order.alias("_order"),
            F.xxhash64("text").alias("_text"),
            F.shiftrightunsigned(order, 52).cast("int").alias("_part"),
        ),
        "document-sizes",
    )
    parts = sized.groupBy("source", "_part").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", cycled_weights(weights))
    targets = stored(source_targets(sources, share, most_repeats), "source-targets")
    quotas = shard_quotas(targets, block_tokens, shards).withColumnRenamed("source", "_of")
    plan = stored(
        targets.join(quotas, F.col("source").eqNullSafe(F.col("_of")), "left")
        .withColumn("_words", F.least(F.coalesce(F.element_at("quotas", -1), F.lit(0)) * block_tokens, F.col("source_size") * most_repeats))
        .select(F.col("source").alias("_of"), "source_size", "target", "_words", F.transform("quotas", lambda q: q * block_tokens).alias("_ends")),
        "source-quotas",
    )
    parts = parts.select(F.col("source").alias("_in"), F.col("_part").alias("_at"), "_before")
    running = Window.partitionBy("source", "_part").orderBy("_order", "doc_id", "size", "_text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        sized.withColumn("_end", F.sum("size").over(running))
        .join(parts, F.col("source").eqNullSafe(F.col("_in")) & (F.col("_part") == F.col("_at")))
        .withColumn("_end", F.col("_end") + F.col("_before"))
        .withColumn("_start", F.col("_end") - F.col("size"))
        .join(plan, F.col("source").eqNullSafe(F.col("_of")))
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("_words") / F.col("source_size"))).otherwise(0)
    left = F.col("_words") - whole * F.col("source_size")
    begun = whole + F.when(F.col("_start") < left, 1).otherwise(0)
    return placed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (whole * F.col("size") + F.least("_end", left) - F.least("_start", left)).cast("long").alias("taken"),
        F.when(F.col("size") > 0, begun).otherwise(0).cast("int").alias("copies"),
        F.when((F.col("size") > 0) & (begun > 0), F.size(F.filter("_ends", lambda e: e <= F.col("_start")))).alias("shard"),
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``copies`` in ``mix`` says, by ``doc_id``."""
    copies = mix.groupBy(F.col("doc_id").alias("_mixed")).agg(F.max("copies").alias("_copies")).filter("_copies > 0")
    return (
        docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_mixed")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
        .select(*docs.columns)
    )
