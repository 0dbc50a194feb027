"""Joins that don't gather a busy key's rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "_part"


def join_spread(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], by: Sequence[str], parts: int = 16) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``per_key`` has for each key.

    The rows of a key are dealt over ``parts`` groups by their columns ``by``, and
    ``per_key`` is repeated for each group. Later steps then aren't tied to the
    join's partitioning by key either, and deal the rows out as they need them.
    """
    own = rows.withColumn(PART, F.pmod(F.xxhash64(*by), F.lit(parts)))
    each = per_key.withColumn(PART, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return own.join(each, [*keys, PART]).drop(PART)
