"""A plan fence for large derived expressions.

Catalyst pushes a filter below a projection by substituting the aliased
expressions into the predicate.  For expressions built in several staged
projections (address canonicalization, time parsing) that substitution
copies sub-expressions into every reference and the predicate grows
exponentially.  Producing the derived columns from a one-row generator
stops it: predicates on them stay above the generator, while predicates on
the passed-through columns are still pushed down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, derived: Sequence[str]) -> DataFrame:
    """Same rows and columns; ``derived`` columns come out of a generator."""
    derived = list(derived)
    passthrough = [c for c in df.columns if c not in derived]
    order = df.columns
    fenced = df.select(*passthrough, F.inline(F.array(F.struct(*derived))))
    return fenced.select(*order)
