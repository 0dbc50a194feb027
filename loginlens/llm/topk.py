"""Exact top-k search by inner product, with branch and bound over columns.

Vectors are stored in vertical layout, one array per dimension. Scores of a
block of queries are accumulated dimension block by dimension block. Once the
rest of the dimensions can't lift a candidate into a query's best k any more
(Cauchy-Schwarz over the remaining mass), it is dropped and the survivors are
compacted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.llm.storage import stored

QUERIES_A_BLOCK = 1024
VECTORS_A_BLOCK = 32768

PACKED = "block int, ids binary, columns binary, dims int, narrow boolean"


def _distinct(ids: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a block without those that repeat another one's id and vector."""
    if len(np.unique(ids)) == len(ids):
        return ids, columns
    order = np.lexsort((*columns[::-1], ids))
    ids, columns = ids[order], columns[:, order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (columns[:, 1:] != columns[:, :-1]).any(0)
    return ids[new], columns[:, new]


def _places(ids: np.ndarray) -> np.ndarray:
    """Each row's place among the rows of its id, which stand together or are alone."""
    values, first, at = np.unique(ids, return_index=True, return_inverse=True)
    return np.arange(len(ids)) - first[at] if len(values) < len(ids) else np.zeros(len(ids), np.int64)


def pack(table: pa.Table, *, distinct: bool = False) -> pa.Table:
    """All vectors of a block in vertical layout; shorter ones end in zeros. Repeated
    rows stay, unless only ``distinct`` ones are wanted."""
    rows = table.column("vector").combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    dims = int(sizes.max(initial=0))
    columns = np.zeros((dims, len(rows)))
    vector = np.repeat(np.arange(len(rows)), sizes)
    columns[np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes), vector] = flat
    ids = table.column("id").to_numpy()
    if distinct:
        ids, columns = _distinct(ids, columns)
    narrow = bool(np.all(columns == np.clip(np.rint(columns), -32768, 32767)))
    return pa.table({
        "block": pa.array([table.column("block")[0].as_py()], pa.int32()),
        "ids": [ids.tobytes()],
        "columns": [(columns.astype(np.int16) if narrow else columns).tobytes()],
        "dims": pa.array([dims], pa.int32()),
        "narrow": [narrow],
    })


def _unpack(table: pa.Table, side: str) -> tuple[np.ndarray, np.ndarray]:
    row = {k: table.column(f"{side}_{k}")[0] for k in ("ids", "columns", "dims", "narrow")}
    ids = np.frombuffer(row["ids"].as_buffer(), np.int64)
    kind = np.int16 if row["narrow"].as_py() else np.float64
    return ids, np.frombuffer(row["columns"].as_buffer(), kind).reshape(row["dims"].as_py(), len(ids)).astype(np.float64)


def _keep_best(query, ids, score, k):
    """The best k pairs of each query: by score, then by smaller id."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    first = np.searchsorted(query, query)
    best = np.arange(len(query)) - first < k
    return query[best], ids[best], score[best]


def best_of_block(query_ids, queries, ids, columns, k: int, step: int = 8, width: int = 4096):
    """The best k candidates of each query: arrays of query number, id, score.

    ``queries`` and ``columns`` have a row per dimension.
    """
    dims = min(len(queries), len(columns))
    order = np.argsort(-np.square(columns[:dims]).sum(1), kind="stable")
    queries, columns = queries[order], columns[order]
    rest_q = np.sqrt(np.cumsum(np.square(queries)[::-1], axis=0)[::-1])
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    # so many candidates may be rows of a query's own id, which don't count
    own_rows = int(np.unique(ids, return_counts=True)[1].max(initial=1))
    least = np.full(len(query_ids), -np.inf)
    for at in range(0, len(ids), width):
        block, own = columns[:, at : at + width], ids[at : at + width]
        rest_c = np.sqrt(np.cumsum(np.square(block)[::-1], axis=0)[::-1])
        open_bounds = np.isfinite(least).all()
        partial, done, pairs = np.zeros((len(query_ids), len(own))), 0, None
        while done < dims:
            to = min(done + step, dims)
            if pairs is None:
                partial += queries[done:to].T @ block[done:to]
            else:
                score += np.einsum("ij,ij->j", queries[done:to, pairs[0]], block[done:to, pairs[1]])
            done = to
            if not open_bounds or done < dims // 2 or done == dims:
                continue
            if pairs is None:
                # what a candidate still can gain, by the mass that is left on both sides
                alive = partial + np.outer(rest_q[done], rest_c[done]) * (1 + 1e-9) >= least[:, None]
                if np.count_nonzero(alive) < alive.size // 16:
                    pairs = np.nonzero(alive)
                    score = partial[pairs]
            else:
                alive = score + rest_q[done, pairs[0]] * rest_c[done, pairs[1]] * (1 + 1e-9) >= least[pairs[0]]
                pairs, score = (pairs[0][alive], pairs[1][alive]), score[alive]
        if pairs is None:
            floor = least
            if len(own) > k + own_rows:
                last_open = len(own) - k - own_rows
                floor = np.maximum(least, np.partition(partial, last_open, axis=1)[:, last_open])
            pairs = np.nonzero(partial >= floor[:, None])
            score = partial[pairs]
        other = query_ids[pairs[0]] != own[pairs[1]]
        new = (pairs[0][other], own[pairs[1]][other], score[other])
        found = _keep_best(*(np.concatenate(x) for x in zip(found, new)), k)
        count = np.bincount(found[0], minlength=len(query_ids))
        last = np.cumsum(count) - 1
        least = np.where(count == k, found[2][np.maximum(last, 0)] if len(found[2]) else -np.inf, -np.inf)
    return found


def top_k(vectors: DataFrame, is_query: F.Column, k: int) -> DataFrame:
    """Each query's ``k`` best vectors: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector`` (array of double). Queries are the
    rows for which ``is_query`` holds; candidates are all rows with another
    ``vec_id``. Equal scores rank by smaller ``vec_id``. Rows without an id, null
    vectors and vectors with null, NaN or infinite components take no part; a
    shorter vector counts as ending in zeros, an empty one scores 0 everywhere.
    Repeated rows are candidates each, but searched for once; an id with several
    different vectors has ``k`` results for each of them. Scores are exact up to 2**53.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    rows = rows.filter(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False)))
    counts = rows.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    blocks, groups = -(-counts["all"] // VECTORS_A_BLOCK) or 1, -(-counts["queries"] // QUERIES_A_BLOCK) or 1

    def packed(df, count, prefix, pack):
        dealt = df.select(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block"), "id", "vector")
        done = stored(dealt.groupBy("block").applyInArrow(pack, PACKED), f"{prefix}-vectors")
        return done.select(F.col("block").alias(f"{prefix}_block"), *(F.col(c).alias(f"{prefix}_{c}") for c in ("ids", "columns", "dims", "narrow")))

    # every block of queries meets every block of vectors once, each pair in a group of its own
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = packed(rows.filter("is_query"), groups, "query", lambda table: pack(table, distinct=True)).withColumn("all_block", numbers(blocks))
    right = packed(rows, blocks, "all", pack).withColumn("query_block", numbers(groups))

    def search(some: pa.Table, others: pa.Table) -> pa.Table:
        query_id = place = vec_id = score = np.zeros(0, np.int64)
        if some.num_rows and others.num_rows:
            query_ids, queries = _unpack(some, "query")
            query, vec_id, score = best_of_block(query_ids, queries, *_unpack(others, "all"), k)
            query_id, place = query_ids[query], _places(query_ids)[query]
            score = np.clip(score, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
        return pa.table({"query_id": query_id, "place": place, "vec_id": vec_id, "score": score})

    pair = ["query_block", "all_block"]
    best = left.groupBy(pair).cogroup(right.groupBy(pair)).applyInArrow(search, "query_id long, place long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id", "place").orderBy(F.col("score").desc(), "vec_id"))
    return best.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
