"""Exact search for the highest inner products by a uniform threshold.

Vectors are cut into parts of their dimensions, and each part ranks the rows by
its own share of the score (after Cao and Wang's three-phase uniform threshold
algorithm, 2004).

1. Every slice of the rows lists the best rows of each part with their whole
   scores; a query's k-th best listed score is its cutoff.
2. A row can reach the cutoff only if some part reaches cutoff / parts, so each
   slice collects those rows alone.
3. Their remaining parts are added up exactly, and the best k are ranked.

Queries and rows meet in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import written

PARTS = 2
QUERY_BLOCK, ROW_BLOCK = 512, 4_096
_EXACT = 1 << 53
_LONG = (-(1 << 63), (1 << 63) - 1)


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def part_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Integer inner products of each part of the dimensions, queries by rows."""
    edges = np.linspace(0, rows.shape[1], PARTS + 1).astype(int)
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    kind = np.float64 if bound < _EXACT else object  # floats hold every such sum exactly
    queries, rows = queries.astype(kind), rows.astype(kind)
    return [queries[:, a:b] @ rows[:, a:b].T for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _split(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_query = pc.is_valid(table.column("cutoff"))
    return table.filter(is_query), table.filter(pc.invert(is_query))


def _listed(k: int):
    """Phase 1: each query's best k whole scores among the rows that lead a part."""
    def listed(table: pa.Table) -> pa.Table:
        queries, rows = _split(table)
        out = {"query_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            parts = part_scores(_matrix(queries), _matrix(rows))
            ids, total = rows.column("vec_id").to_numpy(), sum(parts)
            for q, query_id in enumerate(queries.column("vec_id").to_pylist()):
                other = np.flatnonzero(ids != query_id)
                lead = np.unique(np.concatenate([other[np.argsort(p[q][other])[-k:]] for p in parts])) if len(other) > k else other
                best = np.sort(total[q][lead])[-k:]
                out["query_id"] += [query_id] * len(best)
                out["score"] += [int(min(max(s, _LONG[0]), _LONG[1])) for s in best]
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("score", pa.int64())]))
    return listed


def _collected(k: int):
    """Phases 2 and 3: rows with a part at the threshold, their exact scores, the best k of them."""
    def collected(table: pa.Table) -> pa.Table:
        queries, rows = _split(table)
        out = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            parts, ids = part_scores(_matrix(queries), _matrix(rows)), rows.column("vec_id").to_numpy()
            cutoffs = queries.column("cutoff").to_pylist()
            for q, query_id in enumerate(queries.column("vec_id").to_pylist()):
                reach = np.zeros(len(ids), bool)
                for p in parts:
                    reach |= PARTS * p[q] >= cutoffs[q]
                near = np.flatnonzero(reach & (ids != query_id))
                score = sum(p[q][near] for p in parts)
                near, score = near[score >= cutoffs[q]], score[score >= cutoffs[q]]
                best = np.lexsort((ids[near], -score))[:k]
                out["query_id"] += [query_id] * len(best)
                out["vec_id"] += ids[near[best]].tolist()
                out["score"] += [int(min(max(s, _LONG[0]), _LONG[1])) for s in score[best]]
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))
    return collected


def scaled(vector: str, factor: float):
    """``vector`` with each component floor(factor * x), or null if a component is null or not finite."""
    x = F.transform(F.col(vector), lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * factor).cast("long")))


def top_k(vectors: DataFrame, is_query: str, k: int = 20, factor: float = 64.0,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest inner
    product for each row that ``is_query`` (an SQL condition) selects; fewer if there are
    fewer rows.  Ties go to the smaller id.

    Components count as floor(factor * x).  Rows with a null id or vector, or
    with a null or non-finite component, take no part.  Shorter vectors are
    filled with zeros.  A query never finds rows with its own id; where queries
    repeat an id, the smallest vector asks.
    """
    usable = written(vectors.select(F.col(id_col).cast("long").alias("vec_id"), scaled(vector_col, factor).alias("vector"),
                                    F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
                     .where("vec_id IS NOT NULL AND vector IS NOT NULL"), "top_k")
    seen = usable.agg(F.max(F.size("vector")).alias("width"), F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asked")).first()
    query_blocks, row_blocks = -(-seen["asked"] // QUERY_BLOCK) or 1, -(-seen["n"] // ROW_BLOCK) or 1
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(seen["width"] or 0) - F.size("vector"))).alias("vector")

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = usable.select("vec_id", filled, F.lit(None).cast("long").alias("cutoff"), every(query_blocks).alias("query_block"), block(row_blocks).alias("row_block"))
    queries = usable.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector")).select("vec_id", filled)

    def meet(asking: DataFrame, step, schema: str) -> DataFrame:
        dealt = asking.select("vec_id", "vector", "cutoff", block(query_blocks).alias("query_block"), every(row_blocks).alias("row_block"))
        return rows.union(dealt).groupBy("query_block", "row_block").applyInArrow(step, schema)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"))
    lists = meet(queries.withColumn("cutoff", F.lit(0).cast("long")), _listed(k), "query_id long, score long")
    cutoffs = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    asking = queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(_LONG[0])))
    found = meet(asking, _collected(k), "query_id long, vec_id long, score long")
    return (found.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
