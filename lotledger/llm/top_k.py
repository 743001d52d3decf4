"""Exact search for the highest inner products, by term-at-a-time accumulation.

Vectors are treated as sparse rows of integer weights. A task holds its candidates
a batch at a time as postings: for each dimension, the rows with a weight there. A
query goes through its own dimensions, adds weight times posting to one dense array
of scores per batch, and the best of the array are selected. They are merged with
those of earlier batches, and at last with those of other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.storage import stored
from lotledger.llm.vectors import matrix

#: Queries that one pass over the candidates answers, on average; they are sent to every task.
QUERIES = 16_384

_OUT = "query_id bigint, id bigint, score bigint"


def _once(rows: DataFrame) -> DataFrame:
    """Rows with an id and weights, a repeated id once."""
    return rows.filter("id is not null and weights is not null").groupBy("id").agg(F.min("weights").alias("weights"))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; of equal ones those of smaller ids."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
    return np.concatenate((above, equal[np.argsort(ids[equal], kind="stable")[: k - len(above)]]))


def _search(queries: pa.Table, width: int, k: int):
    """Task that finds the best of its candidates for every query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = queries.column("id").to_numpy()
        weights = matrix(queries.column("weights").combine_chunks(), width)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            postings = []
            for column in matrix(batch.column(1), width).T:
                rows = np.flatnonzero(column)
                postings.append((slice(None), np.ascontiguousarray(column)) if 2 * len(rows) > len(ids) else (rows, column[rows]))
            for i, (query, row) in enumerate(zip(wanted, weights, strict=True)):
                scores = np.zeros(len(ids), np.int64)
                for d in np.flatnonzero(row):
                    rows, values = postings[d]
                    scores[rows] += row[d] * values
                others = np.flatnonzero(ids != query)
                top = others[_best(ids[others], scores[others], k)]
                both = np.concatenate((found[i][0], ids[top])), np.concatenate((found[i][1], scores[top]))
                kept = _best(*both, k)
                found[i] = both[0][kept], both[1][kept]
        rows = [(np.full(len(ids), query), ids, scores) for query, (ids, scores) in zip(wanted, found, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], names=["query_id", "id", "score"])

    return run


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """For each query, the ``k`` candidates with the highest inner product.

    Both sides have ``id`` (long) and ``weights`` (array of long). Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; equal scores go to the
    smaller id. A query is never its own candidate. A shorter vector is 0 beyond
    its end. Rows with a null id or vector take no part, a repeated id counts
    once (with its smallest vector), other columns are ignored, and a query
    without candidates, like an empty table, gives no row.

    Candidates are dealt over the tasks and stored once. Queries go to all tasks in
    groups of bounded size, one pass over the candidates for each group, and a task
    sends on ``k`` rows per query.
    """
    held, wanted = stored(_once(candidates), "candidates"), stored(_once(queries), "queries")
    n, width = wanted.count(), wanted.unionByName(held).agg(F.max(F.size("weights"))).first()[0] or 1
    groups = -(-n // QUERIES)
    group = F.pmod(F.xxhash64("id"), F.lit(max(1, groups)))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    out = held.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    for g in range(groups):
        some = wanted.filter(group == g).toArrow()
        if some.num_rows:
            found = held.mapInArrow(_search(some, width, k), _OUT).withColumn("rank", F.row_number().over(order))
            out = out.unionByName(found.filter(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
    return out


def whole_weights(vector, scale: int = 1024):
    """``floor(scale * x)`` of every component, or null if the vector has a null or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(vector.isNotNull() & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
