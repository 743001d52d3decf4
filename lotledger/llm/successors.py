"""Meeting each row's successor in the order of ids, with whole texts along."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.arrow_udf(T.BinaryType())
def squeezed(texts: pa.Array) -> pa.Array:
    """Texts compressed, for the way to other tasks."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    return pa.array([squeeze(t.encode()) for t in texts.to_pylist()], pa.binary())


def with_next(rows: DataFrame, id_col: str, columns: list[str], parts: int) -> DataFrame:
    """Adds ``next_<column>``, the value in the row with the next higher id; after the last comes the first.

    Rows are dealt into ``parts`` ranges of ids, and the first row of each range
    is also sent to the range before, so every row meets its successor with one
    shuffle. The driver holds only the bounds of the ranges. Equal ids follow
    each other in the order of ``columns``; ids are whole numbers without null.
    """
    quantiles = rows.stat.approxQuantile(id_col, [i / parts for i in range(1, parts)], 0.25 / parts) if parts > 1 else []
    bounds = np.unique(np.array(quantiles, np.int64))

    @F.arrow_udf("int")
    def part_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    firsts = {r["part"]: r["first"] for r in rows.select(part_of(id_col).alias("part"), F.col(id_col).alias("id"))
              .groupBy("part").agg(F.min("id").alias("first")).collect()}
    order = sorted(firsts)
    before = {firsts[p]: order[i - 1] for i, p in enumerate(order)}

    @F.arrow_udf("array<int>")
    def parts_of(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy(zero_copy_only=False)
        own = np.searchsorted(bounds, ids, side="right").tolist()
        return pa.array([[p, before[i]] if i in before else [p] for p, i in zip(own, ids.tolist(), strict=True)], pa.list_(pa.int32()))

    dealt = rows.select("*", F.posexplode(parts_of(id_col)).alias("_sent", "_part"))
    following = Window.partitionBy("_part").orderBy("_sent", id_col, *columns)
    nexts = F.lead(F.struct(*columns)).over(following)
    return (dealt.withColumn("_next", nexts).filter("_sent = 0")
            .select(*rows.columns, *[F.col("_next")[c].alias(f"next_{c}") for c in columns]))
