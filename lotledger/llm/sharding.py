"""Sharding documents by extendible hashing, with a byte limit for every shard."""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.storage import stored

#: Bits of a row's hash: the first come from the id, the last tell rows of one id apart.
ID_BITS, ROW_BITS = 40, 20
HASH_BITS = ID_BITS + ROW_BITS
#: Bits looked at beyond those that evenly filled shards would need; one look settles nearly all rows.
SPARE_BITS = 6


def shard_documents(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assigns every document row to a shard of at most ``max_bytes`` of UTF-8 text.

    A directory maps prefixes of a row's hash to shards. It starts as one shard
    for all rows; only a prefix whose rows exceed the limit is split on its next
    bit. Returns id, ``n_bytes``, ``shard`` (``b`` and the prefix in binary
    digits) and ``depth`` (the prefix's length).

    A document larger than the limit stands alone in its shard, the only case of
    one above it. Repeated rows of one id are told apart by further bits, so
    they can be split too. A null text has 0 bytes, a null id is hashed like any
    other, other columns are ignored, and an empty table gives no row.
    """
    def bits(value, n: int):
        return F.shiftrightunsigned(value, 64 - n)

    pending = stored(docs.select(
        F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        (F.shiftleft(bits(F.xxhash64(id_col), ID_BITS), ROW_BITS)
         + bits(F.xxhash64(F.monotonically_increasing_id(), F.lit(1)), ROW_BITS)).alias("h")), "shard-sizes")
    total = pending.agg(F.sum("n_bytes")).first()[0] or 0
    step = min(HASH_BITS, max(0, ceil(log2(max(1, total / max_bytes)))) + SPARE_BITS)
    placed, done, depth = [], 0, 0
    while depth < HASH_BITS:
        done, depth = depth, min(HASH_BITS, depth + step)
        rows = pending.withColumn("cell", F.shiftright("h", HASH_BITS - depth))
        rows = stored(rows.join(_directory(rows, done, depth, max_bytes), "cell", "left"), "shards")
        placed.append(rows.filter("depth is not null").withColumn("row", F.lit("")))
        pending = rows.filter("depth is null").select(id_col, "n_bytes", "h")
        if pending.isEmpty():
            break
    else:  # rows that no bit tells apart and that exceed the limit together: each is a shard
        alone = F.concat(F.lit("."), F.monotonically_increasing_id().cast("string"))
        placed.append(pending.withColumns({"cell": F.col("h"), "depth": F.lit(HASH_BITS), "row": alone}))
    rows = reduce(DataFrame.unionByName, placed)
    prefix = F.lpad(F.bin("h"), HASH_BITS, "0")
    return rows.select(id_col, "n_bytes", F.concat(F.lit("b"), F.substring(prefix, F.lit(1), F.col("depth")), "row").alias("shard"), "depth")


def _directory(rows: DataFrame, done: int, depth: int, max_bytes: int) -> DataFrame:
    """The depth at which each cell (a prefix of ``depth`` bits) first fits the limit; cells that never do are left out.

    Sizes are summed up for every shorter prefix. A prefix that fits while the one
    above it doesn't is a shard, and stands for all cells that begin with it.
    """
    cells = rows.groupBy("cell").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
    shorter = cells.withColumn("depth", F.explode(F.sequence(F.lit(done), F.lit(depth)))).withColumn(
        "prefix", F.expr(f"shiftright(cell, {depth} - depth)"))
    fits = shorter.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n")).filter(
        f"n_bytes <= {int(max_bytes)} or n = 1").select("depth", "prefix")
    below = fits.select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
    first = F.expr(f"shiftleft(prefix, {depth} - depth)")
    last = F.expr(f"shiftleft(prefix + 1, {depth} - depth) - 1")
    return fits.join(below, ["depth", "prefix"], "left_anti").select("depth", F.explode(F.sequence(first, last)).alias("cell"))


def write_shards(docs: DataFrame, path: str, max_bytes: int, text_col: str = "text") -> None:
    """Writes whole rows below ``path``, one folder ``shard=<name>`` per shard of at most ``max_bytes`` of text.

    Rows are numbered in a stored copy first, so that repeated rows and ids keep
    apart. Each is then sent once, to the task that writes its shard.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*docs.columns).alias("_values")), "numbered")
    sizes = rows.select("_row", F.col("_values")[text_col].alias("_text"))
    placed = shard_documents(sizes, max_bytes, "_row", "_text").select("_row", "shard")
    whole = rows.join(placed, "_row").select("shard", "_values.*")
    whole.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
