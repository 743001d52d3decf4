"""State tables and staged rows in a relational database, through Spark's JDBC source.

Reads split the id range over parallel connections; writes insert in
batches. Only the listing, plan and status tables and the staging table are
exchanged; the merge itself still runs in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.sources.tables import State

STATE_TABLES = {"listings": "listing_state", "plans": "plan_state", "status": "sale_state"}


def _bounds(spark: SparkSession, url: str, table: str, props: dict) -> tuple[int, int]:
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, query, properties=props).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_table_jdbc(spark: SparkSession, url: str, table: str, props: dict, partitions: int = 64) -> DataFrame:
    """One state table, read over ``partitions`` connections split on the id range."""
    lo, hi = _bounds(spark, url, table, props)
    return spark.read.jdbc(url, table, column="id", lowerBound=lo, upperBound=hi + 1,
                           numPartitions=partitions, properties=props)


def state_scan_jdbc(spark: SparkSession, url: str, props: dict, tables: dict | None = None,
                    partitions: int = 64) -> State:
    names = {**STATE_TABLES, **(tables or {})}
    return State(
        listings=read_table_jdbc(spark, url, names["listings"], props, partitions),
        plans=read_table_jdbc(spark, url, names["plans"], props, partitions),
        status=read_table_jdbc(spark, url, names["status"], props, partitions),
    )


def staging_load_jdbc(staged: DataFrame, url: str, table: str, props: dict, batch_rows: int = 20_000,
                      connections: int = 16) -> None:
    """Appends staged rows in batches over at most ``connections`` parallel connections."""
    out = staged.coalesce(connections) if staged.rdd.getNumPartitions() > connections else staged
    out.write.mode("append").option("batchsize", batch_rows).jdbc(url, table, properties=props)


def snapshot_ids_jdbc(spark: SparkSession, url: str, table: str, props: dict) -> list[int]:
    """Slots already present in a staging table, so a rerun can replace them first."""
    df = spark.read.jdbc(url, f"(SELECT DISTINCT snapshot_id FROM {table}) s", properties=props)
    return [r["snapshot_id"] for r in df.select(F.col("snapshot_id").cast("long")).collect()]
