"""File sinks: the CSV archive of cleaned snapshots, the staging area and other tables kept by crawl slot.

A write never touches earlier files. Its rows go to a folder of their own, and
a list of the slots it covers is written last. Readers take each slot from the
newest run that covers it. A rerun therefore replaces its slots even where they
have no rows any more, leaves all others alone, and stays invisible if it stops
midway.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from lotledger import schemas

ARCHIVE_COLUMNS = ["id", "name", "price", "pc_type", "model_year", "km", "fuel", "area", "url", "crawled_at"]

ARCHIVE_SCHEMA = T.StructType(
    [f for f in schemas.CRAWLED_CARS.fields if f.name in ARCHIVE_COLUMNS]
    + [T.StructField("run_hour", T.StringType())]
)

STAGING_SCHEMA = schemas.STAGED


# How a null is spelled in the CSV archive, so that an empty string stays empty.
CSV_NULL = "\\N"

def by_slot(df: DataFrame, slot_col: str) -> DataFrame:
    """Clusters rows by slot before a partitioned write.

    The rebalance hint keeps each slot's rows together, so a slot folder gets
    few files, while adaptive execution still splits a slot that outgrows the
    advisory partition size over several tasks.
    """
    return df.hint("rebalance", slot_col)


def _new_run() -> str:
    """Name of a run; later runs sort last."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def replace_table(rows: DataFrame, root: str) -> None:
    """Writes ``rows`` as the whole current table; readers see it once it is complete."""
    run = _new_run()
    rows.write.parquet(f"{root}/rows/run={run}")
    rows.sparkSession.range(1).select(F.lit(run).alias("run")).write.parquet(f"{root}/complete/{run}")


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete table that ``replace_table`` wrote."""
    run = spark.read.schema("run string").parquet(f"{root}/complete/*").agg(F.max("run")).first()[0]
    return spark.read.parquet(f"{root}/rows/run={run}")


def replace_slots(rows: DataFrame, root: str, slot_col: str, slots: DataFrame | None = None, fmt: str = "parquet",
                  **options) -> None:
    """Writes ``rows`` as the current ones of their slots and of all ``slots``, which may have no row."""
    spark = rows.sparkSession
    run = _new_run()
    by_slot(rows, slot_col).write.partitionBy(slot_col).options(**options).format(fmt).save(f"{root}/rows/run={run}")
    kind = rows.schema[slot_col]
    written = spark.read.schema(rows.schema).options(**options).format(fmt).load(f"{root}/rows/run={run}").select(kind.name)
    covered = written if slots is None else written.unionByName(slots.select(F.col(slot_col).cast(kind.dataType)))
    covered.distinct().write.parquet(f"{root}/slots/run={run}")


def current_slots(spark: SparkSession, root: str, slot_col: str, schema: T.StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Rows of every slot from the newest run that covers it; none before the first run."""
    run = T.StructField("run", T.StringType())
    try:
        slots = spark.read.schema(T.StructType([schema[slot_col], run])).parquet(f"{root}/slots")
        rows = spark.read.schema(T.StructType([*schema.fields, run])).options(**options).format(fmt).load(f"{root}/rows")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    newest = slots.groupBy(slot_col).agg(F.max("run").alias("run"))
    return rows.join(newest, [slot_col, "run"]).select(*schema.names)


def archive_snapshots_csv(cleaned: DataFrame, archive_dir: str, slots: DataFrame | None = None) -> None:
    """Writes each cleaned, unexploded snapshot as CSV under run_hour=<yyyyMMddHH>.

    Values are written exactly: leading and trailing spaces are kept (a
    branch name may end in a space), and there is no index column. ``slots``
    (snapshot_id) are replaced even if they have no row.
    """
    hour = F.lpad(F.col("snapshot_id").cast("string"), 10, "0").alias("run_hour")
    replace_slots(
        cleaned.select(*ARCHIVE_COLUMNS, hour), archive_dir, "run_hour", slots if slots is None else slots.select(hour), "csv",
        compression="gzip", header=True, nullValue=CSV_NULL, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, dateFormat="yyyy-MM-dd")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archived rows. Cleaned rows hold no null, so what reads as one is the null mark as a text."""
    df = current_slots(spark, archive_dir, "run_hour", ARCHIVE_SCHEMA, "csv",
                       header=True, nullValue=CSV_NULL, multiLine=True, dateFormat="yyyy-MM-dd")
    texts = {f.name: CSV_NULL for f in ARCHIVE_SCHEMA if isinstance(f.dataType, T.StringType)}
    return df.select("run_hour", *ARCHIVE_COLUMNS).fillna(texts)


@dataclass
class WriteReport:
    rows: int
    seconds: float


def staging_bulk_load(staged: DataFrame, staging_dir: str, slots: DataFrame | None = None) -> WriteReport:
    """Writes staged plan rows by snapshot_id; a slot written again, or listed in ``slots``, is replaced."""
    start = time.monotonic()
    written = Observation()
    rows = staged.select(*STAGING_SCHEMA.names).observe(written, F.count(F.lit(1)).alias("rows"))
    replace_slots(rows, staging_dir, "snapshot_id", slots)
    return WriteReport(rows=written.get["rows"], seconds=time.monotonic() - start)


def read_staging(spark: SparkSession, staging_dir: str) -> DataFrame:
    return current_slots(spark, staging_dir, "snapshot_id", STAGING_SCHEMA).select(
        "snapshot_id", "id", "pc_type", "name", "price", "monthly_cost", "model_year", "km", "fuel", "area", "url"
    )


def write_report(df: DataFrame, path: str) -> None:
    """Small report tables (counts per slot, rejects) as Parquet."""
    df.write.mode("overwrite").parquet(path)
