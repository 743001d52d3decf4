"""Versioned state: listings, plans and status published together or not at all.

Layout under ``root``::

    listings/version=<v>/part-*.parquet
    plans/version=<v>/part-*.parquet
    status/version=<v>/part-*.parquet
    _published/version=<v>/part-*.json    one row: version, snapshot_id, row counts

A version that builds on another holds only the rows that differ from it, with a
mark for rows that are gone. Its marker lists the versions that make it up, its
layers, and readers take each row from the newest of them. After ``MOST_LAYERS`` a
version is written in full again, so that reading stays cheap.

A version's three tables are written first, each into its own partition with
dynamic partition overwrite (a retried write replaces only that version).
The marker row is written last. Readers list only marked versions and take
the newest, so a publish interrupted before its marker leaves the previous
version visible, and a reader never sees two tables from different versions.
Nothing here updates files in place, so it works on any Hadoop file system.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from lotledger import schemas
from lotledger.sources.tables import State

MARKER = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("listing_rows", T.LongType()),
    T.StructField("plan_rows", T.LongType()),
    T.StructField("status_rows", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("layers", T.ArrayType(T.LongType())),
])

_TABLES = {"listings": schemas.LISTINGS, "plans": schemas.PLANS, "status": schemas.STATUS}
_KEYS = {"listings": ["id"], "plans": ["id", "pc_type"], "status": ["id"]}
#: Versions that a reader merges at most.
MOST_LAYERS = 20
#: What a stored row does to the number of rows: 1 if it is new, 0 if it replaces one, -1 if it says that one is gone.
CHANGE = T.StructField("change", T.IntegerType())


def _with_version(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("version", T.LongType())])


@dataclass
class Published:
    version: int
    snapshot_id: int | None
    listing_rows: int
    plan_rows: int
    status_rows: int
    layers: list[int]


def changed_rows(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``after`` that are new or differ from those of ``before``, and rows that are gone, with their ``change``."""
    values = [c for c in after.columns if c not in key]
    rows = before.select(*key, F.struct(*values).alias("old")).join(after.select(*key, F.struct(*values).alias("new")), key, "full_outer")
    change = F.when(F.col("old").isNull(), 1).when(F.col("new").isNull(), -1).otherwise(0)
    return rows.filter(~F.col("old").eqNullSafe(F.col("new"))).select(*key, "new.*", change.alias("change")).select(*after.columns, "change")


class StateStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _marker_rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(_with_version(T.StructType(MARKER.fields[1:]))).json(
                self._path("_published")
            )
        except AnalysisException:
            return self.spark.createDataFrame([], _with_version(T.StructType(MARKER.fields[1:])))

    def published(self) -> list[Published]:
        """Published versions in version order; one row per version (small metadata)."""
        rows = self._marker_rows().dropDuplicates(["version"]).orderBy("version").collect()
        return [self._published(r) for r in rows]

    @staticmethod
    def _published(row) -> Published:
        return Published(row["version"], row["snapshot_id"], row["listing_rows"], row["plan_rows"], row["status_rows"], row["layers"])

    def latest(self) -> Published | None:
        row = self._marker_rows().orderBy(F.col("version").desc()).first()
        return None if row is None else self._published(row)

    def find(self, version: int) -> Published | None:
        row = self._marker_rows().filter(F.col("version") == F.lit(version)).first()
        return None if row is None else self._published(row)

    def is_published(self, version: int) -> bool:
        return self._marker_rows().filter(F.col("version") == F.lit(version)).limit(1).count() > 0

    def _stored(self, name: str) -> DataFrame:
        schema = T.StructType([*_TABLES[name].fields, CHANGE])
        return self.spark.read.schema(_with_version(schema)).parquet(self._path(name))

    def _table(self, name: str, layers: list[int]) -> DataFrame:
        """One table as its layers make it up, given from the oldest on."""
        columns = _TABLES[name].names
        rows = self._stored(name).filter(F.col("version").isin(layers))
        if len(layers) == 1:
            return rows.select(*columns)
        age = F.array_position(F.array(*[F.lit(v).cast("long") for v in layers]), F.col("version"))
        newest = rows.groupBy(*_KEYS[name]).agg(F.max_by(F.struct(*columns, "change"), age).alias("row"))
        return newest.filter("row.change >= 0").select(*[f"row.{c}" for c in columns])

    def read(self, version: int | None = None) -> State | None:
        """The given version, or the newest published one; None when nothing is published."""
        found = self.latest() if version is None else self.find(version)
        if found is None:
            return None
        return State(*[self._table(name, found.layers) for name in _TABLES])

    def publish(self, state: State, version: int, snapshot_id: int | None = None, base: int | None = None) -> Published:
        """Writes the three tables of ``version``, then its marker; a published version is kept as is.

        With ``base``, an earlier version, only rows that differ from it are written.
        """
        known = self.find(version)
        if known is not None:
            return known
        before = None if base is None else self.find(base)
        if before is not None and len(before.layers) >= MOST_LAYERS:
            before = None
        for name, df in (("listings", state.listings), ("plans", state.plans), ("status", state.status)):
            rows = df.select(*_TABLES[name].names)
            rows = rows.withColumn("change", F.lit(1)) if before is None else changed_rows(self._table(name, before.layers), rows, _KEYS[name])
            (
                rows.withColumn("version", F.lit(version).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("version").parquet(self._path(name))
            )
        # Row counts of what storage now holds for this version, in one job.
        per_table = None
        for name in _TABLES:
            n = self._stored(name).filter(F.col("version") == F.lit(version)).agg(F.coalesce(F.sum("change"), F.lit(0)).alias("n"))
            n = n.select(F.lit(name).alias("t"), "n")
            per_table = n if per_table is None else per_table.unionByName(n)
        counts = {r["t"]: r["n"] for r in per_table.collect()}
        if before is not None:
            counts = {"listings": counts["listings"] + before.listing_rows, "plans": counts["plans"] + before.plan_rows,
                      "status": counts["status"] + before.status_rows}
        layers = [*([] if before is None else before.layers), version]
        marker = self.spark.createDataFrame(
            [(snapshot_id, counts["listings"], counts["plans"], counts["status"],
              dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), layers, version)],
            _with_version(T.StructType(MARKER.fields[1:])),
        )
        (
            marker.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("version").json(self._path("_published"))
        )
        return Published(version, snapshot_id, counts["listings"], counts["plans"], counts["status"], layers)
