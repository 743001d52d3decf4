"""Crawls kept as JSON lines or CSV files, as one typed table.

Each crawl has a folder per kind of file: ``format=<json|csv>/snapshot_id=<slot>``.
In CSV an absent value is an empty field and an empty text is a pair of quotes;
quotes within a text are doubled, and all else, line breaks and outer white
space included, stands as it is. Files are written compressed, since as plain text
they take many times the room of the stored table; plain files are read as well.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger import schemas

RECORD = T.StructType([schemas.CRAWLED_CARS[name] for name in schemas.LISTING_COLUMNS])
COLUMNS = ["snapshot_id", "format", *RECORD.names]
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "dateFormat": "yyyy-MM-dd"}
#: Stands for an empty text while a CSV file is read. No text holds it, since Unicode keeps it from being a character.
EMPTY = "\uffff"


def write_crawl_files(crawled: DataFrame, root: str) -> None:
    """Every crawl's ten listing columns, once as JSON lines and once as CSV; a crawl's rows stay in few files."""
    rows = crawled.select("snapshot_id", *RECORD.names).hint("rebalance", "snapshot_id")
    rows.write.partitionBy("snapshot_id").options(dateFormat="yyyy-MM-dd", compression="gzip").json(f"{root}/format=json")
    rows.write.partitionBy("snapshot_id").options(**CSV, compression="gzip").csv(f"{root}/format=csv")


def read_crawl_files(spark: SparkSession, root: str) -> DataFrame:
    """All records below ``root``, repeats included, with their crawl and kind of file.

    Columns may stand in any order, in each file its own. A value that doesn't fit
    its column's type, or a record with too few or too many fields, makes the load
    fail: read as null, it would drop the car and count it as sold.
    """
    typed = T.StructType([*RECORD.fields, schemas.CRAWLED_CARS["snapshot_id"]])
    json = spark.read.schema(typed).options(mode="FAILFAST", dateFormat="yyyy-MM-dd").json(f"{root}/format=json").withColumn("format", F.lit("json"))
    parts = [json] + [_read_csv(spark, f"{root}/format=csv", header, files) for header, files in _headers(spark, f"{root}/format=csv").items()]
    return reduce(DataFrame.unionByName, [part.select(*COLUMNS) for part in parts])


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Header lines with the files that have them: one short line per file, four crawls a day."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                                        F.monotonically_increasing_id().alias("line"))
    first = lines.filter("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    files: dict[str, list[str]] = {}
    for row in first.orderBy("file").collect():
        files.setdefault(row.header, []).append(row.file)
    return files


def _read_csv(spark: SparkSession, path: str, header: str, files: list[str]) -> DataFrame:
    names = next(csv.reader([header]))
    if missing := set(RECORD.names) - set(names):
        raise ValueError(f"CSV files without the columns {sorted(missing)}: {files[0]}")
    known = {field.name: field for field in RECORD}
    schema = T.StructType([known.get(name, T.StructField(name, T.StringType())) for name in names] + [schemas.CRAWLED_CARS["snapshot_id"]])
    rows = spark.read.schema(schema).options(**CSV, mode="FAILFAST", multiLine=True, emptyValue=EMPTY, columnPruning=False, basePath=path).csv(files)
    texts = {f.name: F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)) for f in RECORD if isinstance(f.dataType, T.StringType)}
    return rows.withColumns(texts).withColumn("format", F.lit("csv"))


SNAPSHOT_SCAN_SQL = f"""
SELECT snapshot_id, format, {', '.join(RECORD.names)} FROM crawled_cars, (VALUES ('json'), ('csv')) f(format)"""
