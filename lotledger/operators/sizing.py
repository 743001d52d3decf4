"""Broadcasting only what is proven small, and dealing large tables over enough tasks.

A side is marked for broadcast after a bounded count shows it has at most
``max_rows`` rows; otherwise the join is left to the planner (a shuffle join,
split further by adaptive execution when a key is skewed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a broadcast side may have: a few MB shipped to every executor.
BROADCAST_ROWS = 100_000

# Most rows that one task should compare whole in memory: some 300 MB of crawled rows.
TASK_ROWS = 500_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, materialize: bool = True) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    With ``materialize`` (for a computed side, such as an aggregate) the side is
    first checkpointed to the session's shared checkpoint folder, so the size
    check and the join read the same stored rows instead of computing them twice.
    """
    if materialize and df.sparkSession.sparkContext.getCheckpointDir():
        df = df.checkpoint(eager=True)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def tasks_for(stored: DataFrame) -> int | None:
    """Tasks that a stored table needs at ``TASK_ROWS`` rows each; None when the session's shuffles have enough.

    Adaptive execution merges small shuffle partitions but cannot split one whose
    rows must stay together, so a fixed number of them would grow with the table.
    Spark counts the rows of Parquet files without reading their columns.
    """
    tasks = -(-stored.count() // TASK_ROWS)
    return tasks if tasks > int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None
