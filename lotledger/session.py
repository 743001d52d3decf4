"""Session settings and the shared work folder.

Jobs that write (archives, staging, state versions) put their files under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach; a machine-local temporary folder would not survive the loss of an
executor. Each run takes its own sub-folder, so reruns never collide.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins from runtime sizes (small sides become broadcasts only when they
# really are small), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "lotledger",
                  extra: dict | None = None) -> SparkSession:
    """A session for command-line runs and tests; clusters pass their own settings."""
    b = SparkSession.builder.master(master).appName(app)
    conf = {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.ui.enabled": "false"}
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by the session, or None when it names none."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, below the folder that all executors share.

    Without ``spark.checkpoint.dir`` there is no such folder. A session whose
    tasks all run on this machine then gets a temporary one; on a cluster this
    is an error, since other machines could not read what is written there.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share: "
                               f"the job '{purpose}' keeps its tables there.")
        base = tempfile.mkdtemp(prefix="lotledger-")
    return f"{base.rstrip('/')}/lotledger/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoints(spark: SparkSession) -> None:
    """Lets a job call ``checkpoint()`` where the session names no folder for it yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(run_dir(spark, "checkpoints"))
