"""Session-level helpers: shared folders, lineage cuts and bounded broadcasts.

Jobs never pick a machine-local folder on a cluster. Intermediate tables and job
outputs go below the folder the session names in ``spark.checkpoint.dir`` (or a
caller-given output folder). Only a local-mode session without that setting gets
a fresh temporary folder, which is what tests and notebooks on one machine use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a table may have to be shipped to every task as a
# broadcast hash table. Above it the join falls back to a shuffle join.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000

OUTPUT_DIR_CONF = "spark.postlens.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage so "
            "intermediate tables survive the loss of an executor"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-checkpoint-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder below which jobs write their tables when the caller gives no path."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/postlens-output"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job (never reused, never cleared)."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the output folder and read back, so later reads prune columns."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only when its counted size is at most ``max_rows``.

    The count is one small job; above the bound the plain DataFrame is returned
    and Spark plans a shuffle join (with adaptive skew splitting) instead.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash())
    n = _COUNTS.get(key)
    if n is None:
        n = _COUNTS[key] = df.count()
    return F.broadcast(df) if n <= max_rows else df


# Row counts of plans already checked in this application, keyed by plan hash,
# so a table used by several joins of one job is counted once.
_COUNTS: dict[tuple[str, int], int] = {}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"
