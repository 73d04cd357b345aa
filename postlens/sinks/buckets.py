"""Tables whose rows are dealt into buckets by a key, so that an update rewrites only the buckets it touches.

An update writes the touched buckets below a new folder ``v=<n>``, and small tables that
describe the state beside them. The table's rows are, for each bucket, those of its newest
finished version. Nothing is ever overwritten or removed: a run that stops midway leaves
an unfinished version, which no reader takes and the next run passes over.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
_DONE = "done"


class BucketTable:
    """The table at ``path``; ``buckets`` must stay the same over its life and suit its size."""

    def __init__(self, spark: SparkSession, path: str, key: str = "id", buckets: int = DEFAULT_BUCKETS):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _folders(self, path: str, prefix: str) -> dict[int, str]:
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        return {int(n.removeprefix(prefix)): f"{path}/{n}" for n in names if n.startswith(prefix)}

    def _finished(self) -> dict[int, str]:
        found = self._folders(self.path, "v=")
        return {n: found[n] for n in sorted(found) if self._folders(found[n], _DONE + "=")}

    def exists(self) -> bool:
        return bool(self._finished())

    def rows(self, only: Iterable[int] | None = None) -> DataFrame:
        """The current rows, or those of some buckets, with their ``bucket``."""
        newest: dict[int, str] = {}
        for folder in self._finished().values():
            newest |= self._folders(f"{folder}/rows", "bucket=")
        wanted = newest.keys() if only is None else set(only) & newest.keys()
        some = next(iter(newest.values()))
        schema = self.spark.read.parquet(some).schema
        if not wanted:
            return self.spark.createDataFrame([], schema).withColumn("bucket", F.lit(0))
        # A bucket's number is in its path; the key gives it again.
        return self.spark.read.schema(schema).parquet(*[newest[b] for b in sorted(wanted)]).withColumn("bucket", self.bucket())

    def beside(self, name: str) -> DataFrame:
        """The newest small table stored under ``name``."""
        for folder in reversed(self._finished().values()):
            if self._folders(folder, f"{name}="):
                return self.spark.read.parquet(f"{folder}/{name}=0")
        raise KeyError(name)

    def replace(self, rows: DataFrame, **beside: DataFrame) -> None:
        """Make ``rows`` the content of every bucket they touch, with small tables beside them.

        ``rows`` must hold all rows of those buckets; they may be read from the table itself.
        """
        folder = f"{self.path}/v={max(self._folders(self.path, 'v='), default=-1) + 1}"
        dealt = rows.drop("bucket").withColumn("bucket", self.bucket())
        dealt.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{folder}/rows")
        for name, table in beside.items():
            table.write.parquet(f"{folder}/{name}=0")
        # The last write marks the version as finished.
        self.spark.range(1).coalesce(1).write.parquet(f"{folder}/{_DONE}=0")
