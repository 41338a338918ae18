"""Result tables kept as immutable, versioned Parquet snapshots.

A merge never overwrites a folder that readers may be scanning: each
write goes to a new ``v=<version>`` folder and becomes visible once Spark
has committed it (its ``_SUCCESS`` marker exists). Writing a version that
is already committed is a no-op, so a replayed micro-batch changes
nothing. Append-only tables get one ``batch=<id>`` folder per batch,
overwritten on replay.

File-system calls go through Hadoop's FileSystem API, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    # -- versioned tables --------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_dir(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v={version:012d}"

    def committed(self, name: str, version: int) -> bool:
        return self.exists(f"{self.version_dir(name, version)}/_SUCCESS")

    def latest_version(self, name: str) -> int | None:
        versions = sorted(int(c[2:]) for c in self._children(self.table_dir(name)) if c.startswith("v="))
        for v in reversed(versions):
            if self.committed(name, v):
                return v
        return None

    def read(self, name: str, schema: StructType, version: int | None = None) -> DataFrame:
        """The given (default: latest committed) version; empty if none."""
        v = self.latest_version(name) if version is None else version
        if v is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.version_dir(name, v))

    def write_version(self, df: DataFrame, name: str, version: int, partition_by=None) -> bool:
        """Write ``df`` as ``version`` unless that version is already committed."""
        if self.committed(name, version):
            return False
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.version_dir(name, version))
        return True

    # -- append-only tables ------------------------------------------------
    def batch_dir(self, name: str, batch_id: int) -> str:
        return f"{self.table_dir(name)}/batch={batch_id:012d}"

    def append_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write one batch's rows; a replay of the batch overwrites, never adds."""
        df.write.mode("overwrite").parquet(self.batch_dir(name, batch_id))

    def read_appended(self, name: str, schema: StructType) -> DataFrame:
        if not any(c.startswith("batch=") for c in self._children(self.table_dir(name))):
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", self.table_dir(name))
                .parquet(f"{self.table_dir(name)}/batch=*").select(*schema.fieldNames()))
