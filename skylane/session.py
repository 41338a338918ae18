"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale; tests and local runs use the same ones.
# The parse and classification stages generate wide methods; HotSpot leaves
# methods over 8 KB of bytecode interpreted unless told otherwise.
JIT_OPTIONS = "-XX:-DontCompileHugeMethods"

RECOMMENDED_CONF = {
    "spark.driver.extraJavaOptions": JIT_OPTIONS,
    "spark.executor.extraJavaOptions": JIT_OPTIONS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "skylane", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                 **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or write result tables use
    folders below it. On a cluster it must be set by whoever runs the job.
    Only a local-mode session without the setting gets a fresh local folder
    (as tests do); it is then registered as the session's checkpoint dir.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    import tempfile
    d = tempfile.mkdtemp(prefix="skylane-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that lost executors cost no recomputation."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint()


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the checkpoint folder."""
    import uuid
    return f"{checkpoint_dir(spark)}/skylane/{job}/{uuid.uuid4().hex}"
