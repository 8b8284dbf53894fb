"""Session helpers: a tuned local session, and the shared folder for state.

Jobs that write intermediate tables (lineage cuts, standing tables, stream
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage visible to every
executor (HDFS, S3, ...), never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every ringlens session wants: adaptive execution (runtime
# broadcast of small join sides, skew-join splitting, partition coalescing),
# Parquet reader batches small enough for report lines of several megabytes
# each (4096 such rows would need gigabytes per batch), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "ringlens",
                  extra_conf: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A local-mode session for tests, benchmarks and single-machine runs.

    ``checkpoint_dir`` is applied only when the session has none configured.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory))
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not state_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def state_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder for checkpoints and written intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call SparkContext.setCheckpointDir) before running this job")
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared state folder."""
    return f"{state_root(spark).rstrip('/')}/ringlens/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
