"""Session settings and a per-run working folder for jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare_session(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (every date and hour here is a UTC one) and read
    JSON objects with repeated keys as most parsers do, the last value winning, instead
    of rejecting them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is a shared (distributed) folder set by the operator. Only when the
    session has none, a fresh folder is created and registered so that checkpoints and job
    outputs have a home: on the default file system, or a temporary one if both that and the
    session are local. A cluster with neither is an error, since its machines share no folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    else:
        shared = sc._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///").rstrip("/")
        local = shared.startswith("file:")
        if local and not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all machines share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-") if local else f"{shared}/tmp/millrace-{uuid.uuid4().hex[:12]}")
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write rows to a new shared folder and read them back: later steps neither compute them
    again nor see them change, even if executors are lost. Unlike ``checkpoint``, this
    computes the rows once."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system (local, HDFS, object store)."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def stream_path(spark: SparkSession, path: str) -> str:
    """The path of a table for a streaming read, which takes folders and patterns only: a
    table that is a single file is named by a pattern that fits no other."""
    fs, jpath = _fs_and_path(spark, path)
    single = fs.exists(jpath) and fs.getFileStatus(jpath).isFile()
    return f"{path[:-1]}[{path[-1]}]" if single else path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Give a folder its final name."""
    fs, source = _fs_and_path(spark, old)
    if not fs.rename(source, _fs_and_path(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def shared_out(rows: DataFrame) -> DataFrame:
    """Deal rows over all cores if their files have fewer splits than that, as a small file
    has. Larger tables are read as they are, without a shuffle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting) through the Hadoop file system."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small marker file, or None when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# Settings for large clusters. Adaptive execution sizes shuffle partitions at run time
# (coalescing small ones towards the advisory size), splits skewed join partitions, and
# turns a sort-merge join into a broadcast only when the measured side is small.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Apply ``SCALE_SETTINGS`` (and an initial shuffle partition count) to a session.

    Call before the first streaming query starts: a stateful query keeps the partition
    count and the state store it started with.
    """
    for k, v in SCALE_SETTINGS.items():
        spark.conf.set(k, v)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
