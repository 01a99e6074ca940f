"""Session helpers: where jobs keep the tables and checkpoints they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a filesystem every executor reaches (HDFS, S3,
    ...). The session owner sets it; only when it is unset in a local-mode
    session (tests, a laptop) do we pick a temporary folder and record it in
    the session. A cluster session without it is an error: a folder on the
    driver's disk would not survive the loss of a machine.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        import tempfile

        path = tempfile.mkdtemp(prefix="tick-signals-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job inside the shared folder.

    A retried run passes the same ``run_id`` and finds what its first
    attempt left there; a new run gets a fresh folder.
    """
    run_id = run_id or uuid.uuid4().hex
    return f"{shared_dir(spark)}/tick-signals/{job}/{run_id}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's filesystem and path object; without a scheme, the session's default filesystem."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, where Spark itself would read or write it."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it is absent)."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller made in this same run; an absent one is fine."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)
