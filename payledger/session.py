"""Session settings and the shared work folder that jobs write into.

Jobs that write (ledger batches, quarantine, idempotency store, stream
checkpoints) need a folder that every executor can reach. On a cluster that
is the folder named by ``spark.checkpoint.dir``; the library never invents a
machine-local folder there. Only a local-mode session with no checkpoint
folder configured gets a fresh temporary one, so that tests and notebooks
work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Render and parse instants in UTC; business days never depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    key = "spark.checkpoint.dir"
    value = spark.conf.get(key, None) or spark.sparkContext.getConf().get(key, None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses the session's ``spark.checkpoint.dir``. A local-mode session without
    one gets a new temporary folder; any other session must configure it.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="payledger-"))
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared work folder, unique to one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/payledger-runs/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, by: str | None = None) -> DataFrame:
    """``df`` written once to a new folder and read back, in one folder for each value of ``by`` if given.

    Like a checkpoint it cuts the lineage, but it is compressed, and readers take only the columns and folders they need.
    """
    path = run_folder(df.sparkSession, job)
    (df.write.partitionBy(by) if by else df.write).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
