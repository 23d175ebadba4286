"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or, where that is unset, one on the session's file system."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        folder = configured_folder or _get_default_scratch_folder(spark)
        sc.setCheckpointDir(folder)
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def _get_default_scratch_folder(spark: SparkSession) -> str:
    """Return a per-user folder on the default file system, which must be shared by all executors."""
    sc = spark.sparkContext
    folder = files.qualify_path(spark, f"/tmp/tillwise-{sc.sparkUser()}")
    if folder.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return folder


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that it can be reused without recomputation."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, giving the optimizer accurate size statistics.

    A checkpoint inherits its plan's size estimate instead, which grows rapidly in iterative self-joins.
    """
    folder = generate_scratch_path(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
