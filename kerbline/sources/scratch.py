"""Scratch tables in the shared folder named by `spark.checkpoint.dir`.

A written table cuts lineage and survives the loss of any executor. Unlike a checkpoint it also
gives the planner a true size, so Spark broadcasts it only when it really is small.

Keep a per-key summary here before joining it back to its rows. Spark splits a skewed join only if
both sides come straight from a shuffle, which an aggregate on the join key does not.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from kerbline.session import is_single_machine
from kerbline.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Scratch:
    """A new scratch folder, deleted when its `with` block ends or otherwise on JVM exit."""

    def __init__(self, spark: SparkSession):
        self._folder = TemporaryFolder(
            spark, f"{_get_checkpoint_dir(spark)}/kerbline-{uuid.uuid4().hex}"
        )
        self.path = self._folder.path

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in the scratch folder and return a DataFrame that reads it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table retained for the lifetime of the application."""
    return Scratch(df.sparkSession).keep(df)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kerbline-"))
    return spark.sparkContext.getCheckpointDir()
