"""Working space that every executor can reach, inside the folder named by spark.checkpoint.dir."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from txmart.files import Location, literal_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, create a temporary one in local mode and raise otherwise."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txmart-"))
    return spark.sparkContext.getCheckpointDir()


class ScratchDirectory(Location):
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/txmart-{purpose}-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a DataFrame to this directory as Parquet and read it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        stored_df = self.spark.read.schema(df.schema).parquet(literal_path(path))
        return stored_df.select(*df.columns) if partition_by else stored_df

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to shared scratch storage and reading it back.

    This truncates its lineage, survives executor loss and gives Spark accurate size statistics.
    """
    return ScratchDirectory(df.sparkSession, "rows").store(df)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchDirectory]:
    """Yield a scratch directory for one step of a long-running job, and delete it when the block exits."""
    scratch_dir = ScratchDirectory(spark, "step")
    try:
        yield scratch_dir
    finally:
        scratch_dir.discard()
