"""Spark helpers shared by the text operators."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    struct,
)

from txmart.llm.arrays import Ragged
from txmart.scratch import ScratchDirectory
from txmart.session import configured

# Approximate bytes of text a task processes at a time, regardless of Spark's batch size.
BATCH_BYTES = 2**19

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Sending a batch to Python keeps several copies of it in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**23),
}


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` (empty if null) and `extra_cols`. Other columns are dropped to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols
    )


def nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting all other columns in the `others` struct to avoid name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("others")
    )


def unnest_extra_columns(df: DataFrame) -> DataFrame:
    """Restore the columns from before `nest_extra_columns`, keeping the current value of `text`."""
    return df.select(col("others").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def estimate_num_partitions(
    docs: DataFrame, partition_bytes: int, for_all_cores: bool = False
) -> int:
    """Estimate how many partitions of about `partition_bytes` the texts need, including a small per-row overhead.

    `for_all_cores` splits a small corpus further, down to `BATCH_BYTES` per partition, so that no core is idle.
    """
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0
    )
    num_cores = (
        docs.sparkSession.sparkContext.defaultParallelism if for_all_cores else 1
    )
    return max(
        total_bytes // partition_bytes + 1, min(num_cores, total_bytes // BATCH_BYTES)
    )


def doc_id_bucket(num_buckets: int) -> Column:
    """Bucket documents by the CRC-32 of `doc_id` as a string, giving a split that any system can reproduce."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % num_buckets


def make_text_udf(
    func: Callable[[Ragged], pa.Array], return_type: str, chunk_bytes: int = BATCH_BYTES
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from a batch function that returns one value per text. Nulls are passed as empty texts."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, Ragged.of_bytes(batch).portions(chunk_bytes))

    return arrow_udf(process_batches, return_type)


def fields(struct_col: Column) -> Column:
    """Expand a struct into columns. Unlike `struct_col.*`, this keeps a downstream filter from re-evaluating it."""
    return inline(array(struct_col))


@dataclass(frozen=True)
class _PickleByValue:
    """A wrapper that pickles `value` together with its class definitions and unpickles as the value itself."""

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package once per worker. The object and its caches persist across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def stored(df: DataFrame, scratch_dir: ScratchDirectory | None = None) -> DataFrame:
    """Materialize `df` in the shared scratch directory and read it back. Upstream shuffle files are freed immediately."""
    with configured(df.sparkSession, _MATERIALIZE_CONF):
        return (scratch_dir or ScratchDirectory(df.sparkSession, "corpus")).store(df)
