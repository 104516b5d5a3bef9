"""Read and write Parquet directories in Spark's bucketed layout, so joins on `BUCKET_KEY` don't shuffle them.

Spark supports bucketing only through its catalog, so a directory is temporarily registered as an external
table to write it or to plan a read. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unhex
from pyspark.sql.types import StructType

from txmart.files import Location
from txmart.functions import to_sql_literals
from txmart.functions.keys import json_hash_key
from txmart.session import estimate_num_partitions

BUCKET_KEY = "_key"

_BUCKET_COUNT_FILE = "_buckets"


def bucket_key(key_columns: Sequence[str]) -> Column:
    """Hash the key columns into a single non-null join key, which makes a plain equi-join null-safe."""
    return unhex(json_hash_key(*key_columns)).alias(BUCKET_KEY)


def is_bucketed(folder: Location) -> bool:
    """Return whether the directory was written by `write_buckets`."""
    return (folder / _BUCKET_COUNT_FILE).exists()


def write_buckets(
    df: DataFrame,
    key_columns: Sequence[str],
    sort_by: str,
    folder: Location,
    compression: str,
) -> None:
    """Write `df` bucketed by its key columns, with one file per bucket, sorted by the `sort_by` column."""
    num_buckets = estimate_num_partitions(df)
    writer = (
        df.select("*", bucket_key(key_columns))
        .repartition(num_buckets, BUCKET_KEY)
        .write.option("path", folder.path)
    )
    with _registered(df.sparkSession) as name:
        writer.bucketBy(num_buckets, BUCKET_KEY).sortBy(sort_by).saveAsTable(
            name, "parquet", compression=compression
        )
    (folder / _BUCKET_COUNT_FILE).write_text(str(num_buckets))


def read_buckets(folder: Location, schema: StructType) -> DataFrame:
    """Read a bucketed directory, including its `BUCKET_KEY` column."""
    columns = (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        + f", {BUCKET_KEY} binary"
    )
    bucket_spec = f"CLUSTERED BY ({BUCKET_KEY}) INTO {(folder / _BUCKET_COUNT_FILE).read_text()} BUCKETS"
    with _registered(folder.spark) as name:
        folder.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {bucket_spec} LOCATION {to_sql_literals(folder.path)}"
        )
        return folder.spark.table(name)


@contextmanager
def _registered(spark: SparkSession) -> Iterator[str]:
    name = f"txmart_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
