"""Table storage backed by Parquet directories on any Hadoop-compatible file system."""

from txmart.warehouse.catalog import Warehouse
from txmart.warehouse.table import Table

__all__ = ["Table", "Warehouse"]
