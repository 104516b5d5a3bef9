"""Tables stored as directories of immutable Parquet loads.

Spark's built-in append and overwrite leave partial output when a job is interrupted, and every job here must
tolerate interruption. Each write therefore goes to a hidden directory and is committed as a load by an atomic
rename. A load may have a label, such as a micro-batch ID, for idempotency: writing the same label again is a no-op.

    <table>/load=00000001.000-full-<label>/part-*.parquet    supersedes all earlier loads
    <table>/load=00000002.000-add-<label>/part-*.parquet     appends rows to earlier loads

Compaction preserves each row's original load number, so an incremental job can always resume after the last load
it read. It can store that number in its output's notes (commit metadata), committed atomically with the rows.

Files are never modified in place or deleted, so concurrent readers are unaffected. The file system must support
atomic renames, as it must for Structured Streaming checkpoints.
"""

import json
import re
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from txmart.files import Location, literal_path
from txmart.functions.times import day_partition, month_partition
from txmart.operators.dedup import deduplicate_candidates, first_per_key
from txmart.operators.joins import Sieve, prefilter_history, anti_join
from txmart.operators.projection import with_columns
from txmart.schemas import BOOLEAN, INT, make_schema
from txmart.session import create_local_df
from txmart.warehouse.buckets import (
    BUCKET_KEY,
    bucket_key,
    is_bucketed,
    read_buckets,
    write_buckets,
)

MONTH = "tx_month"
REMOVED = "_removed"
INSERTED = "_inserted"
LOAD_NUMBER = "_load"
# Sentinel that is lower than any real load number.
INITIAL_LOAD_NUMBER = -1

_LOAD_DIR_PATTERN = re.compile(r"load=(\d+)\.(\d+)-(add|full)-([\w.-]+)")
_SCHEMA_FILE = "_schema.json"
_NOTES_FILE = "_notes.json"
_SLICES_PER_PERIOD = 4
# IDs and hashes are hex strings, which Snappy can't compress but Zstandard halves in size.
_COMPRESSION = "zstd"
# Serialize commits from concurrent steps so that no two loads get the same number.
_PUBLISH_LOCK = threading.Lock()


def format_run_label(run_time: datetime) -> str:
    """Format a run timestamp as a label that sorts chronologically."""
    return "run-" + re.sub(r"[-:]", "", run_time.isoformat(timespec="microseconds"))


@dataclass(frozen=True)
class TableSpec:
    """A table's warehouse layer and storage layout.

    Without a declared `schema`, a table uses the schema of its latest write. With a `key`, a row replaces earlier
    rows with the same key, so an upsert writes only changed rows; if the table is `bucketed`, only those changes are
    shuffled on read. `by_month` and `by_day` partition by the `time` column. With `clustered_by`, each task writes
    its own rows to their partitions, sorted by those columns, and only compaction shuffles a partition into a small
    number of files.

    A `growing` table is insert-heavy. Its upserts flag new keys as `INSERTED`, and those rows are not shuffled on
    write or on read, unless they have since been replaced. Compaction buckets them.
    """

    layer: str = "raw"
    schema: StructType | None = None
    key: tuple[str, ...] = ()
    bucketed: bool = False
    growing: bool = False
    by_month: bool = False
    by_day: bool = False
    time: str = "tx_timestamp"
    clustered_by: tuple[str, ...] = ()

    @property
    def period(self) -> str | None:
        """The partition column name, or None if the table is unpartitioned."""
        return MONTH if self.by_month else "tx_day" if self.by_day else None

    def period_of(self, time_column: str) -> Column:
        """Return the expression that derives the month or day partition value from `time_column`."""
        return (
            month_partition(time_column)
            if self.by_month
            else day_partition(time_column)
        )


@dataclass(frozen=True, order=True)
class Load:
    """A committed write. A rewrite reuses the number and label of the last load it covers and increments the revision."""

    number: int
    revision: int
    kind: str
    label: str
    path: str


class Table:
    """Reads and writes one table. `initial` is the path of external Parquet data to treat as its first load."""

    def __init__(self, location: Location, spec: TableSpec, initial: str | None = None):
        self.location = location
        self.spark = location.spark
        self.spec = spec
        self._initial = [Load(0, 0, "full", "initial", initial)] if initial else []

    def create(self) -> "Table":
        """Create an empty table if it doesn't exist."""
        self.location.make_folder()
        return self

    def exists(self) -> bool:
        """Return whether the table is readable: it has a load, or it was created and has a declared schema."""
        return (self.spec.schema is not None and self.location.exists()) or bool(
            self.history()
        )

    def history(self) -> list[Load]:
        """Return all loads, including superseded ones, oldest first."""
        matches = filter(None, map(_LOAD_DIR_PATTERN.fullmatch, self.location.names()))
        loads = [
            Load(int(m[1]), int(m[2]), m[3], m[4], f"{self.location.path}/{m[0]}")
            for m in matches
        ]
        return sorted(self._initial + loads)

    def loads(self) -> list[Load]:
        """Return the loads in the current snapshot, oldest first."""
        history = self.history()
        return history[_find_last_full_load_index(history) :]

    def last_number(self) -> int:
        """Return the latest load number, or `INITIAL_LOAD_NUMBER` if there are no loads."""
        return max(
            (load.number for load in self.history()), default=INITIAL_LOAD_NUMBER
        )

    def superseded_paths(self) -> list[str]:
        """Return the load directories that new readers no longer need, for a retention policy to expire."""
        history = self.history()
        return [
            load.path
            for load in history[: _find_last_full_load_index(history)]
            if load not in self._initial
        ]

    def find(self, label: str) -> Load | None:
        """Return the committed load with the given label, or None."""
        return next((load for load in self.history() if load.label == label), None)

    def notes(self) -> dict:
        """Return the latest value of each note since the last overwrite. `origin` identifies that overwrite."""
        loads = self.loads()
        return (
            self._notes(loads[-1]) | {"origin": self._notes(loads[0]).get("origin")}
            if loads
            else {"origin": None}
        )

    def read(
        self, loads: Sequence[Load] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current snapshot, or only the given loads. Columns in `schema` that a load lacks are null."""
        loads = self.loads() if loads is None else loads
        if not loads and not self.exists():
            raise FileNotFoundError(f"no table at {self.location.path}")
        schema = schema or self._schema(loads)
        if not loads:
            return create_local_df(self.spark, [], schema)
        df = (
            self._numbered(loads, schema)
            if self.spec.key
            else self._scan([load.path for load in loads], schema)
        )
        return df.drop("load", LOAD_NUMBER)

    def between(self, after: int, through: int) -> DataFrame:
        """Read the rows with load numbers in the range (`after`, `through`], even if they have been compacted."""
        loads = [
            load
            for load in self.loads()
            if after < load.number and (load.number <= through or load.revision)
        ]
        if not loads or not loads[0].revision:
            return self.read(loads)
        df = self._numbered(
            loads, self._schema(loads), where=f"{LOAD_NUMBER} > {after}"
        )
        return df.where(f"{LOAD_NUMBER} <= {through}").drop(LOAD_NUMBER)

    def written(self, load: Load) -> DataFrame:
        """Read the rows written by a single load."""
        return self.between(load.number - 1, load.number)

    def read_for(self, keys_df: DataFrame, where: Column | str = "true") -> DataFrame:
        """Read a keyed table prefiltered for a join with `keys_df`. Rows for other keys may be missing or stale.

        Loads are filtered before they are merged, so a large table is scanned but not shuffled. `where` is also
        pushed down to the scans; if it matches a row, it must match every later version of that row.
        """
        loads = self.loads()
        return self._numbered(loads, self._schema(loads), keys_df, where).drop(
            LOAD_NUMBER
        )

    def read_periods(self, timestamps_df: DataFrame) -> DataFrame:
        """Read the month or day partitions covering the single-column `timestamps_df`, without listing other files."""
        periods = (
            timestamps_df.select(self.spec.period_of(*timestamps_df.columns))
            .distinct()
            .collect()
        )
        partition_dirs = {f"{self.spec.period}={period}" for (period,) in periods}
        loads = self.loads()
        paths = [
            f"{load.path}/{name}"
            for load in loads
            for name in self._folder(load).names()
            if name in partition_dirs
        ]
        return (
            self._scan(paths, self._schema(loads)) if paths else self.read([])
        ).drop("load", self.spec.period)

    def new_files(self) -> DataFrame:
        """Return a file stream that signals each new load. File contents are not read."""
        file_schema = (
            "path string, modificationTime timestamp, length long, content binary"
        )
        reader = self.spark.readStream.format("binaryFile").schema(file_schema)
        return reader.load(f"{literal_path(self.location.path)}/load=*")

    def append(self, df: DataFrame, label: str | None = None, **notes) -> Load:
        """Atomically append rows and notes, unless `label` has already been committed."""
        return (self.find(label) if label else None) or self._write(
            self._conform(df), "add", label, notes
        )

    def upsert(self, df: DataFrame, label: str | None = None, **notes) -> Load:
        """Upsert `df`, which must have one row per key. A row with `REMOVED` true is a tombstone that deletes its key.

        `INSERTED` may be true only for keys that are not currently in the table.
        """
        if not self.spec.key:
            raise ValueError(f"{self.location.path} has no key to match rows on")
        return self.append(df, label, **notes)

    def replace(self, df: DataFrame, **notes) -> DataFrame:
        """Overwrite the table with `df` and read it back. The old rows stay readable until the write commits."""
        return self.read(
            [
                self._write(
                    self._conform(df),
                    "full",
                    None,
                    notes | {"origin": uuid.uuid4().hex},
                )
            ]
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType | None = None,
    ) -> None:
        """Supersede the current loads with the result of applying `transform`. Concurrently added loads are kept.

        `transform` must preserve the `LOAD_NUMBER` column. Rows are clustered by load so that scans can skip old loads.
        """
        if loads := self.loads():
            df = transform(self._numbered(loads, schema or self._schema(loads)))
            if not (self.spec.period or self.spec.bucketed):
                df = df.hint("rebalance", LOAD_NUMBER).sortWithinPartitions(LOAD_NUMBER)
            self._write(
                df, "full", loads[-1].label, self._notes(loads[-1]), covering=loads[-1]
            )

    def compact(self) -> None:
        """Compact the current loads into a single load with well-sized files."""
        if len(self.loads()) > 1:
            self.rewrite(lambda df: df)

    def _folder(self, load: Load) -> Location:
        return Location(self.spark, load.path)

    def _notes(self, load: Load) -> dict:
        notes_file = self._folder(load) / _NOTES_FILE
        return (
            json.loads(notes_file.read_text())
            if load not in self._initial and notes_file.exists()
            else {}
        )

    def _scan(
        self, paths: Sequence[str], schema: StructType, with_load: bool = False
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if with_load or self.spec.period:
            reader = reader.option("basePath", self.location.path)
        return reader.parquet(*map(literal_path, paths))

    def _numbered(
        self,
        loads: Sequence[Load],
        schema: StructType,
        keys_df: DataFrame | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Read loads with their `LOAD_NUMBER`. For keyed tables, keep the latest row per key and drop tombstones."""
        (base_load, *delta_loads), key_columns = loads, self.spec.key
        read_schema = make_schema(
            schema, **{REMOVED: BOOLEAN, INSERTED: BOOLEAN, LOAD_NUMBER: INT}
        )
        use_buckets = self.spec.bucketed and is_bucketed(self._folder(base_load))

        def apply_filters(df: DataFrame) -> DataFrame:
            if keys_df is not None and BUCKET_KEY in df.columns:
                return df.where(where).join(
                    keys_df.select(bucket_key(key_columns)), BUCKET_KEY, "left_semi"
                )
            return (
                df.where(where)
                if keys_df is None
                else prefilter_history(df.where(where), keys_df)
            )

        df = (
            read_buckets(self._folder(base_load), read_schema)
            if use_buckets
            else self._scan([base_load.path], read_schema)
        )
        df = apply_filters(
            df
            if base_load.revision
            else df.withColumn(LOAD_NUMBER, lit(base_load.number))
        )
        if delta_loads:
            delta_df = self._scan(
                [load.path for load in delta_loads], read_schema, with_load=True
            )
            delta_df = apply_filters(
                delta_df.withColumn(
                    LOAD_NUMBER, expr("int(substring_index(load, '.', 1))")
                )
            )
            df = self._merged(df.drop("load"), delta_df.drop("load"))
        return df.where(f"{REMOVED} IS NOT TRUE").drop(
            REMOVED, INSERTED, "load", BUCKET_KEY
        )

    def _merged(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge the base load with later loads. For keyed tables, keep only the latest row per key."""
        key_columns = self.spec.key
        order_by = [f"{LOAD_NUMBER} DESC"]
        if not key_columns:
            return base_df.unionByName(delta_df)
        changed_keys = (
            delta_df.where(f"{INSERTED} IS NOT TRUE") if self.spec.growing else delta_df
        ).select(*key_columns)

        def deduplicate(df: DataFrame) -> DataFrame:
            if self.spec.growing:
                return deduplicate_candidates(df, Sieve.of(changed_keys), order_by)
            return first_per_key(df, key_columns, order_by)

        if BUCKET_KEY in base_df.columns:
            unchanged_df = base_df.join(
                changed_keys.select(bucket_key(key_columns)), BUCKET_KEY, "left_anti"
            )
            return unchanged_df.drop(BUCKET_KEY).unionByName(deduplicate(delta_df))
        if self.spec.growing:
            return deduplicate(base_df.unionByName(delta_df))
        return anti_join(base_df, changed_keys).unionByName(deduplicate(delta_df))

    def _schema(self, loads: Sequence[Load]) -> StructType:
        """Return the declared schema, falling back to that of the last given load, then of the table's latest load."""
        if self.spec.schema is not None:
            return self.spec.schema
        latest_folder = self._folder((loads or self.loads())[-1])
        return StructType.fromJson(
            json.loads((latest_folder / _SCHEMA_FILE).read_text())
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        if self.spec.schema is None:
            return df
        actual_types = {field.name: field.dataType for field in df.schema}
        if invalid_columns := [
            field.name
            for field in self.spec.schema
            if actual_types.get(field.name) != field.dataType
        ]:
            raise ValueError(
                f"{self.location.path}: missing or wrongly typed columns {invalid_columns}"
            )
        return df.selectExpr(*self.spec.schema.names)

    def _write_files(
        self, df: DataFrame, folder: Location, kind: str, compacting: bool
    ) -> None:
        """Write a load's files. Rebalancing limits the file count per partition; Spark splits oversized slices."""
        if partition_column := self.spec.period:
            df = output_df = df.withColumn(
                partition_column, self.spec.period_of(self.spec.time)
            )
            if compacting or not self.spec.clustered_by:
                salt_expr = (
                    f"pmod(xxhash64({', '.join(df.columns[:2])}), {_SLICES_PER_PERIOD})"
                )
                output_df = (
                    with_columns(df, _slice=salt_expr)
                    .hint("rebalance", partition_column, "_slice")
                    .drop("_slice")
                )
            if self.spec.clustered_by:
                output_df = output_df.sortWithinPartitions(
                    partition_column, *self.spec.clustered_by
                )
            output_df.write.partitionBy(partition_column).parquet(
                folder.path, compression=_COMPRESSION
            )
        elif (
            self.spec.bucketed
            and INSERTED not in df.columns
            and (kind == "full" or not self.history())
        ):
            sort_by = LOAD_NUMBER if LOAD_NUMBER in df.columns else BUCKET_KEY
            write_buckets(df, self.spec.key, sort_by, folder, _COMPRESSION)
        else:
            df.write.parquet(folder.path, compression=_COMPRESSION)
        if self.spec.schema is None:
            (folder / _SCHEMA_FILE).write_text(
                df.drop(REMOVED, INSERTED, LOAD_NUMBER).schema.json()
            )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        notes: dict,
        covering: Load | None = None,
    ) -> Load:
        label = label or uuid.uuid4().hex
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        pending_folder = self.location / f"_pending-{uuid.uuid4().hex}"
        self._write_files(df, pending_folder, kind, compacting=covering is not None)
        with _PUBLISH_LOCK:
            return self._publish(pending_folder, kind, label, notes, covering)

    def _publish(
        self,
        pending_folder: Location,
        kind: str,
        label: str,
        notes: dict,
        covering: Load | None,
    ) -> Load:
        last_load = covering or max(self.history(), default=None)
        if notes := (
            self._notes(last_load) | notes if last_load and kind == "add" else notes
        ):
            (pending_folder / _NOTES_FILE).write_text(json.dumps(notes))
        number, revision = (
            (last_load.number, last_load.revision + 1)
            if covering
            else (last_load.number + 1 if last_load else 1, 0)
        )
        folder = self.location / f"load={number:08d}.{revision:03d}-{kind}-{label}"
        pending_folder.rename_to(folder)
        return Load(number, revision, kind, label, folder.path)


def _find_last_full_load_index(history: Sequence[Load]) -> int:
    return max(
        (index for index, load in enumerate(history) if load.kind == "full"), default=0
    )
