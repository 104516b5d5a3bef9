"""Catalog of the warehouse's layers and tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txmart import rules, schemas
from txmart.files import Location
from txmart.models.staging import STAGING_VIEWS
from txmart.scratch import ScratchDirectory
from txmart.sources.dataset import table_path
from txmart.warehouse.table import Table, TableSpec, format_run_label

TABLES = {
    "transactions_sink": TableSpec(
        "operational", schemas.make_schema(schemas.SINK, schemas.MESSAGE_POSITION)
    ),
    "dead_letters": TableSpec("operational", schemas.DEAD_LETTER),
    "consumer_counts": TableSpec("operational", schemas.CONSUMER_COUNTS),
    "raw_transactions_batch": TableSpec("raw", schemas.RAW_BATCH),
    "raw_transactions_stream": TableSpec("raw", schemas.RAW_STREAM),
    "raw_user_registrations": TableSpec("raw", schemas.RAW_USERS),
    "fraud_reviews": TableSpec("raw", schemas.INPUT_TABLES["fraud_reviews"]),
    "int_transactions": TableSpec(
        "intermediate", by_month=True, clustered_by=("user_id", "merchant")
    ),
    "int_transactions_metrics": TableSpec("intermediate", key=("metric_key",)),
    "int_users_snapshot": TableSpec("intermediate", key=("user_id", "valid_from")),
    "int_merchants_snapshot": TableSpec(
        "intermediate", key=("merchant_id", "valid_from")
    ),
    "current_transactions": TableSpec(
        "intermediate", key=("tx_id", "source_system"), bucketed=True, growing=True
    ),
    "replaced_transactions": TableSpec("intermediate"),
    "daily_sketches": TableSpec("intermediate"),
    "dim_users_scd2": TableSpec("marts"),
    "dim_users": TableSpec("marts"),
    "dim_merchants": TableSpec("marts"),
    "dim_categories": TableSpec("marts"),
    "dim_currencies": TableSpec("marts"),
    "dim_dates": TableSpec("marts"),
    "dim_locations": TableSpec("marts"),
    "dim_user_segments": TableSpec("marts"),
    "bridge_user_category": TableSpec("marts"),
    "fct_transactions": TableSpec(
        "marts", by_month=True, clustered_by=("user_id", "merchant_key")
    ),
    "fct_daily_transactions": TableSpec("marts"),
    "fct_user_metrics": TableSpec("marts", key=("user_id", "month_start")),
    "merchant_master": TableSpec("marts"),
    "user_spend": TableSpec(
        "marts",
        key=("user_id", "month_start", "category", "source_system"),
        growing=True,
    ),
    **{f"{unit}_transactions": TableSpec("units") for unit in rules.ALL_BUSINESS_UNITS},
    "window_totals": TableSpec("live", key=("window_start", "window_end", "currency")),
    "untimely_transactions": TableSpec("live"),
    "velocity_alerts": TableSpec("live", key=("tx_id",)),
    "session_parts": TableSpec("live", key=("user_id", "session_start", "category")),
    "user_sessions": TableSpec("live", key=("user_id", "session_start")),
    "spending_profiles": TableSpec("live"),
    "enriched_transactions": TableSpec("live"),
    "stream_freshness": TableSpec("live", key=("received_hour",)),
    "deduplicated_messages": TableSpec("live", by_day=True, time="received_at"),
    "timely_payments": TableSpec("state", by_day=True),
    "user_month_sums": TableSpec(
        "state", by_month=True, time="month_start", clustered_by=("user_id",)
    ),
    "user_month_values": TableSpec(
        "state", by_month=True, time="month_start", clustered_by=("user_id",)
    ),
    "built_ahead": TableSpec("state"),
    "file_claims": TableSpec("audit", schemas.LANDED_FILE),
    "file_loads": TableSpec("audit", schemas.FILE_LOAD),
    "quarantined_lines": TableSpec("audit", schemas.QUARANTINED_LINE),
    "user_key_issues": TableSpec("audit"),
    "test_results": TableSpec("audit"),
    "test_history": TableSpec("audit"),
    "test_alerts": TableSpec("audit"),
    "calendar_coverage": TableSpec("audit"),
    "accuracy_failures": TableSpec("audit"),
    "accuracy_summary": TableSpec("audit"),
    "unusual_transactions": TableSpec("audit"),
}
INPUTS = [name for name in TABLES if name in schemas.INPUT_TABLES]


class Warehouse:
    """A collection of tables stored at `<root>/<layer>/<table>`, and the staging views over them."""

    def __init__(
        self, spark: SparkSession, root: str, initial: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._initial = dict(initial or {})

    @classmethod
    def sandbox(
        cls, spark: SparkSession, data_dir: str = "", *tables: str
    ) -> "Warehouse":
        """Create a temporary warehouse in the shared scratch directory for the lifetime of the application.

        The named tables are seeded from the dataset at `data_dir`, which is neither copied nor modified.
        """
        return cls(
            spark,
            ScratchDirectory(spark, "warehouse").path,
            {name: table_path(data_dir, name) for name in tables},
        )

    def __getitem__(self, name: str) -> Table:
        spec = TABLES[name]
        return Table(self.root / spec.layer / name, spec, self._initial.get(name))

    def create_inputs(self) -> None:
        """Create the sink and raw tables, which have fixed schemas, if they don't exist."""
        for name in INPUTS:
            self[name].create()

    def publish_views(self, run_time: datetime, *view_names: str) -> None:
        """Publish the given staging views (all by default) so any session can read them. Views are not materialized."""
        for name in view_names or STAGING_VIEWS:
            (self.root / "staging" / name / format_run_label(run_time)).make_folder()

    def has(self, name: str) -> bool:
        """Return whether `name` is a published staging view or an existing table."""
        return (
            (self.root / "staging" / name).exists()
            if name in STAGING_VIEWS
            else self[name].exists()
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, or a staging view over the current contents of this warehouse's raw tables."""
        if name not in STAGING_VIEWS:
            return self[name].read()
        run_labels = (self.root / "staging" / name).names()
        if not run_labels:
            raise FileNotFoundError(
                f"the view {name} isn't published in {self.root.path}"
            )
        return STAGING_VIEWS[name](
            self.read, datetime.fromisoformat(run_labels[-1].removeprefix("run-"))
        )

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL query that references tables and views as `<layer>_<name>`.

        The temp views exist only for this statement, so warehouses that share a session stay isolated.
        """
        layers = dict.fromkeys(STAGING_VIEWS, "staging") | {
            name: spec.layer for name, spec in TABLES.items()
        }
        table_refs = {
            f"{layer}_{name}": name
            for name, layer in layers.items()
            if f"{layer}_{name}" in statement.lower()
        }
        try:
            for alias, name in table_refs.items():
                if self.has(name):
                    self.read(name).createOrReplaceTempView(alias)
            return self.spark.sql(statement)
        finally:
            for alias in table_refs:
                self.spark.catalog.dropTempView(alias)

    def checkpoint_path(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root.path}/checkpoints/{job_name}"
