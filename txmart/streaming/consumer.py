"""Consume the topic into the sink, which permanently keeps the first valid message for each transaction."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txmart.files import Location, literal_path
from txmart.functions import alias_columns, to_sql_literals
from txmart.functions.times import hour_start
from txmart.operators.joins import filter_new_keys
from txmart.operators.projection import with_columns
from txmart.schemas import TEXT, TRANSACTION_COLUMNS, make_schema
from txmart.session import cached, configured
from txmart.sources.topic import MESSAGE_ORDER
from txmart.streaming.messages import decode
from txmart.streaming.running import CONTINUOUSLY, start_job
from txmart.warehouse import Table, Warehouse
from txmart.warehouse.table import INITIAL_LOAD_NUMBER, Load, TableSpec

COUNTERS = ("message_count", "processed", "written", "skipped", "errors")

# State grows with the sink, so keep it on disk and checkpoint only each micro-batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def consume(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = CONTINUOUSLY,
    on_inserted: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start consuming a message stream into the warehouse sink, creating the sink if needed.

    The state store keeps a count of valid messages per tx_id that never expires. A transaction is new if all its
    messages are in the current micro-batch. A duplicate of any age therefore costs one state lookup instead of a
    sink scan, and retry storms are pre-aggregated before the shuffle. Invalid messages go to `dead_letters`, and
    batch counts go to `consumer_counts`. `on_inserted` is called as soon as a batch's rows are in the sink.
    """
    sink, dead_letters, counts = (
        warehouse[name].create()
        for name in ("transactions_sink", "dead_letters", "consumer_counts")
    )
    shared_sink = _SharedSink(
        sink, Location(warehouse.spark, warehouse.checkpoint_path("consumer"))
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            # Force evaluation to commit the state, even on a retry where every write is skipped.
            batch.count()
            decoded = batch.where("status IS NOT NULL")
            dead_letters.append(decoded.where("status <> 'ok'"), label)
            sink_load = shared_sink.insert(_deduplicate_new_messages(batch), label)
            on_inserted()
            counts.append(
                with_columns(
                    _count_batch_outcomes(decoded, sink.written(sink_load)),
                    batch=to_sql_literals(label),
                ),
                label,
            )

    with configured(warehouse.spark, _ROCKSDB_STATE_CONFIG):
        messages_with_counts = _with_occurrence_counts(
            decode(messages), shared_sink.ids_of_others()
        )
        return start_job(
            warehouse, "consumer", messages_with_counts, write_batch, every, "update"
        )


class _SharedSink:
    """Sink wrapper that deduplicates against pre-existing and seeded rows not written under this checkpoint.

    Their IDs are loaded into the state on startup. Rows seeded mid-run are looked up in the sink until a restart.
    """

    def __init__(self, sink: Table, checkpoint: Location):
        self._sink = sink
        self._settled = sink.last_number()
        self._own_loads = set()
        self._handed_over = Table(
            checkpoint / "stored", TableSpec(schema=make_schema(tx_id=TEXT))
        ).create()
        if not (checkpoint / "metadata").exists():
            if self._settled > INITIAL_LOAD_NUMBER:
                self._handed_over.append(
                    sink.between(INITIAL_LOAD_NUMBER, self._settled),
                    through=self._settled,
                )
            return
        after = max(
            self._handed_over.notes().get("through", INITIAL_LOAD_NUMBER),
            sink.notes().get("settled", INITIAL_LOAD_NUMBER),
        )
        if not (seeded_ids := self._seeded(after, self._settled)).isEmpty():
            self._handed_over.append(seeded_ids, through=self._settled)
            # A retried micro-batch runs before these IDs reach the state store.
            self._settled = after

    def ids_of_others(self) -> DataFrame:
        """Return a stream of the externally written IDs to load into the state store."""
        loads_glob = f"{literal_path(self._handed_over.location.path)}/load=*"
        return self._sink.spark.readStream.schema(
            self._handed_over.spec.schema
        ).parquet(loads_glob)

    def insert(self, df: DataFrame, label: str) -> Load:
        """Append rows, skipping externally written IDs that may not be in the state store yet."""
        last_load_number = self._sink.last_number()
        if (
            unsynced_loads := set(
                range(max(self._settled, 0) + 1, last_load_number + 1)
            )
            - self._own_loads
        ):
            load = self._sink.append(
                filter_new_keys(
                    df,
                    self._seeded(
                        min(unsynced_loads) - 1, max(unsynced_loads)
                    ).distinct(),
                ),
                label,
            )
        else:
            load = self._sink.append(df, label, settled=last_load_number)
        self._own_loads.add(load.number)
        return load

    def _seeded(self, after: int, through: int) -> DataFrame:
        return (
            self._sink.between(after, through)
            .where("topic_offset IS NULL")
            .select("tx_id")
        )


def _with_occurrence_counts(decoded: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Union decoded messages with one null-status row per valid tx_id, holding its running count in `sightings`."""
    ids = (
        decoded.where("status = 'ok'")
        .selectExpr("tx_id", "true AS sent")
        .union(stored_ids.selectExpr("*", "false"))
    )
    id_counts = ids.groupBy("tx_id").agg(
        *alias_columns(sightings="count(*)", sent="max(sent)")
    )
    return decoded.unionByName(
        id_counts.where("sent").drop("sent"), allowMissingColumns=True
    )


def _deduplicate_new_messages(batch: DataFrame) -> DataFrame:
    """Return the earliest valid message for each tx_id first seen in this micro-batch, in the sink schema."""
    earliest_expr = f"min(if(status = 'ok', struct({', '.join([*MESSAGE_ORDER, *TRANSACTION_COLUMNS])}), NULL))"
    by_tx_id = batch.where("status = 'ok' OR status IS NULL").groupBy("tx_id")
    earliest_messages = by_tx_id.agg(
        *alias_columns(message=earliest_expr, is_new="count(status) = sum(sightings)")
    )
    return (
        earliest_messages.where("is_new")
        .select("message.*")
        .withColumnRenamed("received_at", "ingested_at")
    )


def _count_batch_outcomes(decoded: DataFrame, inserted: DataFrame) -> DataFrame:
    """Count a micro-batch's messages by outcome, per topic partition and arrival hour."""
    outcomes = decoded.select("topic_partition", "received_at", "status").union(
        inserted.selectExpr("topic_partition", "ingested_at", "'inserted'")
    )
    return outcomes.groupBy(
        "topic_partition", *alias_columns(received_hour=hour_start("received_at"))
    ).agg(
        *alias_columns(
            message_count="count_if(status <> 'inserted')",
            processed="count_if(status IN ('ok', 'refused', 'missing_field'))",
            attempted="count_if(status = 'ok')",
            written="count_if(status = 'inserted')",
            skipped="count_if(status IN ('ok', 'refused')) - count_if(status = 'inserted')",
            errors="count_if(status IN ('undecodable', 'missing_field'))",
        )
    )


def read_counters(warehouse: Warehouse) -> DataFrame:
    """Return cumulative consumer counters per topic partition and arrival hour."""
    by_partition_hour = warehouse.read("consumer_counts").groupBy(
        "topic_partition", "received_hour"
    )
    return by_partition_hour.agg(
        *alias_columns(**{name: f"sum({name})" for name in COUNTERS})
    )
