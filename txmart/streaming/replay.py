"""Replay a captured message log through streaming jobs."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, format_string, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from txmart.functions.times import timestamp_literal
from txmart.scratch import ScratchDirectory
from txmart.session import configured, estimate_num_partitions
from txmart.sources.topic import read_log_folder

_MIN_MESSAGES_PER_FILE = 2000


class Replay:
    """Replay a message log in arrival order as the `messages` stream.

    The log is split into segments at arrival-time quantiles, and each segment becomes one micro-batch.
    Splitting needs no shuffle, and each segment is written as enough files to give every task one to decode.
    """

    def __init__(self, message_log: DataFrame, segments: int = 3):
        self._spark = message_log.sparkSession
        self._tasks = estimate_num_partitions(message_log)
        scratch_dir = ScratchDirectory(self._spark, "replay")
        self._held = scratch_dir / "held"
        self._released = scratch_dir / "released"
        self._cut(message_log, segments)
        self.waiting = [
            name for name in self._held.names() if name.startswith("segment=")
        ]
        self._released.make_folder()
        self.messages = read_log_folder(self._spark, self._released.path)

    def _cut(self, message_log: DataFrame, segments: int) -> None:
        quantiles = [index / segments for index in range(1, segments + 1)]
        row_count, upper_bounds = message_log.select(
            count("*"), percentile_approx("received_at", quantiles)
        ).first()
        if not row_count:
            message_log.write.parquet((self._held / "segment=0").path)
            return
        segment_id = sum(
            (col("received_at") > timestamp_literal(bound)).cast("int")
            for bound in upper_bounds
        )
        writer = message_log.withColumn(
            "segment", format_string("%06d", segment_id)
        ).write.partitionBy("segment")
        records_per_file = max(
            row_count // (segments * self._tasks), _MIN_MESSAGES_PER_FILE
        )
        writer.option("maxRecordsPerFile", records_per_file).parquet(self._held.path)

    def release(self) -> bool:
        """Publish the next segment to the stream. Return False if no segments remain."""
        if not self.waiting:
            return False
        name = self.waiting.pop(0)
        (self._held / name).rename_to(self._released / name)
        return True

    def play(
        self,
        start_reader: Callable[[DataFrame], StreamingQuery],
        *downstream_jobs: Callable[[], StreamingQuery]
    ) -> None:
        """Start the reader and any downstream jobs, replay the remaining segments, then stop the jobs.

        State uses only as many partitions as the log needs. A replay is never idle, so no-data micro-batches
        aren't needed to evict old state.
        """
        spark_conf = {
            "spark.sql.shuffle.partitions": str(self._tasks),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        with ExitStack() as stack:

            def stop_on_exit(query: StreamingQuery) -> StreamingQuery:
                stack.callback(query.stop)
                return query

            with configured(self._spark, spark_conf):
                reader_query = stop_on_exit(start_reader(self.messages))
                downstream_queries = [
                    stop_on_exit(start()) for start in downstream_jobs
                ]
            _wait_until_caught_up(reader_query)
            while self.release():
                _wait_until_caught_up(reader_query)
            for query in downstream_queries:
                _wait_until_caught_up(query)


def _wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all available data.

    The first call can return early due to a source poll that began before the latest data arrived; the second can't.
    """
    query.processAllAvailable()
    query.processAllAvailable()
