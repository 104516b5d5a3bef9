"""Recovery drills: a job is made to fail at its most awkward moment and is then started again."""

from contextlib import suppress
from dataclasses import replace
from functools import partial
from itertools import count

from pyspark.errors import StreamingQueryException

from txmart.plans.nightly import NightlyBuild
from txmart.streaming.consumer import consume
from txmart.streaming.replay import Replay
from txmart.warehouse import Warehouse


class PlannedStop(Exception):
    """The failure that a drill brings about."""


def simulate_consumer_failure(warehouse: Warehouse, replay: Replay) -> None:
    """Consume a replay, failing in its middle batch after the rows are written but before progress is recorded."""
    batches = count()
    middle = (len(replay.waiting) - 1) // 2

    def stop_in_the_middle() -> None:
        if next(batches) == middle:
            raise PlannedStop

    try:
        replay.play(
            partial(consume, warehouse=warehouse, on_inserted=stop_in_the_middle)
        )
    except StreamingQueryException as failure:
        if PlannedStop.__name__ not in str(failure):
            raise
    replay.play(partial(consume, warehouse=warehouse))


def simulate_build_failure(
    build: NightlyBuild, after: str = "int_transactions"
) -> None:
    """Start a build and make it fail once the model `after` is written. It is for the caller to run it again."""

    def stop_after(model: str) -> None:
        if model == after:
            raise PlannedStop

    with suppress(PlannedStop):
        replace(build, on_built=stop_after).run()
