"""The nightly build: transform raw tables through staging and incremental models into the star schema, then test it."""

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from txmart.functions import alias_columns, to_sql_literals
from txmart.functions.measures import total
from txmart.models.incremental import with_built_at
from txmart.models.staging import STAGING_VIEWS
from txmart.operators.projection import union_all
from txmart.plans.nightly_models import MODELS, BuildSettings
from txmart.quality.data_tests import run_tests
from txmart.quality.monitor import record_build
from txmart.schemas import RAW_TABLES
from txmart.warehouse import Warehouse

log = logging.getLogger(__name__)

CORE_MODELS = tuple(name for name, model in MODELS.items() if model.core)


def _resolve_model_selector(selector: str) -> list[str]:
    if selector in MODELS:
        return [selector]
    if selector == "all":
        return list(MODELS)
    if matches := [
        model for model in CORE_MODELS if selector in ("core", MODELS[model].layer)
    ]:
        return matches
    raise ValueError(f"no model or layer is called {selector!r}")


def select_models(selectors: Iterable[str], with_inputs: bool = True) -> list[str]:
    """Return the selected models and their dependencies (only staging views unless `with_inputs`) in build order.

    A selector is a model name, a layer name (selecting its core models), "core" or "all".
    """
    selected = {
        model for selector in selectors for model in _resolve_model_selector(selector)
    }
    for name, model in reversed(MODELS.items()):
        if name in selected:
            selected |= {
                upstream
                for upstream in model.inputs
                if with_inputs or upstream in STAGING_VIEWS
            }
    return [name for name in MODELS if name in selected]


@dataclass(frozen=True)
class NightlyBuild(BuildSettings):
    """A warehouse build that is safe to interrupt and rerun. `on_built` is called with each finished model's name."""

    on_built: Callable[[str], None] = lambda name: log.info("built %s", name)

    def run(
        self, selectors: Iterable[str] = CORE_MODELS, with_inputs: bool = True
    ) -> DataFrame:
        """Build the selected models, test them and the raw tables, and compare the results with the previous build.

        Return the test results. Failed tests and alerts do not abort the run.
        """
        tables = {name: self.raw(name) for name in RAW_TABLES} | self.build(
            selectors, with_inputs
        )
        results = check_models(self.warehouse, tables, self.run_time)
        record_build(self.warehouse, results, tables, self.run_time)
        return results

    def build(
        self, selectors: Iterable[str] = CORE_MODELS, with_inputs: bool = True
    ) -> dict[str, DataFrame]:
        """Build each selected model as soon as its inputs are ready, and return them as read back from the warehouse.

        A failure blocks only downstream models, and is raised once the others have finished.
        """
        futures: dict[str, Future[DataFrame]] = {}

        def wait_for_input(name: str) -> DataFrame:
            return (
                futures[name].result() if name in futures else self.warehouse.read(name)
            )

        def build_when_ready(name: str) -> DataFrame:
            return self._build_model(
                name, [wait_for_input(upstream) for upstream in MODELS[name].inputs]
            )

        with ThreadPoolExecutor(len(MODELS)) as pool:
            for name in select_models(selectors, with_inputs):
                futures[name] = pool.submit(
                    inheritable_thread_target(self.warehouse.spark)(build_when_ready),
                    name,
                )
        return {name: future.result() for name, future in futures.items()}

    def _build_model(self, name: str, inputs: Iterable[DataFrame]) -> DataFrame:
        df = MODELS[name].make(self, *inputs)
        if df is None:
            built_df = self.warehouse.read(name)
        elif name in STAGING_VIEWS:
            self.warehouse.publish_views(self.run_time, name)
            built_df = df
        else:
            built_df = self.warehouse[name].replace(with_built_at(df, self.run_time))
        self.on_built(name)
        return built_df


def read_stored_models(
    warehouse: Warehouse, run_time: datetime
) -> dict[str, DataFrame]:
    """Refresh the staging views and return the core models that exist in the warehouse."""
    warehouse.publish_views(run_time)
    return {name: warehouse.read(name) for name in CORE_MODELS if warehouse.has(name)}


def check_models(
    warehouse: Warehouse, models: Mapping[str, DataFrame], run_time: datetime
) -> DataFrame:
    """Run the tests declared on the raw tables and `models`, append the results to `test_results` and return them."""
    tables = {name: warehouse.read(name) for name in RAW_TABLES} | dict(models)
    results_table = warehouse["test_results"]
    return results_table.read(
        [results_table.append(with_built_at(run_tests(tables), run_time))]
    )


def summarise_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's layer, row count and total amount."""

    def summarise_model(name: str, df: DataFrame) -> DataFrame:
        amount_expr = next(
            (column for column in ("amount", "total_amount") if column in df.columns),
            "NULL",
        )
        label_columns = alias_columns(
            model=to_sql_literals(name), layer=to_sql_literals(MODELS[name].layer)
        )
        return df.select(
            *label_columns,
            *alias_columns(row_count="count(*)", total_amount=total(amount_expr)),
        )

    return union_all(summarise_model(name, df) for name, df in models.items())


def summarise_views(warehouse: Warehouse) -> DataFrame:
    """Return the current row count, distinct user count and total amount of each published staging view."""

    def summarise_view(name: str) -> DataFrame:
        df = warehouse.read(name)
        total_amount = total("amount" if "amount" in df.columns else "NULL")
        metrics = alias_columns(
            row_count="count(*)",
            user_count="count(DISTINCT user_id)",
            total_amount=total_amount,
        )
        return df.select(*alias_columns(view_name=to_sql_literals(name)), *metrics)

    return union_all(map(summarise_view, STAGING_VIEWS))
