"""The models of the nightly build: what each reads and how it is made.

To add one, write its function below those that it reads, and give it a table in `warehouse.catalog`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from txmart.functions.times import timestamp_literal
from txmart.models import dimensions, facts, incremental, snapshots, spending, staging
from txmart.models.merchants import build_merchant_master
from txmart.operators.projection import with_columns
from txmart.reports import sketches
from txmart.warehouse import Warehouse
from txmart.warehouse.catalog import TABLES


@dataclass(frozen=True)
class BuildSettings:
    """What a build is told. It sees the raw rows loaded before `loaded_before`, or all.

    `full_refresh` rebuilds the carried transactions and metrics from scratch. `refresh_metrics` lets late rows
    correct daily metrics that are stored already.
    """

    warehouse: Warehouse
    run_time: datetime
    loaded_before: datetime | None = None
    full_refresh: bool = False
    refresh_metrics: bool = False

    def raw(self, table: str) -> DataFrame:
        """The rows of a raw table that the build sees."""
        return staging.filter_by_load_time(
            self.warehouse.read(table), table, None, self.loaded_before
        )


@dataclass(frozen=True)
class Model:
    """A staging view or a table. Those that aren't `core` are built only when chosen.

    `make` takes the settings and the `inputs`. It returns all of the model's rows, or nothing if it has
    brought a carried table up to date itself.
    """

    make: Callable[..., DataFrame | None]
    inputs: tuple[str, ...]
    layer: str
    core: bool


MODELS: dict[str, Model] = {}


def _register_model(*inputs: Callable, core: bool = True) -> Callable:
    """Declare a function as the model of its name, which reads the models `inputs`."""

    def declare(make: Callable) -> Callable:
        name = make.__name__
        layer = TABLES[name].layer if name in TABLES else "staging"
        MODELS[name] = Model(
            make, tuple(source.__name__ for source in inputs), layer, core
        )
        return make

    return declare


def _with_validity_columns(dimension: DataFrame, since: datetime) -> DataFrame:
    """A dimension without a history has one version of each row, in force from its build on."""
    return with_columns(
        dimension,
        effective_date=timestamp_literal(since),
        end_date="cast(NULL AS timestamp_ntz)",
    )


@_register_model()
def stg_transactions_unified(build: BuildSettings) -> DataFrame:
    """Both channels in one list. Only the new raw rows are staged; `current_transactions` carries the others."""
    return incremental.stage_new_loads(
        build.warehouse, build.run_time, build.loaded_before, build.full_refresh
    )


@_register_model(stg_transactions_unified)
def stg_transactions_batch(build: BuildSettings, unified: DataFrame) -> DataFrame:
    """The file channel."""
    return staging.select_batch_channel(unified)


@_register_model(stg_transactions_unified)
def stg_transactions_stream(build: BuildSettings, unified: DataFrame) -> DataFrame:
    """The stream channel."""
    return staging.select_stream_channel(unified)


@_register_model()
def stg_users(build: BuildSettings) -> DataFrame:
    """Every raw profile, so that the tests see null and repeated ids."""
    return staging.stage_users(build.raw("raw_user_registrations"), build.run_time)


@_register_model(stg_transactions_unified)
def int_transactions(build: BuildSettings, staged: DataFrame) -> None:
    """Carried: gains the rows whose hash is new."""
    incremental.append_changed_transactions(
        build.warehouse, build.run_time, build.full_refresh
    )


@_register_model(int_transactions)
def int_transactions_metrics(
    build: BuildSettings, transactions: DataFrame
) -> DataFrame | None:
    """Carried: gains the daily groups that are new, or has all touched groups replaced."""
    if build.full_refresh:
        return incremental.compute_dated_metrics(transactions)
    update = (
        incremental.refresh_metrics
        if build.refresh_metrics
        else incremental.add_new_metrics
    )
    update(build.warehouse, build.run_time)
    return None


@_register_model()
def int_users_snapshot(build: BuildSettings) -> None:
    """Carried. It reads the raw profiles, since only their load times tell which is valid."""
    snapshots.snapshot_users(
        build.warehouse, build.raw("raw_user_registrations"), build.run_time
    )


@_register_model(int_users_snapshot)
def dim_users_scd2(build: BuildSettings, versions: DataFrame) -> DataFrame:
    """Every version of every user, with its id in the snapshot."""
    return dimensions.build_user_history_dimension(versions, "scd_id")


@_register_model(dim_users_scd2)
def dim_users(build: BuildSettings, history: DataFrame) -> DataFrame:
    """The versions that are open."""
    return dimensions.build_current_user_dimension(history)


@_register_model(stg_transactions_unified)
def dim_merchants(build: BuildSettings, staged: DataFrame) -> DataFrame:
    """The merchants of the valid transactions."""
    return _with_validity_columns(
        dimensions.build_merchant_dimension(staged), build.run_time
    )


@_register_model(stg_transactions_unified)
def dim_categories(build: BuildSettings, staged: DataFrame) -> DataFrame:
    """The categories of the valid transactions."""
    return _with_validity_columns(
        dimensions.build_category_dimension(staged), build.run_time
    )


@_register_model(stg_transactions_unified)
def dim_currencies(build: BuildSettings, staged: DataFrame) -> DataFrame:
    """The currencies of the valid transactions."""
    return _with_validity_columns(
        dimensions.build_currency_dimension(staged), build.run_time
    )


@_register_model()
def dim_dates(build: BuildSettings) -> DataFrame:
    """The business calendar."""
    return dimensions.build_date_dimension(build.warehouse.spark)


@_register_model(
    int_transactions,
    dim_users,
    dim_merchants,
    dim_categories,
    dim_currencies,
    dim_dates,
)
def fct_transactions(
    build: BuildSettings,
    transactions: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    categories: DataFrame,
    currencies: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """All carried transactions. A corrected one may name a value that its dimension no longer lists."""
    listed = facts.nullify_retired_values(
        transactions,
        merchant=merchants.select("merchant_id"),
        category=categories.select("category_name"),
        currency=currencies.select("currency_code"),
    )
    return facts.build_transaction_fact(listed, users, dates, payers=transactions)


@_register_model(int_transactions_metrics, dim_dates)
def fct_daily_transactions(
    build: BuildSettings, metrics: DataFrame, dates: DataFrame
) -> DataFrame:
    """The carried daily metrics, as they were stored."""
    return facts.build_daily_fact(metrics, dates)


@_register_model(int_transactions, dim_users)
def fct_user_metrics(
    build: BuildSettings, transactions: DataFrame, users: DataFrame
) -> DataFrame:
    """All carried transactions per user and month."""
    return facts.build_user_metrics_fact(transactions, users)


@_register_model(stg_transactions_unified, core=False)
def user_spend(build: BuildSettings, staged: DataFrame) -> None:
    """Carried: what the monthly and segment reports read."""
    spending.refresh_spending(build.warehouse, build.run_time)


@_register_model(stg_transactions_unified, core=False)
def merchant_master(build: BuildSettings, staged: DataFrame) -> DataFrame:
    """The business behind each spelling of a merchant."""
    return build_merchant_master(staged)


@_register_model(dim_merchants, core=False)
def int_merchants_snapshot(build: BuildSettings, merchants: DataFrame) -> None:
    """Carried: the versions of each merchant's category and risk."""
    snapshots.snapshot_merchants(build.warehouse, merchants, build.run_time)


@_register_model(stg_transactions_unified, core=False)
def daily_sketches(build: BuildSettings, staged: DataFrame) -> DataFrame:
    """Summaries from which the users and merchants of any period can be estimated."""
    return sketches.daily_sketches(staged)


@_register_model(dim_users, core=False)
def dim_locations(build: BuildSettings, users: DataFrame) -> DataFrame:
    """The places where users live."""
    return dimensions.build_location_dimension(users)


@_register_model(dim_users, fct_user_metrics, core=False)
def dim_user_segments(
    build: BuildSettings, users: DataFrame, months: DataFrame
) -> DataFrame:
    """Each user's latest behavioural labels."""
    return dimensions.build_user_segment_dimension(users, months)


@_register_model(dim_users, core=False)
def bridge_user_category(build: BuildSettings, users: DataFrame) -> DataFrame:
    """Users and the categories that they prefer."""
    return dimensions.build_user_category_bridge(users)


@_register_model(stg_transactions_unified, dim_users, core=False)
def spending_profiles(
    build: BuildSettings, staged: DataFrame, users: DataFrame
) -> DataFrame:
    """What the live enrichment looks up for each payment."""
    return dimensions.spending_profiles(staged, users)
