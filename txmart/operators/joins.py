"""Join helpers: salting for skewed keys and Bloom filtering for large history tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, ceil, col, expr, xxhash64

from txmart.schemas import INT, LONG, make_schema
from txmart.session import (
    estimate_size_bytes,
    can_broadcast,
    create_local_df,
    get_shuffle_partitions,
)

# A key is split into salt buckets no larger than the average rows per task divided by this number.
SALT_BUCKETS_PER_TASK = 8

# Maximum number of 64-bit words in a Bloom filter. Gives a 1% false positive rate at five million keys.
FILTER_WORDS = 2**20
# Minimum size ratio of history to keys at which the filter is worth building.
PREFILTER_MIN_SIZE_RATIO = 8

_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class Salting:
    """Salting plan for the key columns `on`. `slices` maps each skewed key's hash to its number of salt buckets."""

    on: Sequence[str]
    slices: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, on: Sequence[str]) -> "Salting":
        """Build a plan that salts keys larger than one bucket, or none if the key columns fit in a broadcast.

        There are fewer skewed keys than buckets, so their number is bounded by the cluster, not the data volume.
        """
        if can_broadcast(df.select(*on)):
            return cls(on, {})
        return cls.counted(df.groupBy(xxhash64(*on).alias("hash")).count(), on)

    @classmethod
    def counted(cls, counts: DataFrame, on: Sequence[str]) -> "Salting":
        """Build a plan from precomputed key counts, with columns `hash` (the key's `xxhash64`) and `count`."""
        row_fraction = col("count") / counts.select(F.sum("count")).scalar()
        num_buckets = ceil(
            row_fraction
            * get_shuffle_partitions(counts.sparkSession)
            * SALT_BUCKETS_PER_TASK
        )
        return cls(
            on,
            dict(
                counts.select("hash", num_buckets.alias("slices"))
                .where("slices > 1")
                .collect()
            ),
        )

    @property
    def key(self) -> list[str]:
        """The join key columns, including the salt if any key is skewed."""
        return [*self.on, _SALT_COLUMN] if self.slices else list(self.on)

    def spread(self, df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Assign rows to salt buckets by hashing the `salt_by` columns, which keeps task retries deterministic."""
        return self._salted(
            df, f"int(pmod(xxhash64({', '.join(salt_by)}), coalesce(_slices, 1)))"
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        return self._salted(df, "explode(sequence(0, coalesce(_slices, 1) - 1))")

    def join(
        self, many: DataFrame, few: DataFrame, salt_by: Sequence[str]
    ) -> DataFrame:
        """Inner join `many`, the skewed side this plan was built from, to `few`, which has few rows per key."""
        return (
            self.spread(many, salt_by)
            .join(self.repeat(few), self.key)
            .drop(_SALT_COLUMN)
        )

    def light(self, df: DataFrame) -> DataFrame:
        """Return the rows with non-skewed keys, repartitioned by key to avoid later shuffles."""
        return df.where(~xxhash64(*self.on).isin(list(self.slices))).repartition(
            *self.on
        )

    def heavy(self, df: DataFrame) -> DataFrame:
        """Return the rows with skewed keys, without repartitioning."""
        return df.where(xxhash64(*self.on).isin(list(self.slices)))

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if not self.slices:
            return df
        skewed_keys = create_local_df(
            df.sparkSession, self.slices.items(), make_schema(_hash=LONG, _slices=INT)
        )
        joined = df.join(
            broadcast(skewed_keys), xxhash64(*self.on) == col("_hash"), "left"
        )
        return joined.selectExpr(
            "* EXCEPT (_hash, _slices)", f"{salt_expr} AS {_SALT_COLUMN}"
        )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    where: str = "true",
    equals: str = "=",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with one or a few rows per key, avoiding task skew.

    If the dimension passes the size check, Spark broadcasts it. Otherwise keys are counted and skewed
    ones salted. `where` is an extra join condition, and `equals` may be "<=>" for null-safe equality.
    `count_in` optionally supplies a DataFrame with a similar key distribution to `facts` that is cheaper to scan.
    """
    if can_broadcast(dimension):
        return _join(facts, dimension, on, how, equals, where)
    salting = Salting.of(facts if count_in is None else count_in, on)
    joined = _join(
        salting.spread(facts, salt_by),
        salting.repeat(dimension),
        salting.key,
        how,
        equals,
        where,
    )
    return joined.drop(_SALT_COLUMN)


def _bloom_word_and_mask(hash_expr: str) -> tuple[Column, Column]:
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (32, 40, 48, 56)
    )
    return expr(f"pmod({hash_expr}, {FILTER_WORDS})"), expr(mask_expr)


def _key_hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def hash_keys(keys: DataFrame) -> DataFrame:
    """Hash each row to a 64-bit `digest`. Hashes are much cheaper to shuffle than keys, but may collide."""
    return keys.selectExpr(f"{_key_hash_expr(keys.columns)} AS digest")


def find_shared_key_hashes(keys: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the hashes of `keys` found in the same columns of `existing`. Collisions may add false positives."""
    return hash_keys(keys).join(
        hash_keys(existing.select(*keys.columns)), "digest", "left_semi"
    )


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter that splits rows into candidate matches and definite non-matches without shuffling them.

    Each key sets four bits of one word, so at most `FILTER_WORDS` rows are broadcast regardless of the
    number of keys. The `on` columns must have the same types on both sides. Rows with the same key are
    always classified together, so an exact operation on the candidates alone still gives an exact result.
    """

    on: Sequence[str]
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> "Sieve":
        """Build a Bloom filter from the rows of `keys`."""
        return cls.of_digests(keys, keys.columns, _key_hash_expr(keys.columns))

    @classmethod
    def of_digests(
        cls, key_hashes: DataFrame, on: Sequence[str], hash_expr: str = "digest"
    ) -> "Sieve":
        """Build a Bloom filter from hashes of the `on` columns, as returned by `hash_keys`."""
        word_index, mask = _bloom_word_and_mask(hash_expr)
        return cls(
            on,
            key_hashes.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            ),
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._sifted(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that the filter rules out."""
        return self._sifted(df, "left_anti")

    def _sifted(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(_key_hash_expr(self.on))
        all_bits_set = (word_index == col("_word")) & (
            mask.bitwiseAND(col("_bits")) == mask
        )
        return df.join(broadcast(self.words), all_bits_set, how)


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that `semi_join` would keep, plus any false positives, without shuffling `df`."""
    return Sieve.of(keys).suspects(df)


def prefilter_history(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most `history` rows that cannot match `keys`, if `history` is much larger than `keys`.

    An outer or anti join can't broadcast its left side, so it would shuffle the full history for every small
    increment. With a Bloom filter applied first, the full history is only scanned.
    """
    history_keys = history.select(*keys.columns)
    if can_broadcast(history) or estimate_size_bytes(
        history_keys
    ) < PREFILTER_MIN_SIZE_RATIO * estimate_size_bytes(keys):
        return history
    return apply_bloom_filter(history, keys)


def filter_new_keys(df: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the rows whose non-null key is not in `existing_keys`, which must be unique and have only key columns."""
    return _join(
        df,
        prefilter_history(existing_keys, df.select(*existing_keys.columns)),
        existing_keys.columns,
        "left_anti",
        "=",
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all of its columns, using null-safe equality."""
    return _join(df, keys, keys.columns, "left_semi", "<=>")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in `keys`, the complement of `semi_join`."""
    return _join(df, keys, keys.columns, "left_anti", "<=>")


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    equals: str,
    where: str = "true",
) -> DataFrame:
    """Join on identically named columns, keeping the left side's key columns in their original positions."""
    right_aliases = {name: f"_other_{name}" for name in on}
    condition = " AND ".join(
        [
            *(f"{name} {equals} {alias}" for name, alias in right_aliases.items()),
            f"({where})",
        ]
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())
