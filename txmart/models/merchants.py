"""Merchant master data: map each merchant name variant to a canonical name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower, regexp_replace, substring_index, trim

from txmart.functions import alias_columns
from txmart.operators.joins import lookup_join
from txmart.operators.projection import with_columns
from txmart.scratch import materialize


def match_name(merchant_col: str) -> Column:
    """Normalize a merchant name: lowercase it and strip any POS prefix, reference after ' * ' and branch number."""
    name = regexp_replace(trim(lower(merchant_col)), r"\Apos\|", "")
    return trim(regexp_replace(substring_index(name, " * ", 1), r" #[0-9]+\z", ""))


def build_merchant_master(transactions: DataFrame) -> DataFrame:
    """Return one row per name variant, with the merchant's canonical name and totals.

    The canonical name is the most frequent variant, with ties broken lexicographically. A chain that adds a
    reference to every payment has one variant per transaction, so the join to its totals is salted to handle skew.
    """
    counts = (
        transactions.where("merchant IS NOT NULL")
        .groupBy("merchant")
        .agg(*alias_columns(transaction_count="count(*)"))
    )
    variants = materialize(with_columns(counts, match_name=match_name("merchant")))
    master_records = variants.groupBy("match_name").agg(
        *alias_columns(
            master_name="min(struct(-transaction_count, merchant)).merchant",
            spelling_count="count(*)",
            master_transactions="sum(transaction_count)",
        )
    )
    return lookup_join(
        variants, master_records, ["match_name"], ["merchant"], "inner"
    ).select(
        "merchant",
        "match_name",
        "master_name",
        "transaction_count",
        "spelling_count",
        "master_transactions",
    )
