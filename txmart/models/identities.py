"""Identity resolution: group accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count

from txmart.functions.keys import match_text
from txmart.operators.graph import find_connected_components
from txmart.operators.joins import lookup_join
from txmart.scratch import materialize

# Two accounts are linked if they match on every column of any of these keys.
MATCH_KEYS = (("email",), ("first_name", "last_name", "city", "state"))


def resolve_identities(users: DataFrame) -> DataFrame:
    """Return each account with its person_id (the smallest linked user_id) and that person's account count.

    Each account is linked only to the smallest user_id per shared identifier. This keeps the edge count linear
    rather than quadratic, even when a million accounts share a placeholder address.
    """
    identifiers = array(*[array(*map(match_text, columns)) for columns in MATCH_KEYS])
    accounts = materialize(users.select("user_id", identifiers.alias("identifiers")))
    user_identifiers = accounts.selectExpr(
        "user_id", "explode(identifiers) AS identifier"
    )
    user_identifiers = user_identifiers.where("forall(identifier, part -> part <> '')")
    identifier_groups = user_identifiers.groupBy("identifier").agg(
        F.min("user_id").alias("parent"), count("*").alias("holders")
    )
    edges = lookup_join(
        user_identifiers,
        identifier_groups.where("holders > 1"),
        ["identifier"],
        ["user_id"],
        "inner",
    )
    components = find_connected_components(
        edges.selectExpr("user_id AS child", "parent")
    ).toDF("user_id", "person_id")

    resolved = accounts.join(components, "user_id", "left").selectExpr(
        "user_id", "coalesce(person_id, user_id) AS person_id"
    )
    linked_counts = components.groupBy("person_id").agg(
        count("*").alias("further_accounts")
    )
    joined = lookup_join(
        resolved, linked_counts, ["person_id"], ["user_id"], count_in=components
    )
    return joined.selectExpr(
        "user_id", "person_id", "1 + coalesce(further_accounts, 0) AS account_count"
    )
