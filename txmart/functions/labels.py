"""Column expressions for the business rules in `txmart.rules`. Null inputs get each rule's default value."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from txmart import rules
from txmart.functions import to_sql_literals
from txmart.schemas import RATE


def first_match(cases: Mapping[str, str], default: str | None = None) -> Column:
    """Return the first label whose condition is true, or the default if none is."""
    branches = " ".join(
        f"WHEN {condition} THEN {to_sql_literals(label)}"
        for label, condition in cases.items()
    )
    return expr(
        f"CASE {branches} ELSE {'NULL' if default is None else to_sql_literals(default)} END"
    )


def _label_by_membership(
    column: str, members_by_label: Mapping[str, Iterable[str]], default: str
) -> Column:
    return first_match(
        {
            label: f"{column} IN ({to_sql_literals(*members)})"
            for label, members in members_by_label.items()
        },
        default,
    )


def _label_by_threshold(
    column: str, thresholds: Mapping[str, int], default: str
) -> Column:
    return first_match(
        {label: f"{column} > {threshold}" for label, threshold in thresholds.items()},
        default,
    )


def age_group(age: str) -> Column:
    """Map an age to its age band."""
    return first_match(
        {
            band: f"{age} < {upper_bound}"
            for band, upper_bound in rules.AGE_BANDS.items()
        },
        rules.OLDEST_AGE_BAND,
    )


def region(state: str) -> Column:
    """Map a two-letter state code to its region."""
    return _label_by_membership(state, rules.REGIONS, "Other")


def transaction_tier(amount: str) -> Column:
    """Map an amount to its value tier, regardless of currency."""
    return _label_by_threshold(amount, rules.VALUE_TIERS, rules.LOWEST_VALUE_TIER)


def value_category(tier: str) -> Column:
    """Map a value tier to the label used in the daily fact table."""
    return _label_by_membership(tier, rules.VALUE_CATEGORIES, "basic")


def spending_pattern(avg_amount: str) -> Column:
    """Classify a user's average transaction amount in a month."""
    return _label_by_threshold(avg_amount, rules.SPENDING_PATTERNS, "low_spender")


def frequency_pattern(count: str) -> Column:
    """Classify a user's monthly transaction count."""
    return _label_by_threshold(count, rules.FREQUENCY_PATTERNS, "occasional")


def risk_indicator(count: str, avg_amount: str) -> Column:
    """Classify a user's monthly risk. Both the count and the average amount must exceed a level's thresholds."""
    thresholds = rules.RISK_INDICATORS.items()
    cases = {
        label: f"{count} > {count_limit} AND {avg_amount} > {amount_limit}"
        for label, (count_limit, amount_limit) in thresholds
    }
    return first_match(cases, "low_risk")


def business_type(merchant: str) -> Column:
    """Infer the business type from keywords in a merchant's name. Keywords also match inside other words."""
    type_keywords = rules.BUSINESS_TYPES.items()
    return first_match(
        {
            label: f"lower({merchant}) RLIKE {to_sql_literals('|'.join(keywords))}"
            for label, keywords in type_keywords
        },
        "other",
    )


def risk_rating(merchant_type: str, category: str) -> Column:
    """Rate a merchant's risk from its business type and category."""
    is_low_risk_retail = f"{merchant_type} = 'retail' AND {category} IN ({to_sql_literals(*rules.LOW_RISK_RETAIL_CATEGORIES)})"
    return first_match(
        {
            "low": f"{merchant_type} IN ({to_sql_literals(*rules.LOW_RISK_BUSINESS_TYPES)}) OR {is_low_risk_retail}"
        },
        "medium",
    )


def category_group(category: str) -> Column:
    """Map a category to its category group."""
    return _label_by_membership(category, rules.CATEGORY_GROUPS, "other")


def business_unit(group: str) -> Column:
    """Map a category group to the business unit that owns it."""
    return _label_by_membership(
        group, rules.BUSINESS_UNITS, rules.DEFAULT_BUSINESS_UNIT
    )


def category_type(category: str) -> Column:
    """Classify a category as income or expense."""
    return _label_by_membership(
        category, {"income": rules.CATEGORY_GROUPS["income"]}, "expense"
    )


def currency_type(currency: str) -> Column:
    """Classify a currency as major, emerging or other."""
    return _label_by_membership(currency, rules.CURRENCY_TYPES, "other")


def currency_region(currency: str) -> Column:
    """Map a currency to its geographic region."""
    return _label_by_membership(currency, rules.CURRENCY_REGIONS, "Other")


def exchange_rate(currency: str) -> Column:
    """Return the exchange rate in currency units per US dollar."""
    branches = " ".join(
        f"WHEN {to_sql_literals(code)} THEN {rate}"
        for code, rate in rules.EXCHANGE_RATES.items()
    )
    return expr(
        f"cast(CASE {currency} {branches} ELSE {rules.DEFAULT_EXCHANGE_RATE} END AS {RATE.simpleString()})"
    )
