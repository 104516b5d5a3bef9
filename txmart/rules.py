"""Business rule constants. Rules with multiple cases are evaluated in order, and the first match applies."""

from datetime import date, timedelta
from decimal import Decimal

# source_system values for the two transaction ingestion channels.
BATCH_SOURCE = "batch_csv"
STREAM_SOURCE = "streaming_kafka"

# Landing files: supported extensions, the marker that identifies user files, and tokens parsed as null.
CSV_SUFFIX = ".csv"
STATEMENT_SUFFIX = ".pdf"
USER_FILE_MARKER = "user_registrations"
NULL_TOKENS = ("", "NULL", "null")

# Age bands and their exclusive upper bounds.
AGE_BANDS = {"18-24": 25, "25-34": 35, "35-44": 45, "45-54": 55, "55-64": 65}
OLDEST_AGE_BAND = "65+"

# US regions and their states. TX and the territories are unmapped and default to "Other".
REGIONS = {
    "Northeast": "ME NH VT MA RI CT NY NJ PA".split(),
    "Midwest": "OH IN IL MI WI MN IA MO ND SD NE KS".split(),
    "South": "DE MD DC VA WV NC SC GA FL KY TN AL MS AR LA OK".split(),
    "West": "MT ID WY CO NM AZ UT NV WA OR CA AK HI".split(),
}

# Value tiers, their exclusive lower bounds on amount, and their labels in the daily fact table.
VALUE_TIERS = {"high_value": 1000, "medium_value": 100}
LOWEST_VALUE_TIER = "low_value"
VALUE_CATEGORIES = {"premium": ["high_value"], "standard": ["medium_value"]}

# Monthly user labels and their exclusive lower bounds on average amount, transaction count, or both.
SPENDING_PATTERNS = {"high_spender": 1000, "medium_spender": 100}
FREQUENCY_PATTERNS = {"frequent": 50, "regular": 20}
RISK_INDICATORS = {"high_risk": (100, 500), "medium_risk": (50, 200)}

# Business types and the merchant name keywords that identify them.
BUSINESS_TYPES = {
    "financial": ["bank", "credit"],
    "retail": ["store", "market"],
    "food_service": ["restaurant", "cafe"],
    "automotive": ["gas", "fuel"],
    "hospitality": ["hotel", "travel"],
    "healthcare": ["medical", "health"],
}
LOW_RISK_BUSINESS_TYPES = ["financial", "healthcare"]
LOW_RISK_RETAIL_CATEGORIES = ["groceries", "utilities"]
MERCHANT_LOCATION = {
    "location_city": "Unknown",
    "location_state": "Unknown",
    "location_country": "USA",
}

# Category groups, their categories, and the business unit that owns each group.
CATEGORY_GROUPS = {
    "essential": ["groceries", "utilities", "rent"],
    "discretionary": ["entertainment", "travel", "shopping"],
    "income": ["salary", "investment"],
    "lifestyle": ["transport", "health"],
}
BUSINESS_UNITS = {
    "operations": ["essential"],
    "marketing": ["discretionary"],
    "finance": ["income"],
    "hr": ["lifestyle"],
}
DEFAULT_BUSINESS_UNIT = "general"
ALL_BUSINESS_UNITS = (*BUSINESS_UNITS, DEFAULT_BUSINESS_UNIT)

# Currencies by type and region, and their fixed exchange rates in units per US dollar.
CURRENCY_TYPES = {
    "major": ["USD", "EUR", "GBP", "JPY", "CHF", "CAD", "AUD"],
    "emerging": ["CNY", "INR", "BRL", "MXN"],
}
CURRENCY_REGIONS = {
    "North America": ["USD", "MXN"],
    "Europe": ["EUR", "GBP"],
    "Asia": ["JPY", "CNY", "INR"],
    "South America": ["BRL"],
}
EXCHANGE_RATES = {
    "USD": Decimal("1"),
    "EUR": Decimal("0.85"),
    "GBP": Decimal("0.73"),
    "JPY": Decimal("110"),
    "CNY": Decimal("6.45"),
    "INR": Decimal("74.5"),
    "BRL": Decimal("5.2"),
    "MXN": Decimal("20"),
}
DEFAULT_EXCHANGE_RATE = Decimal("1")

# The business calendar.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_DAYS = 1000
CALENDAR_END = CALENDAR_START + timedelta(days=CALENDAR_DAYS - 1)
HOLIDAYS = (date(2024, 1, 1), date(2024, 7, 4), date(2024, 12, 25))
FISCAL_YEAR_START_MONTH = 7

# Transaction accuracy checks: the valid amount range per channel and the accepted categories.
AMOUNT_RANGES = {BATCH_SOURCE: (-200, 2000), STREAM_SOURCE: (-500, 3000)}
KNOWN_CATEGORIES = """
    groceries rent salary entertainment utilities transport health shopping travel investment dining education
    online_shopping food_delivery ride_sharing streaming_services gaming social_media mobile_apps
    digital_subscriptions crypto_trading peer_to_peer micro_transactions instant_transfers
""".split()

# Service level objectives: data freshness per channel and the maximum rate of invalid records.
FRESHNESS_SLOS = {
    BATCH_SOURCE: timedelta(hours=24),
    STREAM_SOURCE: timedelta(minutes=5),
}
ERROR_RATE_SLO = 0.005

# Streaming monitors: the allowed difference between event time and arrival time, the payment
# count and window for velocity alerts, and the inactivity gap that closes a session.
TIMELINESS_TOLERANCE = timedelta(hours=24)
VELOCITY_LIMIT = 4
VELOCITY_WINDOW = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=30)
