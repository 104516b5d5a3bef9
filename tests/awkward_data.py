"""A small dataset of edge cases: nulls, ties, boundary values, hot keys and unusual names.

All data is synthetic, including the deliberately corrupted lines and messages.
"""

from datetime import timedelta
from random import Random

from tests.building import (
    TRANSACTION_HEADER,
    USER_HEADER,
    at,
    message,
    payload,
    make_transaction,
    make_user,
)

USERS = (
    ["hot"] * 20
    + [f"u{i}" for i in range(30)]
    + ["U1", " u2 ", "", "stranger", None, None]
)
AMOUNTS = [
    "0",
    "-0.50",
    "100",
    "100.01",
    "1000",
    "1000.01",
    "-200.01",
    "3000",
    "640.25",
    "88888888888.88",
    None,
]
CURRENCIES = ["USD", "USD", "EUR", "JPY", "MXN", "CAD", "usd", " EUR", "", None]
MERCHANTS = [
    "Vargas & Banks",
    "MINI MARKET",
    "Café Zoë",
    "a|b",
    'The "Health" Hotel, Inc',
    "雲" * 900,
    "😀",
    "",
    None,
]
CATEGORIES = [
    "groceries",
    "utilities",
    "salary",
    "investment",
    "travel",
    "health",
    "gaming",
    "Rent",
    " ",
    "",
    None,
]
PLACEHOLDER_EMAILS = [" NONE@mail.example", "none@mail.example", " ", None]
# The first timestamp falls in New York's DST gap, the second in its DST overlap.
TRANSACTION_TIMES = [
    "2025-03-09 02:30",
    "2024-11-03 01:30:00.25",
    "1969-12-31 23:59:59.999999",
    "2023-12-31 23:59:59",
]
TRANSACTION_TIMES += [
    "2024-01-01",
    "2024-06-30 23:59:59",
    "2024-07-01",
    "2026-09-26 23:59:59",
    "2026-09-27",
    "2025-05-01",
]
LOAD_TIMES = [
    "2024-07-01",
    "2024-12-15 01:59:59.999999",
    "2024-12-15 02:00",
    "2025-04-15 02:00",
    "2025-11-01",
]
EXTRACT_TIMES = [
    "2024-06-04 02:00",
    "2024-07-01",
    "2024-11-03 01:30:00.25",
    "2025-03-09 02:30",
    "2025-06-01",
]
FILE_NAMES = ["transactions_2025_06.csv", "plain.csv", "a_b_c_d.csv", "_", ""]
LANDED_FILE_NAMES = [
    "transactions_2025_06.csv",
    "_hidden.csv",
    "a b+c%20[1]:*?.csv",
    "in/out.csv",
    "naïve.csv",
    "LOUD.CSV",
]


def _generate_transactions(rng: Random, count: int, tx_ids: list) -> list[dict]:
    def generate_timestamp():
        typical_time = at("2025-03-01") + timedelta(hours=rng.randrange(900))
        return rng.choice(
            [typical_time] * 6 + [at(rng.choice(TRANSACTION_TIMES))] * 3 + [None]
        )

    rows = [
        make_transaction(
            rng.choice(tx_ids),
            rng.choice(AMOUNTS + [f"{rng.uniform(1, 2000):.2f}"] * 20),
            user_id=rng.choice(USERS),
            currency=rng.choice(CURRENCIES),
            merchant=rng.choice(MERCHANTS + [f"Store {rng.randrange(150)}"] * 6),
            category=rng.choice(CATEGORIES),
            tx_timestamp=generate_timestamp(),
            source_file=rng.choice(FILE_NAMES),
            ingested_at=at(rng.choice(LOAD_TIMES)),
            airflow_ingested_at=at(rng.choice(LOAD_TIMES)),
        )
        for _ in range(count)
    ]
    reingested_rows = [
        row | {"airflow_ingested_at": at(rng.choice(LOAD_TIMES))} for row in rows[::5]
    ]
    return rows + rows[::7] + reingested_rows


def _generate_user(rng: Random, user_id: str | None) -> dict:
    user_rng = Random(user_id or 0)
    return make_user(
        user_id,
        first_name=user_rng.choice(["Ann", " ann ", "Bo", "", None]),
        last_name=user_rng.choice(["Lee", "LEE", "Ünal"]),
        email=user_rng.choice(
            [f"{user_rng.randrange(20)}@mail.example"] * 4 + PLACEHOLDER_EMAILS
        ),
        age=user_rng.choice([-3, 17, 24, 25, 34, 35, 44, 45, 54, 55, 64, 65, None]),
        income_bracket=user_rng.choice(["low", "high", None]),
        customer_tier=rng.choice(
            [user_rng.choice(["gold", "silver", "Gold", ""])] * 5 + [None]
        ),
        risk_profile=user_rng.choice(["moderate", "aggressive", None]),
        city=user_rng.choice(["Springfield", "springfield ", None]),
        state=user_rng.choice(["NY", "ny", "TX", "DC", "HI", "PR", None]),
        country=user_rng.choice(["USA", None]),
        registration_date=rng.choice(
            [at("2024-01-01")] * 8 + [at("2024-02-29 10:00:00.5"), None]
        ),
        preferred_categories=user_rng.choice(
            ["groceries, Travel ,,groceries", "health", "rent,salary", " , ", "", None]
        ),
        is_active=rng.choice([True] * 8 + [False, None]),
        source_system="registration",
        ingested_at=at(rng.choice(LOAD_TIMES)),
    )


def _generate_messages(rng: Random) -> list[dict]:
    start = at("2025-03-08 22:00")
    day = timedelta(days=1)
    epsilon = timedelta(microseconds=1)
    rows = []
    for offset in rng.sample(range(5000), 700):
        minutes = rng.choice([5 * rng.randrange(80)] * 5 + [rng.randrange(20000)])
        received_at = start + timedelta(minutes=minutes)
        delay = rng.choice(
            [timedelta(minutes=5 * rng.randrange(40))] * 12
            + [day, -day, day + epsilon, epsilon, -epsilon]
        )
        text = payload(
            rng.choice(
                ["retried"] * 4 + [f"t{rng.randrange(500, 1200)}"] * 12 + ["", None, 7]
            ),
            user_id=rng.choice(USERS),
            amount=rng.choice(
                [12.345, -0.005, 1000, 1000.01, "+7.5", 5e3, None] * 4
                + ["n/a", True, 1e16]
            ),
            currency=rng.choice(CURRENCIES),
            merchant=rng.choice(MERCHANTS * 3 + [{"name": "x"}]),
            category=rng.choice(CATEGORIES),
            timestamp=rng.choice(
                [received_at - delay] * 20 + ["2025-02-30", "", None, 5]
            ),
        )
        malformed = [None, "", text[:-1], f"[{text}]"]
        malformed += [
            text.replace("currency", "Currency"),
            text.replace("timestamp", "t"),
        ]
        rows.append(
            message(
                offset,
                rng.choice([text] * 50 + malformed),
                received_at,
                rng.randrange(3),
            )
        )
    return rows


def _generate_landed_lines(rng: Random) -> list[dict]:
    timestamps = [
        "2025-09-01",
        "2025-03-09T02:30:00.5+07:00",
        "2025-09-01 23:59:59Z",
        "",
        "NULL",
    ] * 3
    timestamps += [
        "2025-02-30",
        "2025-09-01Z",
        "2025-09-01T24:00:00",
        "2025-09-01T10:00",
        "2025-09-01 10:00:00.1234567",
    ]

    def generate_transaction_line() -> str:
        amount = rng.choice(
            ["1.005", "-1.005", "+3", '"12.5"', '""', "null"] * 3
            + [" 1", "1e3", ".5", "1" * 17]
        )
        valid_merchants = ['"a, ""b"""', " Zoë ", '"NULL"', "Null", "a\rb"]
        merchant = rng.choice(valid_merchants * 3 + ['"open', 'a"b', '"a"b', "a,b"])
        ids = f"t{rng.randrange(900)},{rng.choice(USERS) or ''}"
        return f"{ids},{amount},USD,{merchant},rent,{rng.choice(timestamps)}"

    def generate_user_line() -> str:
        age = rng.choice(["41", "-1", "+007", ""] * 3 + ["4.0", "2147483648"])
        is_active = rng.choice(["true", "FALSE", "null"] * 3 + ["yes", "1"])
        user_id = rng.choice(["stranger", "u1", "new", ""])
        return f'{user_id},Ann,Lee,,{age},low,gold,moderate,Salem,OR,USA,{rng.choice(timestamps)},"rent,health",{is_active},web'

    def generate_lines(header: str, make_line) -> list[str]:
        return [header] + [
            rng.choice([make_line()] * 20 + ["", header]) for _ in range(50)
        ]

    files = {
        name: generate_lines(TRANSACTION_HEADER, generate_transaction_line)
        for name in LANDED_FILE_NAMES
    }
    files["x_USER_Registrations.csv"] = generate_lines(
        "\ufeff" + USER_HEADER, generate_user_line
    )
    files["user_registrations.csv"] = [USER_HEADER]
    files["no_header.csv"] = generate_lines(
        "t1,ann,1,USD,Shop,rent,2025-09-01", generate_transaction_line
    )
    files["blank.csv"] = ["", "", ""]
    rows = [
        {"file_name": name, "line_no": 3 * i - 4, "line_text": line}
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    tx_ids = [f"t{i}" for i in range(700)] + ["copied"] * 250 + ["", "T1"]
    registered_ids = [
        user_id
        for user_id in dict.fromkeys(USERS)
        if user_id not in ("U1", " u2 ", "stranger")
    ] + ["idle"]
    stream_rows = _generate_transactions(rng, 600, tx_ids)
    sink_rows_by_id = {
        row["tx_id"]: row
        for row in stream_rows[::6] + _generate_transactions(rng, 80, tx_ids)
    }
    return {
        "raw_transactions_batch": _generate_transactions(
            rng, 900, tx_ids + [None] * 20
        ),
        "raw_transactions_stream": stream_rows,
        "transactions_sink": list(sink_rows_by_id.values()),
        "raw_user_registrations": [
            _generate_user(rng, user_id) for user_id in registered_ids * 3
        ],
        "user_extracts": [
            _generate_user(rng, user_id) | {"snapshot_at": at(snapshot_at)}
            for snapshot_at in EXTRACT_TIMES
            for user_id in rng.choices(registered_ids, k=60)
        ],
        "fraud_reviews": [
            {
                "review_id": review_id,
                "tx_id": rng.choice(tx_ids + ["unknown"]),
                "reviewed_at": at(rng.choice(LOAD_TIMES)),
                "is_fraud": rng.choice([False] * 5 + [True, None]),
            }
            for review_id in range(400)
        ],
        "topic_messages": _generate_messages(rng),
        "landing_lines": _generate_landed_lines(rng),
    }
