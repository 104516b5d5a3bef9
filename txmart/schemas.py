"""Explicit schemas for all warehouse inputs. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
RATE = DecimalType(9, 2)


def make_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTION = make_schema(
    tx_id=TEXT,
    user_id=TEXT,
    amount=AMOUNT,
    currency=TEXT,
    merchant=TEXT,
    category=TEXT,
    tx_timestamp=TIME,
)
USER = make_schema(
    user_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    age=INT,
    income_bracket=TEXT,
    customer_tier=TEXT,
    risk_profile=TEXT,
    city=TEXT,
    state=TEXT,
    country=TEXT,
    registration_date=TIME,
    preferred_categories=TEXT,
    is_active=BOOLEAN,
    source_system=TEXT,
)
TRANSACTION_COLUMNS = tuple(TRANSACTION.names)
USER_COLUMNS = tuple(USER.names)
USER_ATTRIBUTES = USER_COLUMNS[1:]

MESSAGE_POSITION = make_schema(topic_partition=LONG, topic_offset=LONG)
MESSAGE = make_schema(
    MESSAGE_POSITION, received_at=TIME, message_key=TEXT, payload=TEXT
)
SINK = make_schema(TRANSACTION, ingested_at=TIME)
RAW_BATCH = make_schema(TRANSACTION, source_file=TEXT, ingested_at=TIME)
RAW_STREAM = make_schema(SINK, airflow_ingested_at=TIME)
COMPACTED_STREAM = make_schema(RAW_STREAM, first_copied_at=TIME, copy_count=LONG)
RAW_USERS = make_schema(USER, ingested_at=TIME)

DEAD_LETTER = make_schema(MESSAGE, status=TEXT)
CONSUMER_COUNTS = make_schema(
    batch=TEXT,
    topic_partition=LONG,
    received_hour=TIME,
    message_count=LONG,
    processed=LONG,
    attempted=LONG,
    written=LONG,
    skipped=LONG,
    errors=LONG,
)
LANDED_FILE = make_schema(file_name=TEXT, file_size=LONG, file_modified=LONG)
FILE_LOAD = make_schema(
    LANDED_FILE,
    checksum=TEXT,
    target_table=TEXT,
    status=TEXT,
    reason=TEXT,
    error_text=TEXT,
    rows_processed=LONG,
    rows_loaded=LONG,
    rows_rejected=LONG,
    first_rejected_line=LONG,
    ingested_at=TIME,
)
QUARANTINED_LINE = make_schema(
    file_name=TEXT,
    line_no=LONG,
    target_table=TEXT,
    reason=TEXT,
    line_text=TEXT,
    ingested_at=TIME,
)

INPUT_TABLES = {
    "topic_messages": MESSAGE,
    "landing_lines": make_schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "transactions_sink": SINK,
    "raw_transactions_batch": RAW_BATCH,
    "raw_transactions_stream": RAW_STREAM,
    "raw_user_registrations": RAW_USERS,
    "user_extracts": make_schema(RAW_USERS, snapshot_at=TIME),
    "fraud_reviews": make_schema(
        review_id=LONG, tx_id=TEXT, reviewed_at=TIME, is_fraud=BOOLEAN
    ),
}

# The load timestamp column of each raw table.
LOAD_TIME_COLUMNS = {
    "raw_transactions_batch": "ingested_at",
    "raw_transactions_stream": "airflow_ingested_at",
    "raw_user_registrations": "ingested_at",
}
RAW_TABLES = tuple(LOAD_TIME_COLUMNS)
RAW_TRANSACTION_TABLES = ("raw_transactions_batch", "raw_transactions_stream")
