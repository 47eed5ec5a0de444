"""Declared schemas of the raw inputs and of the tables this package builds."""

from pyspark.sql import types as T

LEVEL = T.StructType(
    [
        T.StructField("book", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("amount", T.StringType()),
    ]
)
LEVELS = T.ArrayType(LEVEL)

# The order-book payload as the exchange returns it.
PAYLOAD = T.StructType(
    [
        T.StructField("asks", LEVELS),
        T.StructField("bids", LEVELS),
        T.StructField("updated_at", T.StringType()),
        T.StructField("sequence", T.StringType()),
    ]
)

# A captured reply of the order-book endpoint.
BOOK_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("book", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# A landed snapshot with the time it landed.
BOOK_SNAPSHOTS = T.StructType(PAYLOAD.fields + [T.StructField("arrived_at", T.TimestampType())])

# Directory columns of the landing zone: the UTC capture hour.
LANDING_PARTITIONS = ["year", "month", "day", "hour"]
LANDED_RECORDS = T.StructType(
    PAYLOAD.fields + [T.StructField(name, T.StringType()) for name in LANDING_PARTITIONS]
)

SPREAD_REPORT = T.StructType(
    [
        T.StructField("orderbook_timestamp", T.TimestampType()),
        T.StructField("book", T.StringType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("spread", T.DoubleType()),
    ]
)
REPORT_PARTITIONS = ["report_date", "slot"]
SPREAD_REPORT_SLOTS = T.StructType(
    SPREAD_REPORT.fields
    + [T.StructField("report_date", T.DateType()), T.StructField("slot", T.StringType())]
)

# The threshold check of one published slot, with the threshold it used.
SLOT_CHECKS = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("slot", T.StringType()),
        T.StructField("rows_over_limit", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

SPREAD_CHECK = T.StructType(
    [T.StructField("passed", T.BooleanType()), T.StructField("rows_over_limit", T.LongType())]
)

DEPOSITS = T.StructType(
    [
        T.StructField("deposit_id", T.LongType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tx_status", T.StringType()),
    ]
)
WITHDRAWALS = T.StructType(
    [
        T.StructField("withdrawal_id", T.LongType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("interface", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tx_status", T.StringType()),
    ]
)
APP_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
    ]
)
USER_IDS = T.StructType([T.StructField("user_id", T.StringType())])

TRANSACTIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("interface", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tx_status", T.StringType()),
    ]
)

FCT_TRANSACTIONS_SUMMARY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("deposit_amt", T.DoubleType()),
        T.StructField("withdrawal_amt", T.DoubleType()),
        T.StructField("deposit_tx", T.LongType()),
        T.StructField("withdrawal_tx", T.LongType()),
        T.StructField("total_tx", T.LongType()),
    ]
)
FCT_LOGINS_SUMMARY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("login_events", T.LongType()),
    ]
)
DIM_USERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("latest_deposit_ts", T.DateType()),
        T.StructField("latest_withdrawal_ts", T.DateType()),
        T.StructField("latest_login_ts", T.DateType()),
    ]
)

# What one day contributes to the user dimension, per user.
DAILY_USER_ACTIVITY = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("user_id", T.StringType())] + DIM_USERS.fields[1:]
)

# The record of days merged into the stored dimension.
MERGED_DAYS = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("merged_at", T.TimestampType())]
)

# Raw exports by name, as the warehouse reads them.
EXPORTS = {
    "deposits": DEPOSITS,
    "withdrawals": WITHDRAWALS,
    "app_events": APP_EVENTS,
    "user_ids": USER_IDS,
}
