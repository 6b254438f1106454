"""Column lists and schemas shared by every job."""

from pyspark.sql import types as T

# The seven columns a topic source returns, in the source's order.
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

# Columns of the raw table and of the archive.
RAW_COLUMNS = ["recordId", *MESSAGE_COLUMNS, "value_str", "ingestTime"]

# Columns a change feed adds to the raw columns.
CHANGE_META = ["_change_type", "_commit_version", "_commit_timestamp"]
CHANGE_COLUMNS = [*RAW_COLUMNS, *CHANGE_META]

# Change types of a change feed.
INSERT = "insert"
DELETE = "delete"
UPDATE_PRE = "update_preimage"
UPDATE_POST = "update_postimage"
TRUNCATE = "truncate"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [T.StructField("recordId", T.StringType())]
    + list(MESSAGE_SCHEMA.fields)
    + [T.StructField("value_str", T.StringType()), T.StructField("ingestTime", T.TimestampType())]
)

CHANGE_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [
        T.StructField("_change_type", T.StringType()),
        T.StructField("_commit_version", T.LongType()),
        T.StructField("_commit_timestamp", T.TimestampType()),
    ]
)

PREFERENCES_TYPE = T.StructType(
    [T.StructField("language", T.StringType()), T.StructField("notifications", T.StringType())]
)

SOURCE_TYPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("ingestTime", T.TimestampType()),
    ]
)

SEQUENCE_TYPE = T.StructType(
    [T.StructField("timestamp", T.TimestampType()), T.StructField("_commit_timestamp", T.TimestampType())]
)

# The eight payload fields of a profile message, in the order of the parsed output.
PROFILE_FIELDS = [
    "user_id",
    "first_name",
    "last_name",
    "email",
    "registration_date",
    "last_login",
    "subscription_level",
    "preferences",
]

# Columns of the current-state and history tables, in table order.
PROFILE_COLUMNS = [
    "user_id",
    "email",
    "first_name",
    "last_name",
    "last_login",
    "registration_date",
    "preferences",
    "subscription_level",
    "source",
]
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("last_login", T.TimestampType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("preferences", PREFERENCES_TYPE),
        T.StructField("subscription_level", T.StringType()),
        T.StructField("source", SOURCE_TYPE),
    ]
)
HISTORY_COLUMNS = [*PROFILE_COLUMNS, "__START_AT", "__END_AT"]

# Columns of the quarantine table, in table order.
QUARANTINE_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
    "ingestTime",
    "source",
    "email",
    "first_name",
    "last_name",
    "last_login",
    "registration_date",
    "preferences",
    "subscription_level",
    "user_id",
    "profiles_cdf_change_type",
    "profiles_cdf_commit_version",
    "profiles_cdf_commit_timestamp",
]
