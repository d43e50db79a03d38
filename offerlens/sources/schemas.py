"""Declared schemas of the campaign inputs and of the tables the library writes.

Schemas are never inferred: JSON inference sorts struct fields by name and
CSV inference guesses types, either of which would silently change meaning.
"""

from pyspark.sql import types as T

PAYLOAD = T.StructType([
    T.StructField("offer id", T.StringType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("reward", T.DoubleType()),
])

PORTFOLIO = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("difficulty", T.IntegerType()),
    T.StructField("reward", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("channels", T.ArrayType(T.StringType())),
])

PROFILES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("became_member_on", T.IntegerType()),
    T.StructField("income", T.DoubleType()),
])

TRANSCRIPT = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("time", T.IntegerType()),
    T.StructField("value", PAYLOAD),
])

LATE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

FLAT_EVENTS = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("time", T.IntegerType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("rewarded", T.DoubleType()),
])

_LONG_COUNTS = [
    "transactions_num", "offers_received", "offers_viewed", "offers_completed",
    "bogo_received", "bogo_viewed", "bogo_completed",
    "discount_received", "discount_viewed", "discount_completed",
    "informational_received", "informational_viewed",
]

CUSTOMER_FEATURES = T.StructType(
    [T.StructField("person", T.StringType()),
     T.StructField("gender", T.StringType()),
     T.StructField("became_member_on", T.StringType()),
     T.StructField("age", T.DoubleType()),
     T.StructField("income", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in
       ["total_amount", "total_rewarded", "total_bogo", "total_discount"]]
    + [T.StructField(c, T.LongType()) for c in _LONG_COUNTS]
    + [T.StructField(c, T.DoubleType()) for c in
       ["avg_order_size", "avg_reward_size", "avg_bogo_size", "avg_discount_size",
        "offers_rr", "bogo_rr", "discount_rr", "informational_rr",
        "offers_cvr", "bogo_cvr", "discount_cvr"]]
)

OFFER_INSTANCES = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("occurrence", T.IntegerType()),
    T.StructField("offer_received_time", T.DoubleType()),
    T.StructField("offer_viewed_time", T.DoubleType()),
    T.StructField("offer_completed_time", T.DoubleType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("difficulty", T.IntegerType()),
    T.StructField("reward", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("channels", T.ArrayType(T.StringType())),
    T.StructField("offer_end_time", T.DoubleType()),
    T.StructField("viewed_binary", T.IntegerType()),
    T.StructField("viewed_on_time", T.IntegerType()),
    T.StructField("completed_binary", T.IntegerType()),
    T.StructField("completed_on_time", T.IntegerType()),
    T.StructField("completed_after_viewing", T.IntegerType()),
])

# The instance table as ;-separated text: the channel list travels as JSON text.
OFFER_INSTANCES_TEXT = T.StructType([
    f if f.name != "channels" else T.StructField("channels", T.StringType())
    for f in OFFER_INSTANCES.fields
])
