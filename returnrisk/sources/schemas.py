"""Declared schemas of the input tables.

Reading with a declared schema avoids inference passes and fails fast when a
file's types drift.
"""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("retailer_id", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_time", T.TimestampNTZType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("sale", T.StringType()),
        T.StructField("orig_transaction_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("retailer_id", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
    ]
)

MODEL_DATA = T.StructType(
    [
        T.StructField("retailer_id", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("return_fraud", T.IntegerType()),
        T.StructField("model_pred", T.DoubleType()),
        T.StructField("return_rate", T.DoubleType()),
        T.StructField("num_pur", T.DoubleType()),
        T.StructField("num_ret", T.DoubleType()),
        T.StructField("amt_ret", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

_TEXT_FEATURES = [
    "return_rate",
    "num_pur",
    "num_ret",
    "amt_ret",
    "amount",
    "num_true_ret",
    "return_to_purchase_ratio",
    "days_since_last_return",
    "item_repeat_return_ratio",
    "return_acceleration",
    "avg_return_amount",
    "high_value_return_flag",
]

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("retailer_id", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("return_time", T.TimestampNTZType()),
    ]
    + [T.StructField(name, T.StringType()) for name in _TEXT_FEATURES]
    + [T.StructField("return_fraud", T.StringType())]
)

PREDICTION_LOG = T.StructType(
    [
        T.StructField("retailer_id", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("return_fraud", T.BooleanType()),
        T.StructField("model_pred", T.BooleanType()),
        T.StructField("return_rate", T.DoubleType()),
        T.StructField("num_pur", T.DoubleType()),
        T.StructField("num_ret", T.DoubleType()),
        T.StructField("num_true_ret", T.DoubleType()),
        T.StructField("amt_ret", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("new_pred", T.BooleanType()),
    ]
)

SCHEMAS = {
    "transactions": TRANSACTIONS,
    "customers": CUSTOMERS,
    "model_data": MODEL_DATA,
    "score_requests": SCORE_REQUESTS,
    "prediction_log": PREDICTION_LOG,
}
