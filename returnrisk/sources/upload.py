"""Parsing uploaded return feature rows sent as text.

Each of the twelve feature texts is trimmed of ASCII white space.  Empty
text or a missing-value token (nan, na, n/a, null, none, any case) means
NULL.  Anything else must be a plain ASCII decimal: optional sign, digits
with an optional point and fraction, an optional exponent, and a finite
value; it becomes the nearest double.  Thousands separators, currency
signs, ``inf``, hexadecimal and non-ASCII digits or minus signs reject the
row.  The label must be NULL, '0' or '1'.

The parse is a projection of built-in expressions (regex match and cast),
so it runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.constants import FEATURES

_MISSING_TOKENS = ("", "nan", "na", "n/a", "null", "none")
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EDGE_SPACE = r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$"

PASSTHROUGH = ("request_id", "received_at", "transaction_id", "item_id", "return_time")
PARSED_COLUMNS = (
    "request_id",
    "received_at",
    "retailer_id",
    "transaction_id",
    "item_id",
    "return_time",
    *FEATURES,
    "return_fraud",
)


def _trimmed(raw: Column) -> Column:
    return F.regexp_replace(raw, _EDGE_SPACE, "")


def parse_number(raw: Column) -> tuple[Column, Column]:
    """(value, ok): the parsed double, and whether the text is acceptable."""
    t = _trimmed(raw)
    missing = raw.isNull() | F.lower(t).isin(*_MISSING_TOKENS)
    value = t.try_cast("double")
    finite = value.isNotNull() & (F.abs(value) != F.lit(float("inf")))
    ok = missing | (t.rlike(_DECIMAL) & finite)
    return F.when(~missing & ok, value), ok


def parse_label(raw: Column) -> tuple[Column, Column]:
    t = _trimmed(raw)
    ok = raw.isNull() | t.isin("0", "1")
    return F.when(raw.isNotNull() & ok, t.cast("int")), ok


def parse_requests(requests: DataFrame) -> DataFrame:
    """All requests with parsed columns, plus ``_field``/``_raw`` of the first failure.

    ``_field`` is NULL for accepted rows.  Follows table order: the twelve
    features in model order, then the label.
    """
    parsed, failures = {}, []
    for name in FEATURES:
        value, ok = parse_number(F.col(name))
        parsed[name] = value
        failures.append((name, ok))
    label, label_ok = parse_label(F.col("return_fraud"))
    parsed["return_fraud"] = label
    failures.append(("return_fraud", label_ok))

    first_field = F.lit(None).cast("string")
    for name, ok in reversed(failures):
        first_field = F.when(~ok, F.lit(name)).otherwise(first_field)
    raw_of = F.lit(None).cast("string")
    for name, ok in reversed(failures):
        raw_of = F.when(~ok, F.col(name)).otherwise(raw_of)

    return requests.select(
        "request_id",
        "received_at",
        F.upper(_trimmed(F.col("retailer_id"))).alias("retailer_id"),
        "transaction_id",
        "item_id",
        "return_time",
        *[parsed[n].alias(n) for n in FEATURES],
        parsed["return_fraud"].alias("return_fraud"),
        first_field.alias("_field"),
        raw_of.alias("_raw"),
    )


def accepted_requests(parsed: DataFrame) -> DataFrame:
    """Parsed rows that passed every rule."""
    return parsed.where(F.col("_field").isNull()).select(*PARSED_COLUMNS)


def rejected_requests(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: request_id, received_at, failing field, raw text, reason."""
    return parsed.where(F.col("_field").isNotNull()).select(
        "request_id",
        "received_at",
        F.col("_field").alias("field"),
        F.col("_raw").alias("raw_value"),
        F.when(F.col("_field") == "return_fraud", "bad_label").otherwise("not_a_number").alias("reason"),
    )


def read_score_upload(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) requests, repeated deliveries collapsed by request_id.

    Copies of one request are identical, so keeping one row per request_id
    loses nothing; the de-duplication is a partial aggregate on the id.
    """
    parsed = parse_requests(requests).dropDuplicates(["request_id"])
    return accepted_requests(parsed), rejected_requests(parsed)
