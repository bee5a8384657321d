"""Return-fraud analytics on Spark.

Builds customer-history features from a purchase/return ledger, trains and
compares class-weighted classifiers against an incumbent score, and scores
tables or streams of return requests.  Every job is a plain
``DataFrame -> DataFrame`` function built from the DataFrame, Spark ML and
Structured Streaming APIs.
"""

from returnrisk.constants import FEATURES, KEY, MODEL_INPUTS

__all__ = ["FEATURES", "KEY", "MODEL_INPUTS"]
