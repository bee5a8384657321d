"""Jobs that watch customers, scores and models over time, as functions of (spark, data_dir)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.constants import DECISION_THRESHOLD, FEATURES, KEY, LABEL
from returnrisk.functions.columns import nan_to_null
from returnrisk.operators import backtest, customers, drift, linked_accounts, receiptless, review_budget
from returnrisk.operators.evaluation import decide
from returnrisk.operators.features import avg_return_amount, high_value_flag, return_to_purchase_ratio
from returnrisk.operators.history import history_for_all_returns, trailing_base_features
from returnrisk.operators.ledger import return_rows
from returnrisk.operators.preparation import stratified_split
from returnrisk.operators.scoring import score
from returnrisk.plans import queries as q
from returnrisk.plans.saved_table import saved_features
from returnrisk.sources.tables import MissingSourceError, read_table

log = logging.getLogger("returnrisk")
REVIEW_BUDGET = 5


def customer_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every returning customer bought, returned and was suspected of."""
    tables = (read_table(spark, data_dir, t) for t in ("transactions", "customers", "model_data"))
    return customers.customer_return_profile(*tables)


def threshold_for_budget(spark: SparkSession, data_dir: str, budget: int = REVIEW_BUDGET) -> DataFrame:
    """The lowest threshold at which no day flags more returns than can be reviewed."""
    returns = return_rows(read_table(spark, data_dir, "transactions"))
    return review_budget.threshold_for_budget(read_table(spark, data_dir, "model_data"), returns, budget)


def reconcile_upstream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the precomputed customer features agree with those of the ledger."""
    ledger = trailing_base_features(read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "customers"))
    return drift.reconcile_features(read_table(spark, data_dir, "model_data"), ledger)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retailer: fraud probabilities of uploaded requests against those of the rows the model was trained on."""
    bundle = q.trained_bundle(spark, data_dir)
    labelled = q.features_of(spark, data_dir, materialize=True).withColumn("label", F.col(LABEL))
    train = score(stratified_split(labelled).where("split = 'train'"), bundle)
    code = F.upper(F.trim("retailer_id")).alias("retailer_id")
    sides = (df.select(code, "fraud_probability") for df in (train, q._score_upload_rows(spark, data_dir, bundle)))
    return drift.score_drift(*sides).select(
        "retailer_id", F.col("expected_rows").alias("training_rows"), F.col("actual_rows").alias("uploaded_rows"),
        F.col("expected_bins").alias("training_bins"), F.col("actual_bins").alias("uploaded_bins"), "psi",
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str, **forest_options) -> DataFrame:
    """The forest and the incumbent on each year, the forest trained on the years before; uses the saved feature table if there is one."""
    try:
        features = saved_features(spark, data_dir)
    except MissingSourceError:
        log.info("no saved feature table; computing one")
        features = q.features_of(spark, data_dir)
    returns = return_rows(read_table(spark, data_dir, "transactions"))
    return backtest.walk_forward_backtest(backtest.dated_features(features, returns).checkpoint(), **forest_options)


def score_ledger_returns(spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Score every returned item of the ledger with the saved model; all features come from the ledger."""
    bundle = q.trained_bundle(spark, data_dir)
    ledger, bridge = read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "customers")
    # An item is returned once per transaction, so copies of its row share one amount.
    amounts = ledger.where("sale = 'N'").groupBy(*KEY).agg(-F.max(nan_to_null("amount")))
    rows = return_rows(ledger).select(*KEY, "return_time").join(amounts.toDF(*KEY, "amount"), list(KEY), "left")
    history = history_for_all_returns(ledger, bridge).drop("days_since_latest_return")
    rows = rows.join(trailing_base_features(ledger, bridge), list(KEY), "left").join(history, list(KEY), "left")
    rows = rows.withColumns({
        "return_to_purchase_ratio": return_to_purchase_ratio(F.col("num_true_ret"), F.col("num_pur")),
        "avg_return_amount": avg_return_amount(F.col("amt_ret"), F.col("num_true_ret")),
        "high_value_return_flag": high_value_flag(F.col("amount"), bundle.cutoff),
    })
    scored = score(rows.select(*KEY, "return_time", *FEATURES), bundle)
    return scored.withColumn("fraud_prediction", decide(F.col("fraud_probability"), threshold))


def match_receiptless_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely purchase behind each return made without a receipt."""
    return receiptless.match_receiptless_returns(read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "customers"))


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that share transactions, with what their whole group returned."""
    tables = (read_table(spark, data_dir, t) for t in ("transactions", "customers", "model_data"))
    return linked_accounts.linked_customers(*tables)
