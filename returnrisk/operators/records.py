"""The prediction record: logged decisions, conformed and judged.

A logged prediction carries the item key, the label, the current model's
decision, a few features and, once a new model has decided, its decision.
Unrecorded fields take the record's defaults: false for flags, 0 for
numbers, and NULL for ``new_pred`` ("no new decision yet").
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.constants import COST_PER_FALSE_ALARM, GAIN_PER_CATCH
from returnrisk.functions.columns import count_where, ratio_or_null
from returnrisk.operators.evaluation import metric_columns, roc_auc

RECORD_FIELDS = (
    ("retailer_id", "string", None),
    ("transaction_id", "bigint", None),
    ("item_id", "bigint", None),
    ("return_fraud", "boolean", False),
    ("model_pred", "boolean", False),
    ("return_rate", "double", 0.0),
    ("num_pur", "double", 0.0),
    ("num_ret", "double", 0.0),
    ("num_true_ret", "double", 0.0),
    ("amt_ret", "double", 0.0),
    ("amount", "double", 0.0),
    ("new_pred", "boolean", None),
)
REQUIRED = ("retailer_id", "transaction_id", "item_id")


def conform_prediction_records(df: DataFrame) -> DataFrame:
    """The 12 record fields in order, unrecorded ones filled with defaults.

    The key is required; a missing key column stops the job.  Absent
    optional columns are added with their default.  Recorded values are
    never changed.
    """
    missing = [c for c in REQUIRED if c not in df.columns]
    if missing:
        raise ValueError(f"prediction records need columns: {', '.join(missing)}")
    cols = []
    for name, dtype, default in RECORD_FIELDS:
        c = F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)
        if default is not None:
            c = F.coalesce(c, F.lit(default).cast(dtype))
        cols.append(c.alias(name))
    return df.select(*cols)


def decision_in_force():
    """The new model's decision when present, else the current model's."""
    return F.coalesce(F.col("new_pred"), F.col("model_pred"))


def is_correct(records: DataFrame) -> DataFrame:
    """Whether the decision in force matches the label, per record."""
    return records.select(
        "retailer_id",
        "transaction_id",
        "item_id",
        (decision_in_force() == F.col("return_fraud")).alias("is_correct"),
    )


def true_return_rate(records: DataFrame) -> DataFrame:
    """True returns per purchase; NULL when purchases are 0, negatives divide."""
    return records.select(
        "retailer_id",
        "transaction_id",
        "item_id",
        ratio_or_null("num_true_ret", "num_pur").alias("true_return_rate"),
    )


def prediction_log_accuracy(records: DataFrame) -> DataFrame:
    """Share of correct decisions, split by which model's decision was in force."""
    source = F.when(F.col("new_pred").isNotNull(), "new_pred").otherwise("model_pred")
    judged = records.select(
        source.alias("source"), (decision_in_force() == F.col("return_fraud")).alias("ok")
    )
    return judged.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"),
        count_where(F.col("ok")).alias("correct"),
    ).select(
        "source",
        "records",
        "correct",
        (F.col("correct") / F.col("records")).alias("accuracy"),
    )


def logged_decisions(prediction_log: DataFrame) -> DataFrame:
    """One (model, label, decision) row per logged decision with a known label.

    Model 'model_pred' uses rows with a label and a current decision, model
    'new_pred' rows with a label and a new decision; repeats count.
    """
    label = F.col("return_fraud").cast("int")
    decision = F.explode(
        F.array(
            F.struct(F.lit("model_pred").alias("model"), F.col("model_pred").cast("int").alias("prediction")),
            F.struct(F.lit("new_pred").alias("model"), F.col("new_pred").cast("int").alias("prediction")),
        )
    )
    return (
        prediction_log.where(F.col("return_fraud").isNotNull())
        .select(label.alias("label"), decision.alias("d"))
        .select("label", "d.model", "d.prediction")
        .where(F.col("prediction").isNotNull())
    )


def compare_models(prediction_log: DataFrame) -> DataFrame:
    """One metrics row per logged model, 'model_pred' first.

    Columns: model, rows, accuracy, precision, recall, f1, roc_auc (of the
    0/1 decision used as a score).
    """
    return _logged_model_metrics(prediction_log).select(
        "model", "rows", "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def _logged_model_metrics(prediction_log: DataFrame) -> DataFrame:
    d = logged_decisions(prediction_log)
    counts = d.groupBy("model").agg(
        count_where((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        count_where((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
        count_where((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
        count_where((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"),
    )
    models = d.sparkSession.createDataFrame([("model_pred", 1), ("new_pred", 2)], "model string, _order int")
    filled = models.join(counts, "model", "left").fillna(0, ["tp", "fp", "fn", "tn"])
    auc = roc_auc(d, "label", "prediction", ["model"]).select("model", "roc_auc")
    return (
        filled.join(auc, "model", "left")
        .select(
            "model",
            "_order",
            (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"),
            *metric_columns(),
            "roc_auc",
            "tp",
            "fp",
        )
        .orderBy("_order")
    )


def cost_benefit(
    prediction_log: DataFrame,
    gain: float = GAIN_PER_CATCH,
    cost: float = COST_PER_FALSE_ALARM,
) -> DataFrame:
    """Dollar value of each model's decisions and the lift over 'model_pred'."""
    m = _logged_model_metrics(prediction_log).withColumn(
        "net", F.col("tp") * F.lit(float(gain)) - F.col("fp") * F.lit(float(cost))
    )
    # Exactly two rows, so a window over all of them is bounded.
    both = Window.partitionBy()

    def base(c: str):
        return F.max(F.when(F.col("model") == "model_pred", F.col(c))).over(both)

    m = m.select("*", base("net").alias("_bn"), base("f1").alias("_bf"), base("recall").alias("_br"))

    def lift(c: str, b: str):
        return F.when(F.col("model") == "model_pred", F.lit(0.0)).otherwise(
            ratio_or_null(F.col(c), F.col(b)) - 1
        )

    return (
        m.select(
            "model",
            F.col("tp").cast("bigint").alias("tp"),
            F.col("fp").cast("bigint").alias("fp"),
            "net",
            "f1",
            "recall",
            lift("net", "_bn").alias("net_lift"),
            lift("f1", "_bf").alias("f1_lift"),
            lift("recall", "_br").alias("recall_lift"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )
