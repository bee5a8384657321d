"""Every job as a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the input tables as Parquet
(``transactions``, ``customers``, ``model_data``, ``score_requests``,
``prediction_log``).  Jobs that persist output write it under the session's
shared checkpoint folder (see :mod:`returnrisk.sources.storage`).
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.constants import DECISION_THRESHOLD, KEY, LABEL, MODEL_INPUTS
from returnrisk.functions.columns import side_by_side
from returnrisk.operators import evaluation as ev
from returnrisk.operators import history as hist
from returnrisk.operators import ledger as lg
from returnrisk.operators import preparation as prep
from returnrisk.operators import profiling as prof
from returnrisk.operators import records as rec
from returnrisk.operators import scoring as sc
from returnrisk.operators import training as tr
from returnrisk.operators.features import feature_table, high_value_flag, high_value_threshold as hv_threshold
from returnrisk.sources import storage, upload
from returnrisk.sources.bundle import Bundle, load_bundle, save_bundle, scoring_model
from returnrisk.sources.schemas import SCHEMAS
from returnrisk.sources.tables import MissingSourceError, read_table, stored_columns
from returnrisk.streaming import requests as streams

log = logging.getLogger("returnrisk")


def _t(spark, data_dir, name, source_type="parquet"):
    return read_table(spark, data_dir, name, source_type)


def _digest(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


# ---------------------------------------------------------------- ledger


def return_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.return_rows(_t(spark, data_dir, "transactions"))


def purchase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.purchase_times(_t(spark, data_dir, "transactions"))


def return_purchase_links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "transactions")
    return lg.return_purchase_links(lg.return_rows(t), lg.purchase_times(t)).select(
        *KEY, "orig_transaction_id", "purchase_found", "purchase_time"
    )


def quick_voids(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.quick_voids(_t(spark, data_dir, "transactions"))


def returns_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.returns_with_customer(_t(spark, data_dir, "transactions"), _t(spark, data_dir, "customers"))


def ledger_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.ledger_integrity_checks(_t(spark, data_dir, "transactions"), _t(spark, data_dir, "customers"))


def model_data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, "transactions")
    return prof.model_data_coverage(_t(spark, data_dir, "model_data"), lg.return_rows(t))


# ---------------------------------------------------------------- history


def _history(spark, data_dir, column) -> DataFrame:
    t, c = _t(spark, data_dir, "transactions"), _t(spark, data_dir, "customers")
    return hist.history_for_all_returns(t, c, columns=[column])


def num_true_ret(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "num_true_ret")


def days_since_last_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "days_since_last_return")


def days_since_latest_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "days_since_latest_return")


def item_repeat_return_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "item_repeat_return_ratio")


def return_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "return_acceleration")


def num_true_ret_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.num_true_ret_inclusive(_t(spark, data_dir, "transactions"), _t(spark, data_dir, "customers"))


def trailing_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.trailing_base_features(_t(spark, data_dir, "transactions"), _t(spark, data_dir, "customers"))


# ---------------------------------------------------------------- features


def _one_row(spark, n, cutoff) -> DataFrame:
    return spark.createDataFrame([(int(n), None if cutoff is None else float(cutoff))], "n bigint, cutoff double")


def high_value_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_row(spark, *hv_threshold(_t(spark, data_dir, "model_data")))


def high_value_threshold_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_row(spark, *hv_threshold(_t(spark, data_dir, "model_data"), by_magnitude=True))


def approx_high_value_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_row(spark, *hv_threshold(_t(spark, data_dir, "model_data"), approximate=True))


def high_value_return_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _t(spark, data_dir, "model_data")
    _, cutoff = hv_threshold(m)
    return m.select(*KEY, "amount", high_value_flag(F.col("amount"), cutoff).alias("high_value_return_flag"))


def features_of(spark: SparkSession, data_dir: str, source_type: str = "parquet", materialize: bool = False):
    """The feature table, computed (not written as model_data_new).

    With ``materialize`` it is checkpointed to the shared folder first, for
    jobs that scan it several times.
    """
    f = feature_table(
        _t(spark, data_dir, "transactions", source_type),
        _t(spark, data_dir, "customers", source_type),
        _t(spark, data_dir, "model_data", source_type),
    )
    return f.checkpoint(eager=True) if materialize else f


def feature_table_path(spark: SparkSession, data_dir: str) -> str:
    return storage.work_path(spark, "tables", _digest(data_dir), "model_data_new")


def return_to_purchase_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(spark, data_dir).select(*KEY, "num_true_ret", "num_pur", "return_to_purchase_ratio")


def avg_return_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(spark, data_dir).select(*KEY, "amt_ret", "num_true_ret", "avg_return_amount")


def is_first_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.is_first_return(features_of(spark, data_dir))


def feature_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.feature_checks(features_of(spark, data_dir))


def void_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.void_impact(features_of(spark, data_dir), lg.quick_voids(_t(spark, data_dir, "transactions")))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.feature_summary(features_of(spark, data_dir))


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.feature_preview(features_of(spark, data_dir))


def feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.feature_values(features_of(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.null_profile(_t(spark, data_dir, "model_data"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.class_balance(_t(spark, data_dir, "model_data"))


# ---------------------------------------------------------------- incumbent evaluation


def _scored(spark, data_dir) -> DataFrame:
    return ev.scored_rows(_t(spark, data_dir, "model_data"))


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.baseline_predictions(_t(spark, data_dir, "model_data"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored(spark, data_dir).withColumn("prediction", ev.decide(F.col("score")))
    return ev.confusion_counts(s)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored(spark, data_dir).withColumn("prediction", ev.decide(F.col("score")))
    return ev.classification_metrics(s)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(_scored(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_sweep(_scored(spark, data_dir))


def net_benefit_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.net_benefit_by_threshold(_scored(spark, data_dir))


def incumbent_metrics_by_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metrics_by_group(_scored(spark, data_dir), ["retailer_id"]).select(
        "retailer_id", "rows", "positives", "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def _incumbent_as_probability(spark, data_dir) -> DataFrame:
    return _t(spark, data_dir, "model_data").withColumnRenamed("model_pred", "fraud_probability")


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    m = _incumbent_as_probability(spark, data_dir).select(*KEY, "fraud_probability")
    return sc.apply_threshold(m, threshold)


def prediction_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.prediction_overview(_incumbent_as_probability(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.score_histogram(_incumbent_as_probability(spark, data_dir))


def high_risk_queue(spark: SparkSession, data_dir: str, min_prob: float = DECISION_THRESHOLD,
                    only_flagged: bool = True, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    return sc.high_risk_queue(_incumbent_as_probability(spark, data_dir), min_prob, only_flagged, threshold)


# ---------------------------------------------------------------- prediction log


def _records(spark, data_dir) -> DataFrame:
    return rec.conform_prediction_records(_t(spark, data_dir, "prediction_log"))


def conform_prediction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir)


def is_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.is_correct(_records(spark, data_dir))


def true_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.true_return_rate(_records(spark, data_dir))


def prediction_log_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.prediction_log_accuracy(_records(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.compare_models(_t(spark, data_dir, "prediction_log"))


def cost_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.cost_benefit(_t(spark, data_dir, "prediction_log"))


# ---------------------------------------------------------------- uploads


def _upload(spark, data_dir):
    return upload.read_score_upload(_t(spark, data_dir, "score_requests"))


def read_score_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted upload rows; rejected ones are written beside them, and both are counted in the log."""
    accepted, rejected = _upload(spark, data_dir)
    path = storage.work_path(spark, "rejected_uploads", _digest(data_dir))
    rejected.write.mode("overwrite").parquet(path)
    log.info("accepted: %d, rejected: %d (at %s)", accepted.count(), spark.read.parquet(path).count(), path)
    return accepted


def current_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = _upload(spark, data_dir)
    newest = accepted.groupBy(*KEY).agg(
        F.max_by(F.struct(*upload.PARSED_COLUMNS), F.struct("received_at", "request_id")).alias("row")
    )
    return newest.select("row.*")


def feature_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = _upload(spark, data_dir)
    return sc.feature_range_violations(accepted)


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    missing, has_labels = prep.require_columns(stored_columns(spark, data_dir, "score_requests"))
    return spark.createDataFrame([(missing, has_labels)], "missing array<string>, has_labels boolean")


# ---------------------------------------------------------------- preparation


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.model_inputs(features_of(spark, data_dir))


def load_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.load_columns(features_of(spark, data_dir))


def _inputs(spark, data_dir) -> DataFrame:
    return prep.model_inputs(features_of(spark, data_dir, materialize=True))


def fit_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.medians_table(spark, prep.fit_medians(_inputs(spark, data_dir)))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.medians_table(spark, prep.fit_medians(_inputs(spark, data_dir), approximate=True))


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return prep.impute(inputs, prep.fit_medians(inputs))


def _labels(spark, data_dir) -> DataFrame:
    """Key and label of each row to model; splits, folds and weights need no features."""
    return _t(spark, data_dir, "model_data").select(*KEY, F.col(LABEL).alias("label"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.stratified_split(_labels(spark, data_dir)).select(*KEY, "label", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.stratified_folds(_labels(spark, data_dir)).select(*KEY, "label", "fold")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.split_summary(stratified_split(spark, data_dir))


def prepared_table(spark: SparkSession, data_dir: str, source_type: str = "parquet", features: DataFrame | None = None):
    """Filled model inputs with the incumbent score and the split, checkpointed.

    Returns (prepared, medians, cutoff).  The checkpoint goes to the shared
    checkpoint folder, so repeated fits read it instead of recomputing the
    feature pipeline, and lost executors do not force a recompute.
    """
    if features is None:
        t = _t(spark, data_dir, "transactions", source_type)
        c = _t(spark, data_dir, "customers", source_type)
        m = _t(spark, data_dir, "model_data", source_type)
        _, cutoff = hv_threshold(m)
        features = feature_table(t, c, m, cutoff=cutoff).checkpoint(eager=True)
    else:
        cutoff = None
    inputs = prep.model_inputs(features, keep=("model_pred",))
    medians = prep.fit_medians(inputs)
    split = prep.stratified_split(prep.impute(inputs, medians))
    return split.checkpoint(eager=True), medians, cutoff


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, _, _ = prepared_table(spark, data_dir)
    stats = prep.scaling_stats(prepared.where(F.col("split") == "train"))
    return prep.standardize(prepared, stats).select(*KEY, "label", "split", *MODEL_INPUTS)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = stratified_split(spark, data_dir).where(F.col("split") == "train")
    return prep.balanced_weights_table(train)


def positive_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    train = stratified_split(spark, data_dir).where(F.col("split") == "train")
    neg, pos, w = prep.positive_class_weight(train)
    return spark.createDataFrame([(neg, pos, w)], "negatives bigint, positives bigint, weight double")


# ---------------------------------------------------------------- training


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.train_logistic(prepared_table(spark, data_dir)[0])


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.train_forest(prepared_table(spark, data_dir)[0])


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.train_boosted(prepared_table(spark, data_dir)[0])


METRIC_COLUMNS = ("model", "accuracy", "precision", "recall", "f1", "roc_auc")


def compare_on(prepared: DataFrame, cross_validation: bool = True) -> DataFrame:
    """Metrics of the incumbent and the three trained models on the test rows."""
    spark = prepared.sparkSession
    log.info("label counts: %s", [r.asDict() for r in prof.class_balance(prepared, "label").collect()])
    log.info("split sizes: %s", [r.asDict() for r in prof.split_summary(prepared).collect()])
    scores = tr.compare(prepared)
    metrics = ev.model_metrics(scores, ["model"], score="probability")
    order = spark.createDataFrame([(m, i) for i, m in enumerate(ev.MODEL_ORDER)], "model string, _o int")
    table = order.join(metrics, "model", "inner").orderBy("_o").select(*METRIC_COLUMNS)
    table = table.checkpoint(eager=True)
    if cross_validation:
        folded = prep.stratified_folds(prepared.drop("split"))
        cv = tr.cross_validate(folded)
        log.info("cross-validated roc_auc: %s", [r.asDict() for r in cv.collect()])
    log.info("best model: %s", ev.best_model(table).first().asDict())
    return table


def train_and_compare(spark: SparkSession, data_dir: str, cross_validation: bool = True) -> DataFrame:
    return compare_on(prepared_table(spark, data_dir)[0], cross_validation)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_model(train_and_compare(spark, data_dir, cross_validation=False))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, _, _ = prepared_table(spark, data_dir)
    return tr.cross_validate(prep.stratified_folds(prepared.drop("split")))


def bundle_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model for these tables lies; new or rewritten part files give another place."""
    tables = ("transactions", "customers", "model_data")
    files = sorted(f for t in tables for f in spark.read.parquet(f"{data_dir.rstrip('/')}/{t}.parquet").inputFiles())
    return storage.work_path(spark, "bundles", _digest("\n".join([data_dir.rstrip("/"), *files])))


def train_and_save(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the balanced forest on the training split, save the bundle, report hold-out metrics."""
    prepared, medians, cutoff = prepared_table(spark, data_dir)
    log.info("split sizes: %s", [r.asDict() for r in prof.split_summary(prepared).collect()])
    fitted = tr.fit_forest(prepared.where(F.col("split") == "train"))
    bundle = Bundle(scoring_model(fitted, medians), list(MODEL_INPUTS), medians, cutoff)
    target = path or bundle_path(spark, data_dir)
    save_bundle(spark, target, bundle)
    scored = tr._scored(fitted, prepared.where(F.col("split") == "test")).withColumn("model", F.lit("random_forest"))
    # Stored, as the metrics read the scores several times and each time would apply the whole forest.
    scored = scored.checkpoint(eager=True)
    return ev.model_metrics(scored, ["model"], score="probability").select(*METRIC_COLUMNS)


def trained_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """The bundle that :func:`train_and_save` left for these tables, in this session or an earlier one; else a new one."""
    path = bundle_path(spark, data_dir)
    try:
        return load_bundle(spark, path)
    except MissingSourceError:
        log.info("no bundle at %s; training one", path)
    train_and_save(spark, data_dir, path)
    return load_bundle(spark, path)


def feature_importance(spark: SparkSession, data_dir: str, top_n: int | None = None) -> DataFrame:
    bundle = trained_bundle(spark, data_dir)
    rows = tr.ranked_importance(bundle.importances, MODEL_INPUTS, top_n)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


# ---------------------------------------------------------------- scoring


def score_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = trained_bundle(spark, data_dir)
    return sc.score(features_of(spark, data_dir), bundle)


def _score_upload_rows(spark, data_dir, bundle, threshold=DECISION_THRESHOLD) -> DataFrame:
    prep.check_columns(stored_columns(spark, data_dir, "score_requests"))
    accepted, _ = _upload(spark, data_dir)
    scored = sc.score(accepted, bundle)
    return scored.withColumn("fraud_prediction", ev.decide(F.col("fraud_probability"), threshold))


def _report(table: DataFrame, data_dir: str, name: str) -> None:
    """Write a report on an upload, replacing an earlier one."""
    path = storage.work_path(table.sparkSession, "reports", _digest(data_dir), name)
    table.coalesce(1).write.mode("overwrite").parquet(path)
    log.info("%s: %s", name, path)


def upload_metrics(scored: DataFrame) -> DataFrame:
    labelled = scored.where(F.col("return_fraud").isNotNull()).select(
        F.col("return_fraud").alias("label"),
        F.col("fraud_prediction").alias("prediction"),
        F.col("fraud_probability").alias("score"),
    )
    counts = ev.confusion_counts(labelled)
    m = counts.select((F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("labelled"), *ev.metric_columns())
    auc = ev.roc_auc(labelled).select("roc_auc")
    both = side_by_side(m, auc)
    has = F.col("labelled") > 0
    return both.select(
        F.col("labelled").cast("bigint").alias("labelled"),
        *[F.when(has, F.col(c)).alias(c) for c in ("accuracy", "precision", "recall", "f1", "roc_auc")],
    )


def labelled_upload_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = trained_bundle(spark, data_dir)
    # Stored, as the metrics read the scores several times.
    return upload_metrics(_score_upload_rows(spark, data_dir, bundle).checkpoint())


# ---------------------------------------------------------------- streams


def _stream_paths(spark, data_dir, name, scored: bool = True):
    """Output and progress of a stream over these tables; a later run resumes there.

    Another model, or replaced files, start the stream afresh.
    """
    model = bundle_path(spark, data_dir) if scored else ""
    base = storage.work_path(spark, "streams", name, _digest(data_dir.rstrip("/") + model))
    place = streams.stream_place(spark, base, data_dir)
    return {k: f"{place}/{k}" for k in ("out", "quarantine", "checkpoint")}


def _empty_scores(spark: SparkSession) -> DataFrame:
    accepted, _ = upload.read_score_upload(spark.createDataFrame([], SCHEMAS["score_requests"]))
    return accepted.select(
        *upload.PARSED_COLUMNS, F.lit(None).cast("double").alias("fraud_probability"), F.lit(None).cast("int").alias("fraud_prediction")
    )


def score_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = trained_bundle(spark, data_dir)
    p = _stream_paths(spark, data_dir, "score_arrivals")
    streams.score_arrivals(streams.request_stream(spark, data_dir), bundle, p["out"], p["quarantine"], p["checkpoint"])
    out = streams.read_output(spark, p["out"], streams.SCORED_COLUMNS)
    return _empty_scores(spark) if out is None else out


def stream_high_risk_alerts(spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    bundle = trained_bundle(spark, data_dir)
    p = _stream_paths(spark, data_dir, "alerts")
    streams.stream_high_risk_alerts(streams.request_stream(spark, data_dir), bundle, p["out"], p["checkpoint"], threshold)
    out = streams.read_output(spark, p["out"], streams.ALERT_COLUMNS)
    if out is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return out


ALERT_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, retailer_id string, transaction_id bigint, "
    "item_id bigint, fraud_probability double"
)


def stream_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _stream_paths(spark, data_dir, "validation", scored=False)
    streams.stream_upload_validation(streams.request_stream(spark, data_dir), p["quarantine"], p["checkpoint"])
    out = streams.read_output(spark, p["quarantine"], ["request_id", "received_at", "field", "raw_value", "reason"])
    if out is None:
        return spark.createDataFrame(
            [], "request_id bigint, received_at timestamp_ntz, field string, raw_value string, reason string"
        )
    return out


def maintain_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = trained_bundle(spark, data_dir)
    p = _stream_paths(spark, data_dir, "latest")
    streams.maintain_latest_scores(streams.request_stream(spark, data_dir), bundle, p["out"], p["checkpoint"])
    return streams.latest_scores(spark, p["out"], _empty_scores(spark).schema)


# ---------------------------------------------------------------- command line
