"""Anti-money-laundering jobs: fitting models, scoring ledger trades and raising alerts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.times import timestamp_ntz_literal
from tallydesk.operators import alerts, evaluation, features, logistic, model_review
from tallydesk.operators.alerts import CONTAMINATION
from tallydesk.operators.features import FEATURES, select_ledger_trades
from tallydesk.operators.forest import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    IsolationForest,
    fit_trees,
)
from tallydesk.operators.rows import figures
from tallydesk.plans.job import Metrics, batch_job
from tallydesk.schemas import (
    ANOMALY_LABELS,
    DOUBLE,
    BOOLEAN,
    INT,
    SCREENED_EVENTS,
    STRING,
    TIMESTAMP,
    record,
)
from tallydesk.session import run_in_parallel
from tallydesk.sources import models, reports
from tallydesk.sources.scratch import materialize
from tallydesk.sources.tables import (
    read_dataset,
    read_input,
    read_trades,
    write_dataset,
)

FOREST = "forest"
SCORES = "scores"
CHALLENGER_SCORES = "challenger_scores"
REASONS = "alert_reasons"

SCORED_EVENTS = record(
    event_id=STRING,
    event_time=TIMESTAMP,
    raw_score=DOUBLE,
    anomaly_score=DOUBLE,
    flagged=BOOLEAN,
    known_anomaly=INT,
)

PROBABILITIES = record(
    event_id=STRING, event_time=TIMESTAMP, anomaly_probability=DOUBLE, known_anomaly=INT
)

EXPLAINED_ALERTS = record(
    event_id=STRING,
    raw_score=DOUBLE,
    size_effect=DOUBLE,
    price_effect=DOUBLE,
    activity_effect=DOUBLE,
    main_reason=STRING,
)


def evaluate(flagged_df: DataFrame) -> Metrics:
    """Compute precision, recall, F1 and ROC-AUC from labelled events with scores and flags."""
    metrics, roc_metrics = run_in_parallel(
        flagged_df.sparkSession,
        lambda: figures(evaluation.compute_alert_metrics(flagged_df)),
        lambda: figures(evaluation.roc_auc(flagged_df)),
    )
    return {**metrics, "roc_auc": roc_metrics["roc_auc"]}


def _write_alerts(flagged_df: DataFrame, output: str) -> None:
    reports.ALERTS.write(alerts.rank_alerts(flagged_df).orderBy("alert_rank"), output)


def _fit_and_save_forest(
    train_df: DataFrame, settings: ForestSettings, path: str
) -> IsolationForest:
    return models.save_forest(fit_trees(train_df, FEATURES, settings), FEATURES, path)


def _join_labels(events: DataFrame, labels: str | None) -> DataFrame:
    if labels is None:
        return events.withColumn("known_anomaly", F.lit(None).cast(INT))
    return features.with_labels(
        events, read_input(events.sparkSession, labels, ANOMALY_LABELS)
    )


@batch_job
def detect_anomalies(
    spark: SparkSession,
    trades: str,
    output: str,
    labels: str | None = None,
    contamination: float = CONTAMINATION,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> Metrics:
    """Fit an isolation forest on the ledger trades and report the most anomalous ones.

    Writes the ``forest`` and the ``alerts``, highest score first. Labels are for evaluation only.
    """
    features_df = features.with_features(
        select_ledger_trades(read_trades(spark, trades))
    )
    features_df = materialize(features_df.drop("counterparty"))
    forest = _fit_and_save_forest(features_df, settings, f"{output}/{FOREST}")
    scored_df = _join_labels(
        features_df.withColumn("raw_score", forest.raw_score()), labels
    )
    flagged_df = alerts.flag_anomalies(
        materialize(scored_df.to(SCREENED_EVENTS)), contamination
    )
    metrics, _ = run_in_parallel(
        spark, lambda: evaluate(flagged_df), lambda: _write_alerts(flagged_df, output)
    )
    return metrics


@batch_job
def raise_alerts(
    spark: SparkSession, scores: str, output: str, contamination: float = CONTAMINATION
) -> Metrics:
    """Generate ranked alerts from any model's scores.

    Writes the ``alerts``, highest score first.
    """
    scored_df = alerts.filter_scored_events(read_input(spark, scores, SCREENED_EVENTS))
    threshold = alerts.compute_score_threshold(scored_df, contamination)
    _write_alerts(alerts.with_anomaly_flag(scored_df, threshold), output)
    return {"score_cut": threshold}


@batch_job
def fit_forest(
    spark: SparkSession,
    trades: str,
    model: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> Metrics:
    """Fit an isolation forest on all ledger trades and save it to the ``model`` directory."""
    features_df = features.with_features(
        select_ledger_trades(read_trades(spark, trades))
    )
    forest = _fit_and_save_forest(
        materialize(features_df.select("event_id", *FEATURES)), settings, model
    )
    return {"trees": settings.trees, "sample_size": forest.sample_size}


@batch_job
def score_with_forest(
    spark: SparkSession,
    trades: str,
    model: str,
    output: str,
    contamination: float = CONTAMINATION,
) -> Metrics:
    """Score every ledger trade with a saved forest and flag the top ``contamination`` fraction.

    Writes the ``scores``.
    """
    features_df = features.with_features(
        select_ledger_trades(read_trades(spark, trades))
    )
    raw_score = models.load_forest(spark, model).raw_score()
    scored_df = materialize(
        features_df.select("event_id", "event_time", raw_score.alias("raw_score"))
    )
    threshold = alerts.compute_score_threshold(scored_df, contamination)
    write_dataset(
        alerts.with_anomaly_flag(scored_df, threshold).to(SCORED_EVENTS),
        f"{output}/{SCORES}",
    )
    return {"score_cut": threshold}


@batch_job
def explain_alerts(
    spark: SparkSession,
    trades: str,
    model: str,
    output: str,
    contamination: float = CONTAMINATION,
) -> Metrics:
    """Attribute each alert from a saved forest to size, price or activity.

    Writes the ``alert_reasons``.
    """
    forest = models.load_forest(spark, model)
    features_df = features.with_features(
        select_ledger_trades(read_trades(spark, trades))
    )
    scored_df = materialize(
        features_df.select("event_id", *FEATURES, forest.raw_score().alias("raw_score"))
    )
    flagged_df = alerts.flag_anomalies(scored_df, contamination).filter("flagged")
    path = f"{output}/{REASONS}"
    write_dataset(
        model_review.with_reasons(flagged_df, scored_df, forest).to(EXPLAINED_ALERTS),
        path,
    )
    reasons_df = read_dataset(spark, path, EXPLAINED_ALERTS)
    return dict(reasons_df.groupBy("main_reason").count().collect())


def _build_training_features(
    ledger_trades: DataFrame, before: date | datetime, model: str
) -> DataFrame:
    """Build features for trades before the cutoff, and save their symbol statistics with the model."""
    train_trades = ledger_trades.filter(
        F.col("event_time") < timestamp_ntz_literal(before)
    )
    symbol_stats = models.save_statistics(
        features.compute_symbol_statistics(train_trades), model
    )
    return features.with_features(train_trades, symbol_stats).select(
        "event_id", *FEATURES
    )


def _with_activity_since(ledger_trades: DataFrame, since: date | datetime) -> DataFrame:
    """Return trades from ``since`` onward, with activity counts that include the preceding week."""
    start = timestamp_ntz_literal(since)
    event_time = F.col("event_time")
    recent_trades = ledger_trades.filter(
        event_time > start - F.lit(features.ACTIVITY_WINDOW)
    )
    return features.with_activity_count(recent_trades).filter(event_time >= start)


@batch_job
def train_detector(
    spark: SparkSession,
    trades: str,
    model: str,
    before: date | datetime,
    contamination: float = CONTAMINATION,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> Metrics:
    """Fit and save a forest, symbol statistics and threshold using only trades before the cutoff."""
    train_df = materialize(
        _build_training_features(
            select_ledger_trades(read_trades(spark, trades)), before, model
        )
    )
    forest = _fit_and_save_forest(
        train_df, settings, models.detector_forest_path(model)
    )
    scores = materialize(train_df.select(forest.raw_score().alias("raw_score")))
    threshold = alerts.compute_score_threshold(scores, contamination)
    models.save_detector_threshold(spark, threshold, model)
    return {"sample_size": forest.sample_size, "score_cut": threshold}


@batch_job
def backtest_detector(
    spark: SparkSession,
    trades: str,
    model: str,
    output: str,
    since: date | datetime,
    labels: str | None = None,
) -> Metrics:
    """Backtest a saved detector on ledger trades from ``since`` onward, without refitting.

    Writes the ``scores``.
    """
    test_df = _with_activity_since(
        select_ledger_trades(read_trades(spark, trades)), since
    )
    scored_df = _join_labels(models.load_detector(spark, model).score(test_df), labels)
    write_dataset(scored_df.to(SCORED_EVENTS), f"{output}/{SCORES}")
    return evaluate(read_dataset(spark, f"{output}/{SCORES}", SCORED_EVENTS))


@batch_job
def train_challenger(
    spark: SparkSession, trades: str, labels: str, model: str, before: date | datetime
) -> Metrics:
    """Train and save a classifier for confirmed anomalies, using trades before the cutoff."""
    train_df = _build_training_features(
        select_ledger_trades(read_trades(spark, trades)), before, model
    )
    feature_cols = list(logistic.CHALLENGER_INPUTS)
    train_df = logistic.with_challenger_inputs(_join_labels(train_df, labels)).select(
        *feature_cols, "known_anomaly"
    )
    classifier = logistic.fit_penalized(
        materialize(train_df), feature_cols, evaluation.is_anomaly()
    )
    models.save_logistic(spark, classifier, model)
    return {"intercept": classifier.intercept, **classifier.slopes}


@batch_job
def score_with_challenger(
    spark: SparkSession,
    trades: str,
    model: str,
    output: str,
    since: date | datetime,
    labels: str | None = None,
) -> Metrics:
    """Score ledger trades from ``since`` onward with a saved classifier and compute its ROC-AUC.

    Writes the predicted anomaly probabilities to ``challenger_scores``.
    """
    probability = models.load_logistic(spark, model).probability()
    test_df = _with_activity_since(
        select_ledger_trades(read_trades(spark, trades)), since
    )
    features_df = features.with_filled_z_scores(
        test_df, models.load_statistics(spark, model)
    )
    scored_df = _join_labels(
        logistic.with_challenger_inputs(features_df), labels
    ).withColumns(
        {
            "anomaly_probability": probability,
            "known_anomaly": evaluation.is_anomaly().cast(INT),
        }
    )
    path = f"{output}/{CHALLENGER_SCORES}"
    write_dataset(scored_df.to(PROBABILITIES), path)
    predictions = read_dataset(spark, path, PROBABILITIES)
    return figures(
        evaluation.roc_auc(
            predictions.withColumnRenamed("anomaly_probability", "raw_score")
        )
    )
