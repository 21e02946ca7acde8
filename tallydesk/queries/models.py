"""Queries that fit, apply and evaluate anomaly models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.times import timestamp_ntz_literal
from tallydesk.operators import alerts, evaluation, features, model_review
from tallydesk.plans import surveillance as jobs
from tallydesk.sources import reports
from tallydesk.sources.models import load_forest
from tallydesk.sources.scratch import materialize, create_scratch_folder
from tallydesk.sources.tables import read_dataset, read_table, table_path

# Models evaluated on the holdout period are trained only on trades before this date.
HOLDOUT_START = date(2025, 7, 1)


def _read_screened_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screened_events")


def _trade_and_label_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "booked_trades"), table_path(data_dir, "anomaly_labels")


def aml_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detection job and return the ranked alerts it writes."""
    trades_path, labels_path = _trade_and_label_paths(data_dir)
    output_dir = create_scratch_folder(spark, "alerts")
    jobs.detect_anomalies(spark, trades_path, output_dir, labels_path)
    return reports.ALERTS.read(spark, output_dir)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest and return its nodes, loaded from the saved model."""
    model_dir = create_scratch_folder(spark, "model")
    jobs.fit_forest(spark, table_path(data_dir, "booked_trades"), model_dir)
    return load_forest(spark, model_dir).nodes


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger trade's score and anomaly flag from the saved isolation forest."""
    trades_path = table_path(data_dir, "booked_trades")
    model_dir = create_scratch_folder(spark, "model")
    output_dir = create_scratch_folder(spark, "scores")
    jobs.fit_forest(spark, trades_path, model_dir)
    jobs.score_with_forest(spark, trades_path, model_dir, output_dir)
    scores = read_dataset(spark, f"{output_dir}/{jobs.SCORES}", jobs.SCORED_EVENTS)
    return scores.drop("event_time", "known_anomaly")


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each isolation forest alert with the score contributions of size, price and activity."""
    trades_path = table_path(data_dir, "booked_trades")
    model_dir = create_scratch_folder(spark, "model")
    output_dir = create_scratch_folder(spark, "scores")
    jobs.fit_forest(spark, trades_path, model_dir)
    jobs.explain_alerts(spark, trades_path, model_dir, output_dir)
    return read_dataset(spark, f"{output_dir}/{jobs.REASONS}", jobs.EXPLAINED_ALERTS)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly drift relative to a frozen detector's training data."""
    ledger_trades = features.select_ledger_trades(
        read_table(spark, data_dir, "booked_trades")
    )
    is_training = F.col("event_time") < timestamp_ntz_literal(HOLDOUT_START)
    training_stats = materialize(
        features.compute_symbol_statistics(ledger_trades.filter(is_training))
    )
    feature_rows = features.with_features(ledger_trades, training_stats).select(
        "event_time", *features.FEATURES
    )
    return model_review.compute_feature_drift(materialize(feature_rows), is_training)


def forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout ledger trades with a detector trained only on earlier trades."""
    trades_path, labels_path = _trade_and_label_paths(data_dir)
    model_dir = create_scratch_folder(spark, "model")
    output_dir = create_scratch_folder(spark, "scores")
    jobs.train_detector(spark, trades_path, model_dir, before=HOLDOUT_START)
    jobs.backtest_detector(
        spark,
        trades_path,
        model_dir,
        output_dir,
        since=HOLDOUT_START,
        labels=labels_path,
    )
    return read_dataset(spark, f"{output_dir}/{jobs.SCORES}", jobs.SCORED_EVENTS).drop(
        "anomaly_score"
    )


def supervised_alert_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and return its anomaly probability for each holdout ledger trade."""
    trades_path, labels_path = _trade_and_label_paths(data_dir)
    model_dir = create_scratch_folder(spark, "model")
    output_dir = create_scratch_folder(spark, "scores")
    jobs.train_challenger(
        spark, trades_path, labels_path, model_dir, before=HOLDOUT_START
    )
    jobs.score_with_challenger(
        spark,
        trades_path,
        model_dir,
        output_dir,
        since=HOLDOUT_START,
        labels=labels_path,
    )
    return read_dataset(
        spark, f"{output_dir}/{jobs.CHALLENGER_SCORES}", jobs.PROBABILITIES
    )


def contamination_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the screened events that score above the contamination threshold."""
    return alerts.rank_alerts(
        alerts.flag_anomalies(_read_screened_events(spark, data_dir))
    )


def alert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for the screening model's alerts."""
    return evaluation.compute_alert_metrics(
        alerts.flag_anomalies(_read_screened_events(spark, data_dir))
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the screening model's exact ROC-AUC."""
    return evaluation.roc_auc(_read_screened_events(spark, data_dir))


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the screening model's alert volume and metrics at six contamination rates."""
    return evaluation.sweep_contamination(_read_screened_events(spark, data_dir))


def contamination_cut_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the alert threshold from a sketch and count the events it flags."""
    return evaluation.estimate_alert_threshold(_read_screened_events(spark, data_dir))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the screening model's ROC-AUC for each month."""
    return evaluation.estimate_monthly_roc_auc(_read_screened_events(spark, data_dir))
