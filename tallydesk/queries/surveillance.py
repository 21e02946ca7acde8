"""Queries for ledger trade features and rule-based surveillance."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators import features, sketches, surveillance, wallets
from tallydesk.queries.feeds import read_for_parsing
from tallydesk.sources.tables import read_table


def _read_ledger_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.select_ledger_trades(read_table(spark, data_dir, "booked_trades"))


def _read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return wallets.select_wallet_transfers(
        read_for_parsing(spark, data_dir, "ledger_events")
    )


def labelled_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger trades with their ground-truth labels."""
    labels = read_table(spark, data_dir, "anomaly_labels")
    return features.with_labels(_read_ledger_trades(spark, data_dir), labels)


def symbol_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger trade's quantity and price z-scores within its symbol."""
    scored_trades = features.with_z_scores(_read_ledger_trades(spark, data_dir))
    return scored_trades.select("event_id", "symbol", *features.Z_SCORES)


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counterparty's rolling seven-day trade count for each ledger trade."""
    trades = _read_ledger_trades(spark, data_dir).select(
        "event_id", "counterparty", "event_time"
    )
    return features.with_activity_count(trades)


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six anomaly detection features for each ledger trade."""
    return features.with_features(_read_ledger_trades(spark, data_dir)).select(
        "event_id", *features.FEATURES
    )


def point_in_time_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger trade's z-scores against its symbol's trades from prior days."""
    return features.compute_point_in_time_z_scores(_read_ledger_trades(spark, data_dir))


def activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of rapid trading by a single counterparty."""
    return surveillance.detect_activity_bursts(_read_ledger_trades(spark, data_dir))


def structured_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring, where a counterparty's small trades together reach the reporting threshold in a week."""
    return surveillance.detect_structuring(_read_ledger_trades(spark, data_dir))


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect broker trades priced far from the most recent on-chain price."""
    return surveillance.detect_off_market_trades(
        read_table(spark, data_dir, "booked_trades")
    )


def heavy_counterparties_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most frequent counterparties with their estimated trade counts."""
    return sketches.find_frequent_counterparties(_read_ledger_trades(spark, data_dir))


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each wallet to its connected component in the transfer graph."""
    return wallets.cluster_wallets(_read_transfers(spark, data_dir))


def wallet_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallets downstream of known anomalous transfers with their hop counts."""
    return wallets.compute_exposure_hops(_read_transfers(spark, data_dir))
