"""A trained anomaly detector that scores new trades without refitting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallydesk.operators.alerts import with_anomaly_flag
from tallydesk.operators.features import with_filled_z_scores
from tallydesk.operators.forest import IsolationForest


@dataclass(frozen=True)
class AnomalyDetector:
    """Fitted state for inference: symbol statistics, isolation forest and score threshold."""

    statistics: DataFrame
    forest: IsolationForest
    cut: float | None

    def score(self, trades: DataFrame) -> DataFrame:
        """Score and flag ledger trades. The input must already include ``trade_count_7d``."""
        features = with_filled_z_scores(trades, self.statistics)
        return with_anomaly_flag(
            features.withColumn("raw_score", self.forest.raw_score()), self.cut
        )
