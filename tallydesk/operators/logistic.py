"""Logistic regression models, fitted on the cluster and scored as native column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 200
# Newton's method stops when the predicted decrease in mean loss falls below this value.
_CONVERGENCE_TOLERANCE = 1e-22
_LOSS_NOISE = 1e-12

# Features of the supervised alert model, log-transformed to compress long tails. Quantity is
# anomalous only when too large; price is anomalous when it deviates in either direction.
CHALLENGER_INPUTS = {
    "oversize": "log1p(greatest(z_qty, 0))",
    "price_distance": "log1p(abs(z_price))",
    "log_quantity": "log1p(abs(quantity))",
    "log_notional": "log1p(abs(notional_usd))",
    "log_activity": "ln(trade_count_7d)",
}


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with an intercept and one coefficient per input column."""

    intercept: float
    slopes: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability for each row."""
        terms = (F.col(name) * slope for name, slope in self.slopes.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def with_challenger_inputs(features: DataFrame) -> DataFrame:
    """Add ``CHALLENGER_INPUTS`` to trades that have the anomaly features."""
    return features.withColumns(
        {name: F.expr(sql) for name, sql in CHALLENGER_INPUTS.items()}
    )


def fit_penalized(
    df: DataFrame, input_cols: Sequence[str], label: Column, reg_param: float = 1e-4
) -> LogisticModel:
    """Fit with light L2 regularization, which keeps the coefficients finite on separable data.

    If only one class is present, return an intercept-only model of the smoothed positive rate.
    """
    train_df = df.select(*input_cols, label.cast("double").alias("label"))
    ((count, positives),) = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).collect()
    if positives in (0, count):
        return LogisticModel(
            math.log((positives + 0.5) / (count - positives + 0.5)), {}
        )
    estimator = LogisticRegression(family="binomial", regParam=reg_param, tol=1e-8)
    assembler = VectorAssembler(inputCols=list(input_cols), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    slopes = model.coefficients.toArray().tolist()
    return LogisticModel(model.intercept, dict(zip(input_cols, slopes, strict=True)))


def fit_maximum_likelihood(
    df: DataFrame, input_col: str, label: Column
) -> LogisticModel | None:
    """Fit an unregularized single-feature model; return None if there is no unique finite MLE.

    The MLE exists if and only if the two classes' value ranges overlap (Silvapulle, 1981). Newton's
    method finds it with one aggregation per iteration, halving any step that overshoots. MLlib's
    exact solver lacks that safeguard, and a single outlier can make it diverge.
    """
    feature = F.col(input_col)
    positives = F.when(label, feature)
    negatives = F.when(~label, feature)
    has_overlap = (F.min(positives) < F.max(negatives)) & (
        F.min(negatives) < F.max(positives)
    )
    has_maximum, median = df.agg(has_overlap, F.percentile_approx(feature, 0.5)).first()
    if not has_maximum:
        return None

    train_df = df.select(
        (feature - median).alias("x"), F.when(label, 1).otherwise(-1).alias("y")
    )
    weights = np.zeros(2)
    step = np.zeros(2)
    best_loss = math.inf
    for _ in range(_MAX_ITERATIONS):
        loss, neg_gradient, hessian = _loss_and_derivatives(
            train_df, *(weights + step).tolist()
        )
        if loss > best_loss + _LOSS_NOISE:
            step /= 2
            continue
        weights, best_loss = weights + step, loss
        step = np.linalg.solve(hessian, neg_gradient)
        if step @ neg_gradient < _CONVERGENCE_TOLERANCE:
            intercept, slope = (weights + step).tolist()
            return LogisticModel(intercept - slope * median, {input_col: slope})
    raise ArithmeticError(
        f"The fit on {input_col} did not converge in {_MAX_ITERATIONS} passes."
    )


def _loss_and_derivatives(
    train_df: DataFrame, intercept: float, slope: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, its negative gradient and its Hessian; ``y`` must be 1 or -1."""
    margin = F.col("y") * (intercept + slope * F.col("x"))
    error_prob = "(1 / (1 + exp(margin)))"
    variance = "(1 / (2 + 2 * cosh(margin)))"
    loss, *neg_gradient, h00, h01, h11 = (
        train_df.withColumn("margin", margin)
        .selectExpr(
            "avg(greatest(-margin, 0) + log1p(exp(-abs(margin))))",
            f"avg({error_prob} * y)",
            f"avg({error_prob} * y * x)",
            f"avg({variance})",
            f"avg({variance} * x)",
            f"avg({variance} * x * x)",
        )
        .first()
    )
    return loss, np.array(neg_gradient), np.array([[h00, h01], [h01, h11]])
