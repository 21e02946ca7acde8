"""Tests for the isolation forest, the supervised challenger model and their evaluation metrics."""

import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallydesk.operators import alerts, evaluation
from tallydesk.operators.features import FEATURES, Z_SCORES
from tallydesk.operators.forest import ForestSettings, IsolationForest, fit_trees
from tallydesk.operators.model_review import REASON_FEATURES
from tallydesk.operators.rows import figures
from tallydesk.plans import surveillance as jobs
from tallydesk.queries import models, surveillance_sql
from tallydesk.queries.models import HOLDOUT_START
from tallydesk.schemas import DOUBLE, BOOLEAN, FOREST_NODES, INT, STRING, record
from tallydesk.sources.models import load_detector
from tallydesk.sources.tables import table_path
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    day,
    make_df,
    make_ledger_trade,
    run_sql,
    values,
    write_tables,
)

POINT_SCHEMA = record(event_id=STRING, x=DOUBLE, y=DOUBLE)
SCORE_SCHEMA = record(raw_score=DOUBLE, known_anomaly=INT, flagged=BOOLEAN)
HOLDOUT = datetime.combine(HOLDOUT_START, datetime.min.time())


def pairwise_auc(score_labels) -> float | None:
    """Compute ROC AUC from ``(score, label)`` rows by comparing every anomaly-normal pair."""
    anomaly_scores = np.array([score for score, label in score_labels if label == 1])
    normal_scores = np.array([score for score, label in score_labels if label != 1])
    if not (len(anomaly_scores) and len(normal_scores)):
        return None
    return (np.sign(anomaly_scores[:, None] - normal_scores).mean() + 1) / 2


def reference_average_path_length(size: int) -> float:
    if size <= 2:
        return size - 1
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


@pytest.fixture(scope="module")
def nodes(spark, data_dir):
    node_rows = models.forest_fit(spark, data_dir).collect()
    return {(node.tree_id, node.node_id): node for node in node_rows}


@pytest.fixture(scope="module")
def feature_rows(data_dir):
    return run_sql(surveillance_sql.FEATURES, data_dir).to_pylist()


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return {row.event_id: row for row in models.forest_score(spark, data_dir).collect()}


def test_every_tree_is_well_formed(nodes):
    roots = [nodes[tree_id, 0] for tree_id in range(300)]
    assert {(root.depth, root.sample_size) for root in roots} == {(0, 256)}
    split_nodes = [node for node in nodes.values() if node.feature]
    assert len(nodes) == 300 + 2 * len(split_nodes)
    assert {node.feature for node in split_nodes} == set(FEATURES)
    for node in nodes.values():
        if node.feature is None:
            assert node.threshold is node.left_id is node.right_id is None
            assert node.sample_size == 1 or node.depth == 8
        else:
            children = [
                nodes[node.tree_id, child_id]
                for child_id in (node.left_id, node.right_id)
            ]
            assert all(
                c.depth == node.depth + 1 <= 8 and c.sample_size > 0 for c in children
            )
            assert sum(child.sample_size for child in children) == node.sample_size


def test_scores_match_reference_tree_traversal(nodes, feature_rows, scores):
    assert len(scores) == len(feature_rows)
    for row in feature_rows[::200]:
        total_path_length = 0
        for tree_id in range(300):
            node = nodes[tree_id, 0]
            while node.feature:
                goes_left = row[node.feature] <= node.threshold
                node = nodes[tree_id, node.left_id if goes_left else node.right_id]
            total_path_length += node.depth + reference_average_path_length(
                node.sample_size
            )
        expected = 2 ** (-total_path_length / 300 / reference_average_path_length(256))
        assert scores[row["event_id"]].raw_score == pytest.approx(expected)


def test_scores_are_close_to_numpy_reference_forest(feature_rows, scores):
    rng = np.random.default_rng(1)
    points = np.array([[row[name] for name in FEATURES] for row in feature_rows])
    path_lengths = np.zeros(len(points))

    def split(sample, indices, depth):
        (varying_features,) = np.nonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(varying_features):
            path_lengths[indices] += depth + reference_average_path_length(len(sample))
            return
        feature = rng.choice(varying_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            mask = compare(points[indices, feature], threshold)
            split(
                sample[compare(sample[:, feature], threshold)], indices[mask], depth + 1
            )

    for _ in range(300):
        split(rng.choice(points, 256, replace=False), np.arange(len(points)), 0)
    expected = 2 ** (-path_lengths / 300 / reference_average_path_length(256))
    actual = np.array([scores[row["event_id"]].raw_score for row in feature_rows])
    assert np.abs(actual - expected).mean() < 0.01


def test_alerts_rank_top_scores_and_meet_minimum_precision(spark, data_dir, scores):
    cutoff = np.quantile([row.raw_score for row in scores.values()], 0.988)
    assert all(
        row.anomaly_score == pytest.approx(row.raw_score - cutoff)
        for row in scores.values()
    )
    flagged = [row for row in scores.values() if row.flagged]
    flagged.sort(key=lambda row: -row.raw_score)
    assert abs(len(flagged) - 0.012 * len(scores)) <= 1

    actual = models.aml_detection_job(spark, data_dir).orderBy("alert_rank").collect()
    assert [alert.event_id for alert in actual] == [row.event_id for row in flagged]
    assert [alert.alert_rank for alert in actual] == list(range(1, len(actual) + 1))
    assert sum(alert.known_anomaly == 1 for alert in actual) >= 0.5 * len(actual)


def test_alert_reasons_match_injected_anomalies(spark, tmp_path):
    rng = np.random.default_rng(0)
    trades = [
        make_ledger_trade(
            f"usual {n}",
            day(n / 10),
            counterparty=f"0x{rng.integers(60)}",
            quantity=rng.uniform(1, 2),
            price_usd=rng.uniform(99, 101),
            symbol=rng.choice(["AAA"] * 50 + [None]),
        )
        for n in range(1_000)
    ]
    baseline = {"quantity": 1.5, "price_usd": 100.0, "counterparty": None}
    trades.append(make_ledger_trade("size", day(5), **baseline | {"quantity": 40.0}))
    trades.append(make_ledger_trade("price", day(5), **baseline | {"price_usd": 120.0}))
    burst = baseline | {"counterparty": "0xbusy"}
    trades += [
        make_ledger_trade(f"activity {n}", day(5, minutes=n), **burst)
        for n in range(25)
    ]
    reasons_df = models.alert_reasons(
        spark, write_tables(tmp_path, booked_trades=trades)
    )
    reasons = dict(values(reasons_df, "event_id", "main_reason"))
    assert len(reasons) == 13
    assert [reasons[name] for name in ("size", "price", "activity 24")] == list(
        REASON_FEATURES
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_feature_drift_matches_reference_psi(spark, request, tables):
    tables = request.getfixturevalue(tables)
    pdf = run_sql(
        f"WITH {surveillance_sql.FEATURE_CTES} FROM features", tables
    ).to_pandas()
    is_training = pdf["event_time"] < HOLDOUT
    for z_score_col, source_col in Z_SCORES.items():
        train_groups = pdf[is_training].groupby("symbol")[source_col]
        mean, std = (
            pdf["symbol"].map(stat)
            for stat in (train_groups.mean(), train_groups.std())
        )
        pdf[z_score_col] = ((pdf[source_col] - mean) / (std + 1e-9)).fillna(0)

    def compute_bin_proportions(subset_pdf, name):
        deciles = np.quantile(
            pdf[is_training][name], np.arange(1, 10) / 10, method="inverted_cdf"
        )
        edges = np.unique(deciles)
        counts = (
            np.bincount(
                np.searchsorted(edges, subset_pdf[name]), minlength=len(edges) + 1
            )
            + 0.5
        )
        return counts / counts.sum()

    expected = []
    for month, month_pdf in pdf[~is_training].groupby(
        pdf["event_time"].dt.strftime("%Y-%m")
    ):
        for name in sorted(FEATURES):
            current = compute_bin_proportions(month_pdf, name)
            baseline = compute_bin_proportions(pdf[is_training], name)
            psi = ((current - baseline) * np.log(current / baseline)).sum()
            expected.append((month, name, len(month_pdf), pytest.approx(psi)))
    assert values(models.feature_drift(spark, tables)) == expected


def test_single_split_tree_returns_expected_scores(spark):
    nodes = [
        (0, 0, 0, "y", 5.0, 1, 2, 4),
        (0, 1, 1, None, None, None, None, 1),
        (0, 2, 1, None, None, None, None, 3),
    ]
    forest = IsolationForest(make_df(spark, nodes, FOREST_NODES), ["x", "y"])
    points_df = make_df(spark, [("left", 9.0, 5.0), ("right", 0.0, 5.1)], POINT_SCHEMA)
    actual = dict(points_df.select("event_id", forest.raw_score()).collect())
    assert actual == pytest.approx({"left": 0.6877, "right": 0.4377}, abs=1e-4)


def test_forest_depends_on_seed_but_not_row_order_or_partitioning(spark):
    points = [(f"E{n}", float(n % 97), float(n % 11)) for n in range(3_000)]

    def fit_and_collect(df, seed):
        return values(fit_trees(df, ["x", "y"], ForestSettings(trees=5, seed=seed)))

    forest = fit_and_collect(make_df(spark, points, POINT_SCHEMA), seed=1)
    assert forest == fit_and_collect(
        make_df(spark, reversed(points), POINT_SCHEMA).repartition(7), seed=1
    )
    assert forest != fit_and_collect(make_df(spark, points, POINT_SCHEMA), seed=2)


@pytest.mark.parametrize("count", [1, 2, 5, 300])
def test_constant_features_give_neutral_scores_and_no_alerts(spark, count):
    points_df = make_df(
        spark, [(f"E{n}", 1.0, 2.0) for n in range(count)], POINT_SCHEMA
    )
    forest = IsolationForest(
        fit_trees(points_df, ["x", "y"], ForestSettings(trees=3)), ["x", "y"]
    )
    assert values(forest.nodes, "node_id", "sample_size") == [(0, min(count, 256))] * 3
    result_df = alerts.flag_anomalies(
        points_df.withColumn("raw_score", forest.raw_score())
    )
    assert (
        values(result_df, "raw_score", "flagged")
        == [(pytest.approx(0.5), False)] * count
    )


@pytest.mark.parametrize(
    ("query", "score"),
    [
        (models.forest_backtest, "raw_score"),
        (models.supervised_alert_model, "anomaly_probability"),
    ],
)
def test_holdout_scores_meet_minimum_auc(spark, data_dir, query, score):
    labelled = run_sql(surveillance_sql.LABELLED_LEDGER, data_dir).to_pylist()
    holdout_rows = [row for row in labelled if row["event_time"] >= HOLDOUT]
    labels = {row["event_id"]: row["known_anomaly"] == 1 for row in holdout_rows}
    actual = query(spark, data_dir).collect()
    assert sorted((row.event_id, row.known_anomaly == 1) for row in actual) == sorted(
        labels.items()
    )
    assert all(0 <= row[score] <= 1 for row in actual)
    assert pairwise_auc([(row[score], row.known_anomaly) for row in actual]) > 0.95


def test_holdout_trades_do_not_leak_into_detector(spark, data_dir, tmp_path):
    trades = pq.read_table(table_path(data_dir, "booked_trades")).to_pylist()
    train_dir = write_tables(
        tmp_path, booked_trades=[t for t in trades if t["event_time"] < HOLDOUT]
    )
    detectors = []
    for n, input_dir in enumerate([data_dir, train_dir]):
        trades_path = table_path(input_dir, "booked_trades")
        model_path = f"{tmp_path}/model{n}"
        jobs.train_detector(
            spark, trades_path, model_path, HOLDOUT, settings=ForestSettings(trees=20)
        )
        detectors.append(load_detector(spark, model_path))
    assert detectors[0].cut == pytest.approx(detectors[1].cut)
    assert_tables_equal(detectors[0].forest.nodes, detectors[1].forest.nodes)
    assert_tables_equal(detectors[0].statistics, detectors[1].statistics)


def test_challenger_is_calibrated_and_has_no_holdout_label_leakage(
    spark, data_dir, tmp_path
):
    scored_df = models.supervised_alert_model(spark, data_dir)
    ((mean_prob, anomaly_rate),) = scored_df.selectExpr(
        "avg(anomaly_probability)", "avg(known_anomaly)"
    ).collect()
    assert anomaly_rate / 2 < mean_prob < anomaly_rate * 2

    holdout_ids = set(values(scored_df, "event_id"))
    trades, labels = (
        pq.read_table(table_path(data_dir, name)).to_pylist()
        for name in ("booked_trades", "anomaly_labels")
    )
    train_labels = [label for label in labels if label["event_id"] not in holdout_ids]
    input_dir = write_tables(
        tmp_path, booked_trades=reversed(trades), anomaly_labels=train_labels
    )
    rescored_df = models.supervised_alert_model(spark, input_dir)
    assert_tables_equal(
        rescored_df.drop("known_anomaly"), scored_df.drop("known_anomaly")
    )


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=3)
    )


@pytest.mark.parametrize(
    ("query", "score"),
    [
        (models.forest_score, "raw_score"),
        (models.forest_backtest, "raw_score"),
        (models.supervised_alert_model, "anomaly_probability"),
    ],
)
def test_edge_case_trades_score_between_zero_and_one(
    spark, awkward_dir, hot_keys, query, score
):
    actual = values(query(spark, awkward_dir), score)
    assert actual and all(0 < value < 1 for value in actual)


def test_threshold_is_interpolated_and_ties_are_not_flagged(spark):
    scores_df = make_df(
        spark, [(float(n), 0) for n in range(1, 1001)] + [(math.nan, 0)], SCORE_SCHEMA
    )
    assert alerts.compute_score_threshold(scores_df) == pytest.approx(988.012)
    assert alerts.flag_anomalies(scores_df).where("flagged").count() == 12
    assert (
        alerts.flag_anomalies(make_df(spark, [(0.3, 0)] * 500, SCORE_SCHEMA))
        .where("flagged")
        .isEmpty()
    )


def test_alert_metrics_on_a_worked_example(spark):
    events = (
        [(1.0, 1, True)] * 403 + [(1.0, None, True)] * 193 + [(0.0, 1, False)] * 168
    )
    metrics = figures(
        evaluation.compute_alert_metrics(make_df(spark, events, SCORE_SCHEMA))
    )
    assert [metrics[f"alert_{n}"] for n in ("precision", "recall", "f1")] == [
        0.6762,
        0.7058,
        0.6907,
    ]


def test_roc_auc_counts_a_tie_as_half_and_needs_both_classes(spark):
    events = [(1.0, 0), (2.0, 0), (2.0, 1), (3.0, 1)]
    assert values(evaluation.roc_auc(make_df(spark, events, SCORE_SCHEMA))) == [
        (2, 2, 0.875)
    ]
    assert values(evaluation.roc_auc(make_df(spark, events[:2], SCORE_SCHEMA))) == [
        (0, 2, None)
    ]


@pytest.fixture(params=["data_dir", "awkward_dir"])
def screened(request):
    """Return the input directory and a ``(month, score, label)`` tuple for each scored event."""
    input_dir = request.getfixturevalue(request.param)
    sql = """
        SELECT coalesce(strftime(event_time, '%Y-%m'), 'unknown'), raw_score, known_anomaly
        FROM screened_events WHERE NOT isnan(raw_score)"""
    return input_dir, [
        tuple(row.values()) for row in run_sql(sql, input_dir).to_pylist()
    ]


def test_approximate_monthly_roc_auc_is_close_to_pairwise_auc(spark, screened):
    input_dir, events = screened
    events_by_month = defaultdict(list)
    for month, *scored in events:
        events_by_month[month].append(scored)
    for row in models.roc_auc_approx(spark, input_dir).collect():
        scored = events_by_month.pop(row.trade_month)
        positives = sum(label == 1 for _, label in scored)
        assert (row.positives, row.negatives) == (positives, len(scored) - positives)
        assert row.roc_auc == pytest.approx(pairwise_auc(scored), abs=0.0025)
    assert not events_by_month


def test_approximate_threshold_is_within_rank_tolerance(spark, screened):
    input_dir, events = screened
    scores = np.array([score for _, score, _ in events])
    ((count, cutoff, flagged_count),) = models.contamination_cut_approx(
        spark, input_dir
    ).collect()
    assert (count, flagged_count) == (len(scores), (scores > cutoff).sum())
    assert (scores < cutoff).sum() <= 0.9885 * count + 1
    assert (scores <= cutoff).sum() >= 0.9875 * count - 1
