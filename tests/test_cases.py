"""Tests for opening and logging review cases and fitting the escalation model."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydesk.operators import cases
from tallydesk.operators.logistic import fit_maximum_likelihood
from tallydesk.plans import cases as jobs
from tallydesk.queries import cases as queries
from tallydesk.queries import models_sql
from tallydesk.schemas import ALERTS, DOUBLE, BOOLEAN, REVIEWERS, record
from tallydesk.sources import reports
from tallydesk.sources.models import load_logistic
from tallydesk.sources.tables import table_path
from tests.support import day, make_df, run_sql, values, write_tables


def step(case_id, state, timestamp, reviewer=None, score=None):
    return case_id, "E", reviewer, score, state, timestamp


def test_open_cases_assigns_ids_priorities_and_deadlines(spark):
    alerts = [
        {
            "event_id": "a",
            "anomaly_score": 2.0,
            "alert_rank": 1,
            "event_time": day(67, hours=1),
        },
        {"event_id": "b", "anomaly_score": 0.5, "alert_rank": 2},
        {"event_id": "c", "alert_rank": 123_457},
    ]
    cases_df = cases.open_cases(
        make_df(spark, alerts, ALERTS), make_df(spark, [], REVIEWERS)
    )
    assert values(
        cases_df, "case_id", "escalation_priority", "detected_at", "reviewer"
    ) == [
        ("CASE-00000", 0.9, day(67, hours=1), None),
        ("CASE-00001", pytest.approx(0.45), day(0), None),
        ("CASE-123456", None, day(0), None),
    ]
    deadlines = values(
        cases_df.where("event_id = 'a'"), "assign_due", "review_due", "resolve_due"
    )
    assert deadlines == [(day(67, hours=2), day(67, hours=6), day(67, hours=30))]


def test_reviewer_assignment_is_balanced_and_deterministic(spark):
    alerts = [{"event_id": f"E{n}", "alert_rank": n + 1} for n in range(6_000)]
    reviewers = [("ann", None), ("bo", None), ("cy", None)]

    def get_assignments(reorder):
        dfs = make_df(spark, reorder(alerts), ALERTS), make_df(
            spark, reorder(reviewers), REVIEWERS
        )
        return dict(values(cases.open_cases(*dfs), "event_id", "reviewer"))

    assert get_assignments(list) == get_assignments(reversed)
    expected_counts = dict.fromkeys(["ann", "bo", "cy"], 2_000)
    assert Counter(get_assignments(list).values()) == pytest.approx(
        expected_counts, rel=0.08
    )


def test_case_opening_job_opens_one_case_per_alert(spark, data_dir):
    alerts = (
        run_sql(models_sql.RANKED_ALERTS, data_dir).sort_by("alert_rank").to_pylist()
    )
    cases_df = queries.case_opening_job(spark, data_dir)
    assert values(cases_df, "case_id", "event_id", "anomaly_score", "case_state") == [
        (
            f"CASE-{n:05d}",
            alert["event_id"],
            pytest.approx(alert["anomaly_score"]),
            "DETECTED",
        )
        for n, alert in enumerate(alerts)
    ]
    reviewers = run_sql("FROM reviewers", data_dir)["reviewer"].to_pylist()
    assert set(values(cases_df, "reviewer")) <= set(reviewers)


def test_open_new_cases_is_idempotent(spark, data_dir, tmp_path):
    scores_path = table_path(data_dir, "screened_events")
    runs = [
        jobs.open_new_cases(spark, scores_path, str(tmp_path), run) for run in (1, 1, 2)
    ]
    added_counts = [run["cases_added"] for run in runs]
    assert added_counts[0] > 0 and added_counts[1:] == [0, 0]
    assert (
        jobs.get_case_register(spark, str(tmp_path)).read().count() == added_counts[0]
    )


def test_case_log_checks_sla_before_rounding(spark, tmp_path):
    history = [
        step("on time", "DETECTED", day(66, hours=12)),
        step("on time", "CLEARED", day(66, hours=41), "ann"),
        step("late", "DETECTED", day(0)),
        step("late", "ESCALATED", day(0, hours=29, seconds=1), "ann"),
        step("waiting", "ASSIGNED", day(0), "bo"),
    ]
    events_path = table_path(
        write_tables(tmp_path / "tables", case_events=history), "case_events"
    )
    assert jobs.log_cases(spark, events_path, str(tmp_path)) == {
        "total_cases_opened": 3,
        "escalated": 1,
        "cleared": 1,
        "still_open": 1,
        "sla_breaches": 1,
        "avg_cycle_time_hours": 19.33,
        "reviewer_caseload": {"ann": 2, "bo": 1},
    }
    log_df = reports.CASE_LOG.read(spark, str(tmp_path))
    assert values(log_df, "case_id", "cycle_time_hours", "sla_breached") == [
        ("late", 29, True),
        ("on time", 29, False),
        ("waiting", 0, False),
    ]
    funnel = values(reports.CASE_FUNNEL.read(spark, str(tmp_path)))
    assert [count for *_, count in funnel] == [3, 3, 2, 1, 1]


def test_escalation_probabilities_match_newtons_method(spark, data_dir):
    actual = queries.escalation_model(spark, data_dir).toPandas()
    features = np.column_stack([np.ones(len(actual)), actual["anomaly_score"]])
    is_closed = actual["final_state"].isin(cases.CLOSED_STATES).to_numpy()
    x = features[is_closed]
    y = (actual["final_state"] == "ESCALATED").to_numpy()[is_closed]
    weights = np.zeros(2)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (probs * (1 - probs)) @ x, x.T @ (y - probs))

    assert not is_closed.all()
    expected = 1 / (1 + np.exp(-features @ weights))
    assert actual["escalation_probability"].to_numpy() == pytest.approx(
        expected, rel=1e-9
    )
    rule_probs = np.minimum(0.15 + 0.6 * features[:, 1], 0.9)
    assert actual["rule_probability"].to_numpy() == pytest.approx(rule_probs)


@pytest.mark.parametrize(
    ("misses", "hits"),
    [
        ([0.0] * 50 + [0.001, 100.0, -1.0], [0.0, -1.0]),
        ([0.01, 0.02, 0.03, 0.05], [0.02, 0.06, 1e12]),
        ([n / 100 for n in range(50)] + [0.505], [n / 100 for n in range(50, 100)]),
    ],
    ids=["a full step overshoots", "one far-out score", "almost separated"],
)
def test_fit_converges_to_maximum_likelihood_on_ill_conditioned_data(
    spark, misses, hits
):
    samples = [(x, False) for x in misses] + [(x, True) for x in hits]
    df = make_df(spark, samples, record(x=DOUBLE, hit=BOOLEAN))
    residual = (
        F.col("hit").cast("int")
        - fit_maximum_likelihood(df, "x", F.col("hit")).probability()
    )
    gradient = df.agg(F.sum(residual), F.sum(residual * F.col("x"))).first()
    assert tuple(gradient) == pytest.approx((0, 0), abs=1e-9)


@pytest.mark.parametrize(
    ("cleared", "escalated", "fits"),
    [
        ([0.1, 0.3], [0.2], True),
        ([0.1, 0.2], [], False),
        ([0.1, 0.2], [0.3, 0.4], False),
        ([0.2, 0.3], [0.1, 0.2], False),
        ([0.2], [0.2], False),
    ],
)
def test_model_is_fitted_only_when_classes_overlap(
    spark, tmp_path, cleared, escalated, fits
):
    outcomes = [("CLEARED", score) for score in cleared] + [
        ("ESCALATED", s) for s in escalated
    ]
    invalid_outcomes = [("ESCALATED", None), ("CLEARED", np.inf), ("CLEARED", np.nan)]
    history = [
        step(f"C{n}", state, day(0), score=score)
        for n, (state, score) in enumerate(outcomes + invalid_outcomes)
    ]
    events_path = table_path(
        write_tables(tmp_path / "tables", case_events=history), "case_events"
    )
    jobs.model_escalation(spark, events_path, str(tmp_path))
    probs = values(
        spark.read.parquet(f"{tmp_path}/escalation_scores"), "escalation_probability"
    )
    assert [prob is not None for prob in probs] == [fits] * len(outcomes)
    assert (load_logistic(spark, f"{tmp_path}/escalation_model") is not None) == fits
