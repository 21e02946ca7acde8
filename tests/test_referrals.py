"""Tests for compliance referrals and their supporting evidence."""

from random import Random

import pytest

from tallydesk.operators import referrals
from tallydesk.plans.referrals import EVIDENCE, LINKED_TRADES, refer_cases
from tallydesk.queries.cases import compliance_referral_job
from tallydesk.queries.cases_sql import REFERRALS
from tallydesk.sources import reports
from tallydesk.sources.tables import table_path
from tests.support import (
    assert_tables_equal,
    make_broker_trade,
    day,
    make_ledger_trade,
    run_sql,
    values,
    write_tables,
)


def make_escalation(case_id, event_id, day_offset):
    return (case_id, event_id, "reviewer", 0.5, "ESCALATED", day(day_offset))


def make_broker_leg(event_id, settlement_ref, client_id):
    return make_broker_trade(
        event_id,
        "BUY",
        1.0,
        1.0,
        99,
        settlement_ref=settlement_ref,
        client_id=client_id,
    )


def test_referrals_match_hand_computed_seven_day_window(spark, tmp_path):
    trades = [
        make_ledger_trade("a week old", day(0), quantity=1e30, settlement_ref="R0"),
        make_ledger_trade("b", day(1), settlement_ref="R1"),
        make_ledger_trade("c", day(7), settlement_ref="R2"),
        make_ledger_trade("d sorts later", day(7), settlement_ref="R3"),
        make_ledger_trade("lone", day(7), counterparty=None, settlement_ref="R1"),
        make_ledger_trade("also lone", day(6), counterparty=None),
        make_broker_leg("0", "R0", "CL-0"),
        make_broker_leg("1", "R1", "CL-1"),
        make_broker_leg("2", "R2", "CL-1"),
        make_broker_leg("3", "R2", None),
        make_broker_leg("4", "R3", "CL-3"),
    ]
    case_events = [
        make_escalation("first", "b", 20),
        make_escalation("tied", "c", 21),
        make_escalation("tied too", "c", 21),
        make_escalation("no party", "lone", 22),
        make_escalation("no trade", "1", 22),
        make_escalation("reopened", "d sorts later", 10),
        ("reopened", "d sorts later", None, 0.5, "UNDER_REVIEW", day(11)),
    ]
    tables = write_tables(
        tmp_path / "tables", booked_trades=trades, case_events=case_events
    )
    input_paths = [
        table_path(tables, name) for name in ("case_events", "booked_trades")
    ]
    assert refer_cases(spark, *input_paths, str(tmp_path)) == {
        "referrals": 5,
        "without_trade": 1,
    }

    referrals_df = reports.REFERRALS.read(spark, str(tmp_path))
    assert values(referrals_df, "case_id", *referrals_df.columns[-4:]) == [
        ("first", 2, 1e30 * 10, 2, 0),
        ("no party", 1, 10, 1, 0),
        ("no trade", None, None, None, None),
        ("tied", 2, 20, 1, 1),
        ("tied too", 2, 20, 1, 1),
    ]
    evidence_df, linked_df = (
        spark.read.parquet(f"{tmp_path}/{n}") for n in (EVIDENCE, LINKED_TRADES)
    )
    assert values(evidence_df, "event_id") == ["a week old", "b", "c", "lone"]
    assert values(linked_df, "event_id") == ["0", "1", "2", "3"]


@pytest.mark.parametrize("crowd", [16, 1], ids=["single clients", "classes of clients"])
def test_skewed_counterparty_with_shared_settlement_refs_matches_sql(
    spark, tmp_path, hot_keys, monkeypatch, crowd
):
    monkeypatch.setattr(referrals, "_CROWD", crowd)
    monkeypatch.setattr(referrals, "_MAX_CLASS_REFERENCES", 2)
    rng = Random(7)
    counterparties = ["custody"] * 8 + ["0xa", None]
    settlement_refs = [None, *["shared"] * 5, *map(str, range(150))]
    trades = [
        make_ledger_trade(
            f"E{n}",
            day(rng.randrange(24)),
            counterparty=rng.choice(counterparties),
            settlement_ref=rng.choice(settlement_refs),
            price_usd=rng.uniform(1, 9),
        )
        for n in range(200)
    ]
    trades += [
        make_broker_leg(f"B{n}", rng.choice(settlement_refs), f"CL-{n % 70}")
        for n in range(150)
    ]
    case_events = [
        make_escalation(f"C{n}", f"E{rng.randrange(210)}", n % 9) for n in range(90)
    ]
    tables = write_tables(tmp_path, booked_trades=trades, case_events=case_events)
    assert_tables_equal(
        compliance_referral_job(spark, tables), run_sql(REFERRALS, tables)
    )


def test_widely_shared_settlement_ref_avoids_join_explosion(
    spark, tmp_path, monkeypatch
):
    shared_ref = {"settlement_ref": "all"}
    trades = [
        make_ledger_trade(f"E{n}", day(1), counterparty=f"0x{n}", **shared_ref)
        for n in range(1_000)
    ]
    trades += [make_broker_leg(f"B{n}", "all", f"CL-{n}") for n in range(1_000)]
    trades.append(
        make_ledger_trade("earlier", day(0), counterparty="0x0", settlement_ref="own")
    )
    trades += [
        make_broker_leg("known", "own", "CL-5"),
        make_broker_leg("further", "own", "CL-1000"),
    ]
    case_events = [make_escalation(f"C{n}", f"E{n}", 9) for n in range(1_000)]
    row_counts = []
    original_weighted_stays = referrals.weighted_stays

    def record_row_count(*args):
        row_counts.append((result_df := original_weighted_stays(*args)).count())
        return result_df

    monkeypatch.setattr(referrals, "weighted_stays", record_row_count)
    tables = write_tables(tmp_path, booked_trades=trades, case_events=case_events)
    client_counts = values(compliance_referral_job(spark, tables), "linked_clients")
    assert client_counts == [1_000] * 999 + [1_001] and row_counts == [2 * (1_000 + 3)]
