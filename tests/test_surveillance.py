"""Test surveillance features on worked examples and wallet graph operators against a local BFS."""

import random
from collections import defaultdict

import pytest

from tallydesk.operators import components, features, surveillance, wallets
from tallydesk.schemas import BOOKED_TRADES, INT, STRING, record
from tests.support import day, make_df, make_ledger_trade, values

TRANSFER_SCHEMA = record(sender=STRING, receiver=STRING, known_anomaly=INT)


def make_ledger_df(spark, trades):
    return features.select_ledger_trades(make_df(spark, trades, BOOKED_TRADES))


def test_activity_count_excludes_later_ties_and_trades_exactly_seven_days_old(spark):
    event_times = [day(64), day(64), day(71, seconds=-1), day(71)]
    trades = [
        make_ledger_trade(f"E{n}", event_time)
        for n, event_time in enumerate(event_times)
    ]
    trades += [make_ledger_trade(f"N{n}", day(64), counterparty=None) for n in range(2)]
    counts = values(
        features.with_activity_count(make_ledger_df(spark, trades)),
        "event_id",
        "trade_count_7d",
    )
    assert [count for _, count in counts] == [1, 2, 3, 2, 1, 1]


def test_z_scores_for_varying_constant_and_single_trade_symbols(spark):
    quantities = {
        "varying": [1, 2, 3],
        "constant": [12345.678] * 7,
        "lonely": [5],
        None: [1, 9],
    }
    trades = [
        make_ledger_trade(f"{symbol}{n}", day(n), symbol=symbol, quantity=quantity)
        for symbol, series in quantities.items()
        for n, quantity in enumerate(series)
    ]
    scores = dict(
        values(
            features.with_z_scores(make_ledger_df(spark, trades)), "event_id", "z_qty"
        )
    )
    assert [scores[f"varying{n}"] for n in range(3)] == pytest.approx([-1, 0, 1])
    assert (scores["constant0"], scores["lonely0"], scores["None0"]) == (0, None, None)
    assert None not in values(
        features.with_features(make_ledger_df(spark, trades)), "z_qty"
    )


def test_point_in_time_z_scores_are_numerically_stable(spark):
    trades = [make_ledger_trade(f"E{n}", day(n), price_usd=1e9 + n) for n in range(4)]
    scores = values(
        features.compute_point_in_time_z_scores(make_ledger_df(spark, trades)),
        "event_id",
        "z_price",
    )
    assert [score for _, score in scores] == [
        None,
        None,
        pytest.approx(4.5**0.5),
        pytest.approx(2),
    ]


def test_structuring_is_reported_by_episode(spark):
    amounts_by_day = {
        "daily": dict.fromkeys(range(200), 9_000),
        "lone": {0: 9_999.996},
        "just short": {0: 4_999.996, 1: 4_999.996},
        "a week apart": {0: 6_000, 7: 6_000},
        "twice": {
            0: 10,
            20: 5_000,
            21: 50_000,
            26: 5_000,
            30: 10,
            50: 4_000,
            51: 3_000,
            52: 3_500,
        },
    }
    trades = [
        make_ledger_trade(
            f"{counterparty}{n}", day(n), counterparty=counterparty, price_usd=amount
        )
        for counterparty, amounts in amounts_by_day.items()
        for n, amount in amounts.items()
    ]
    assert values(surveillance.detect_structuring(make_ledger_df(spark, trades))) == [
        ("daily", day(0), day(199), 200, 1_800_000),
        ("twice", day(20), day(26), 2, 10_000),
        ("twice", day(50), day(52), 3, 10_500),
    ]


@pytest.fixture(scope="module")
def graph():
    """Build edges for four kinds of long chain, a star, a cycle, a random mesh and a self-loop."""
    rng = random.Random(0)
    nodes = [f"0x{number}" for number in rng.sample(range(10**6), 2_400)]
    chain = nodes[:600]
    star = nodes[600:900]
    cycle = nodes[900:907]
    mesh = nodes[907:1_500]
    bidirectional, junctions, left, right = nodes[1_500:1_800], *(
        nodes[1_800 + n :: 3] for n in range(3)
    )
    edges = [
        *zip(chain, chain[1:]),
        (chain[20], chain[250]),
        *zip([chain[1], *bidirectional], bidirectional),
        *zip(bidirectional[1:], bidirectional),
        (chain[1], junctions[0]),
        *(
            edge
            for branch in (left, right)
            for edge in (*zip(junctions, branch), *zip(branch, junctions[1:]))
        ),
        (chain[1], "0xa0"),
        *(
            (f"0x{a}{n}", f"0x{b}{n + 1}")
            for n in range(200)
            for a in "ab"
            for b in "ab"
        ),
        *((node, star[0]) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((rng.choice(mesh), rng.choice(mesh)) for _ in range(650)),
        ("0xself", "0xself"),
    ]
    anomalous_edges = {edges[0], *rng.sample(edges[-600:], 12)}
    return [
        (*edge, 1 if edge in anomalous_edges else rng.choice([0, None]))
        for edge in edges * 2
    ]


def bfs_distances(sources, neighbours) -> dict[str, tuple[int, str]]:
    """Map each reachable wallet to (hops, nearest source), breaking ties by smallest source."""
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = defaultdict(list)
        for wallet, (hops, source) in frontier.items():
            for neighbour in neighbours[wallet] - visited.keys():
                candidates[neighbour].append((hops + 1, source))
        frontier = {wallet: min(paths) for wallet, paths in candidates.items()}
        visited = visited | frontier
    return visited


def test_clusters_match_bfs_when_graph_is_split_across_tasks(spark, graph, monkeypatch):
    neighbours = defaultdict(set)
    for sender, receiver, _ in graph:
        neighbours[sender].add(receiver)
        neighbours[receiver].add(sender)
    expected = {}
    for wallet in sorted(neighbours):
        if wallet not in expected:
            members = bfs_distances([wallet], neighbours)
            expected |= {member: (member, wallet, len(members)) for member in members}

    monkeypatch.setattr(components, "_LINKS_PER_CHUNK", 100)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        actual = values(wallets.cluster_wallets(make_df(spark, graph, TRANSFER_SCHEMA)))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == sorted(expected.values())


def test_exposure_matches_bfs_in_far_fewer_iterations_than_hops(
    spark, graph, monkeypatch
):
    payees = defaultdict(set)
    for sender, receiver, _ in graph:
        payees[sender].add(receiver)
    expected = bfs_distances(
        [receiver for _, receiver, label in graph if label == 1], payees
    )

    extend_calls = []
    original_extend = wallets._extend
    monkeypatch.setattr(
        wallets,
        "_extend",
        lambda *args: extend_calls.append(1) or original_extend(*args),
    )
    actual = values(
        wallets.compute_exposure_hops(make_df(spark, graph, TRANSFER_SCHEMA))
    )
    assert actual == sorted(
        (wallet, *exposure) for wallet, exposure in expected.items()
    )
    assert max(hops for _, hops, _ in actual) > 350 and len(extend_calls) < 40
