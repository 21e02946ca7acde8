"""Graph analysis of on-chain transfers: wallet clustering and exposure to anomalies."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydesk.functions.memo import memo_value
from tallydesk.operators.components import find_connected_components
from tallydesk.operators.extraction import with_memo
from tallydesk.operators.rows import union_by_name
from tallydesk.sources.scratch import materialize

ADDRESS_PREFIX = "0x"

# Most paths end within this many hops. Shortcut edges are only worth building for longer ones.
_HOPS_BEFORE_SHORTCUTS = 8
_MAX_DOUBLINGS = 4
# Maximum in-degree that shortcut edges can give a wallet, which bounds the number of edges.
_MAX_PAYERS = 16
_MAX_HOPS = 2**31 - 1


def select_wallet_transfers(events: DataFrame) -> DataFrame:
    """Select ledger events between two wallet addresses, so the custody account creates no edges."""
    memo_keys = {"sender": "wallet_from", "receiver": "wallet_to"}
    parsed = with_memo(events).select(
        *(
            memo_value(F.col("memo"), key).alias(name)
            for name, key in memo_keys.items()
        ),
        "known_anomaly",
    )
    sender_is_wallet, receiver_is_wallet = (
        F.col(name).startswith(ADDRESS_PREFIX) for name in memo_keys
    )
    return parsed.filter(sender_is_wallet & receiver_is_wallet)


def cluster_wallets(transfers: DataFrame) -> DataFrame:
    """Label each wallet with its connected component's ID (the smallest address) and size."""
    members = find_connected_components(
        transfers, "sender", "receiver"
    ).withColumnRenamed("node", "wallet")
    clusters = members.groupBy("leader").agg(
        F.min("wallet").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return members.join(materialize(clusters), "leader").drop("leader")


def compute_exposure_hops(transfers: DataFrame) -> DataFrame:
    """Find wallets downstream of an anomalous transfer, with their hop count and nearest origin.

    An origin is the receiver of a transfer labelled anomalous; ties go to the smallest address.
    Each iteration extends only the paths that improved in the previous one.
    """
    edges = materialize(
        transfers.groupBy("sender", "receiver").agg(
            F.expr("bool_or(known_anomaly <=> 1) AS anomalous"), F.expr("1L AS length")
        )
    )
    origins = edges.filter("anomalous").selectExpr(
        "receiver AS wallet", "struct(0L AS hops, receiver AS origin) AS trail"
    )
    frontier = reached = materialize(origins.distinct())
    settled = []
    for iteration in count(1):
        if frontier.isEmpty():
            break
        if iteration % _HOPS_BEFORE_SHORTCUTS == 0:
            # Every undiscovered path is longer than the shortest path on the frontier.
            is_final = (
                F.col("trail.hops") <= frontier.agg(F.min("trail.hops")).first()[0]
            )
            shortest_paths = materialize(_select_shortest_paths(reached))
            settled.append(shortest_paths.filter(is_final))
            reached = shortest_paths.filter(~is_final)
            edges = materialize(
                edges.join(settled[-1], F.expr("receiver = wallet"), "left_anti")
            )
            edges = _with_shortcuts(
                edges, reached, min(iteration // _HOPS_BEFORE_SHORTCUTS, _MAX_DOUBLINGS)
            )
        frontier = materialize(_extend(frontier, edges, reached))
        reached = union_by_name(reached, frontier)
    return union_by_name(*settled, _select_shortest_paths(reached)).selectExpr(
        "wallet", "INT(trail.hops) AS hops", "trail.origin AS origin_wallet"
    )


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("wallet").agg(F.min("trail").alias("trail"))


def _extend(frontier: DataFrame, edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Expand the frontier by one edge, keeping paths that improve on a wallet's best known path."""
    candidate_paths = edges.join(
        frontier.withColumnRenamed("wallet", "sender"), "sender"
    ).selectExpr(
        "receiver AS wallet",
        "struct(trail.hops + length AS hops, trail.origin) AS trail",
    )
    known_paths = reached.selectExpr("wallet AS known_wallet", "trail AS known_trail")
    is_dominated = F.expr("wallet = known_wallet AND known_trail <= trail")
    return _select_shortest_paths(candidate_paths).join(
        known_paths, is_dominated, "left_anti"
    )


def _with_shortcuts(
    edges: DataFrame, reached: DataFrame, max_doublings: int
) -> DataFrame:
    """Apply path doubling to unvisited chains up to ``max_doublings`` times, preserving distances.

    Every path through an unvisited wallet comes from one of its predecessors, so its outgoing edges
    can start at those instead. In a chain, even one with interleaved branches, a wallet's
    predecessors share their own predecessors, so its in-degree does not grow. A long chain thus
    takes a few iterations instead of one per hop. If a wallet's in-degree would exceed
    ``_MAX_PAYERS``, as in a dense subgraph, its incoming edges are left unchanged.
    """
    receiver_window = Window.partitionBy("receiver")
    for _ in range(max_doublings):
        low_in_degree = (
            edges.groupBy("receiver").count().filter(F.col("count") <= _MAX_PAYERS)
        )
        eligible_wallets = low_in_degree.join(
            reached, F.expr("receiver = wallet"), "left_anti"
        )
        incoming_edges = materialize(
            edges.join(materialize(eligible_wallets), "receiver", "left_semi")
        )
        predecessors = incoming_edges.selectExpr(
            "receiver AS sender", "struct(sender, length) AS via"
        )
        shortcuts = materialize(
            incoming_edges.join(predecessors, "sender", "left")
            .groupBy(F.expr("nvl(via.sender, sender) AS sender"), "receiver")
            .agg(
                F.expr("min(length + nvl(via.length, 0)) AS length"),
                F.expr("count(via) skips"),
            )
            # Edge lengths only grow without bound in an unreachable cycle of eligible wallets.
            .filter(f"sender != receiver AND length <= {_MAX_HOPS}")
            .withColumn("payers", F.count("*").over(receiver_window))
            .withColumn("skips", F.sum("skips").over(receiver_window))
            .filter(f"payers <= {_MAX_PAYERS} AND skips > 0")
            .select("sender", "receiver", "length")
        )
        if shortcuts.isEmpty():
            break
        edges = materialize(
            union_by_name(edges.join(shortcuts, "receiver", "left_anti"), shortcuts)
        )
    return edges
