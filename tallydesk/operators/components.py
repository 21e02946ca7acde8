"""Distributed connected components for graphs of any size."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.operators.kernels import component_roots
from tallydesk.sources.scratch import materialize

# Number of edges a task buffers before contracting them in memory.
_LINKS_PER_CHUNK = 500_000


def find_connected_components(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Map each ``node`` in the non-null ``pairs`` to its component's representative, ``leader``.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): each node is merged into the
    lowest-hashed node it is known to be connected to, and the smaller graph is contracted again
    with a new hash seed. This converges in a logarithmic number of iterations, even for long
    chains. Edges are partitioned by both endpoints, so high-degree nodes do not cause skew.
    """
    edges = materialize(_to_undirected_edges(pairs, one, other))
    mappings = []
    for seed in count():
        representatives = materialize(_find_representatives(edges, seed))
        mappings.append(representatives)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "low", representatives), "high", representatives
        ).where("low != high")
        edges = materialize(_to_undirected_edges(contracted, "low", "high"))
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(_relabel_nodes(mapping, "leader", components))
    return components


def _to_undirected_edges(pairs: DataFrame, one: str, other: str) -> DataFrame:
    endpoints = [F.least(one, other).alias("low"), F.greatest(one, other).alias("high")]
    return pairs.select(*endpoints).distinct()


def _relabel_nodes(
    rows: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    lookup = representatives.selectExpr(f"node AS {column}", "leader AS _next")
    relabeled = rows.join(lookup, column, "left").withColumn(
        column, F.coalesce("_next", column)
    )
    return relabeled.select(*rows.columns)


def _find_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hashed node connected to it within any single chunk of edges."""
    node_type = links.schema["low"].dataType.simpleString()
    hash_cols = {
        f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in links.columns
    }
    hashed_edges = links.withColumns(hash_cols)
    candidates = hashed_edges.mapInPandas(
        _make_contraction_udf(), f"node {node_type}, leader {node_type}, hash long"
    )
    representative = F.min(F.struct("hash", "leader"))["leader"]
    return candidates.groupBy("node").agg(representative.alias("leader"))


def _make_contraction_udf() -> (
    Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
):
    """Build the ``mapInPandas`` function for :func:`_find_representatives`.

    It is a closure so that it is serialized by value.
    """

    def contract(links: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([links["low_hash"], links["high_hash"]])
        hash_order = np.argsort(hashes)
        codes, nodes = pd.factorize(
            np.concatenate([links["low"], links["high"]])[hash_order]
        )
        endpoint_codes = np.empty_like(codes)
        endpoint_codes[hash_order] = codes
        node_hashes = np.empty(len(nodes), dtype=np.int64)
        node_hashes[endpoint_codes] = hashes
        roots = component_roots(*np.split(endpoint_codes, 2), len(nodes))
        return pd.DataFrame(
            {"node": nodes, "leader": nodes[roots], "hash": node_hashes[roots]}
        )

    def contract_in_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= _LINKS_PER_CHUNK:
                yield contract(pd.concat(chunk))
                chunk = []
        if chunk:
            yield contract(pd.concat(chunk))

    return contract_in_chunks
