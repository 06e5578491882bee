"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from cardscope.llm.tables import LookupTable
from cardscope.operators.relational import explode_records
from cardscope.runtime.scratch import materialize

_EDGE_COLUMNS = ("left", "right")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` that has an edge to another node to its component's representative, ``leader``.

    ``edges_df`` has the bigint columns ``left`` and ``right``. Each iteration draws a new random order and contracts
    each node into the first of itself and its neighbours. This shrinks every component by a constant factor regardless
    of shape, so even a chain takes a logarithmic number of iterations (Bögeholz, Brand and Todor, 2020).
    """
    contractions = []
    edges_df = _deduplicate_edges(edges_df)
    while not contractions or not edges_df.isEmpty():
        leader_lookup = LookupTable(
            _select_min_hash_neighbours(edges_df, seed=len(contractions)), "node"
        )
        contractions.append(leader_lookup)
        for endpoint in _EDGE_COLUMNS:
            joined_df = leader_lookup.attach(
                edges_df, col(endpoint), "merged", _EDGE_COLUMNS
            )
            edges_df = joined_df.withColumn(endpoint, col("merged.leader")).drop(
                "merged"
            )
        edges_df = _deduplicate_edges(edges_df)

    nodes_df = contractions[0].rows
    for leader_lookup in contractions[1:]:
        joined_df = leader_lookup.attach(nodes_df, col("leader"), "merged", ["node"])
        nodes_df = joined_df.select(
            "node", coalesce("merged.leader", "leader").alias("leader")
        )
        if not leader_lookup.is_small:
            nodes_df = materialize(nodes_df)
    return nodes_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.select(
        least(*_EDGE_COLUMNS).alias("left"), greatest(*_EDGE_COLUMNS).alias("right")
    )
    return materialize(canonical_df.where(col("left") != col("right")).distinct())


def _select_min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    candidates_df = edges_df.select(
        explode_records(
            {"node": col(a), "choice": col(b)}
            for a in _EDGE_COLUMNS
            for b in _EDGE_COLUMNS
        )
    )
    return candidates_df.groupBy("node").agg(
        min_by("choice", xxhash64(lit(seed), "choice")).alias("leader")
    )
