"""Connected components by iterative graph contraction.

See Boegeholz, Brand and Todor, "In-database Connected Component Analysis" (2020).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tripyard.operators.joins import lookup_join
from tripyard.storage import materialize


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Map each ``node`` in the (``a``, ``b``) edge list to its ``component``, a representative node.

    Each iteration maps every node to its minimum neighbour in hash order, which shrinks the graph
    by a constant fraction on average. Each seed is used for two iterations, enough to collapse any
    star. Every iteration is materialized in ``folder``, which the result still reads from.
    """
    edges, mappings = edges.select("a", "b"), []
    while not (mappings and edges.isEmpty()):
        step = len(mappings)
        mapping = materialize(
            _find_min_neighbours(edges, seed=step // 2), f"{folder}/moves-{step}"
        )
        contracted = relabel_nodes(
            relabel_nodes(edges, "a", mapping), "b", mapping
        ).filter("a != b")
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(
            contracted.select(*endpoints).distinct(), f"{folder}/links-{step}"
        )
        mappings.append(mapping)
    return reduce(
        lambda acc, prev: relabel_nodes(prev, "component", acc), reversed(mappings)
    )


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    joined = lookup_join(df, components.toDF("node", "label"), {column: "node"})
    return joined.withColumn(column, coalesce("label", column)).drop("label")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return struct(
            xxhash64(column, lit(seed)).alias("rank"), col(column).alias("id")
        )

    min_endpoint = least(sort_key("a"), sort_key("b")).alias("least")
    candidates = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return candidates.groupBy("node").agg(F.min("least").id.alias("component"))
