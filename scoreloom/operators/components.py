"""Connected components of a graph stored as an edge list."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.sources.workspace import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``one``, ``other``) with a representative ``component`` node.

    In each iteration, every node is merged into its neighbour with the lowest hash, unless its own
    hash is lower. Reseeding the hash each time shrinks any graph, even a long chain, by a constant
    factor on average, so the number of iterations is logarithmic and each is smaller than the last
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    for seed in count():
        mappings.append(materialize(_choose_representatives(edges, seed)))
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, mappings[-1]), links=F.count("*")
        )
        if not metrics["links"]:
            break

    # Compose the mappings from smallest to largest so that the full node table is joined only once.
    labels = mappings.pop().withColumnRenamed("leader", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(
        hash_node("one") < hash_node("other"), F.col("one")
    ).otherwise(F.col("other"))
    endpoints = edges.select(
        F.explode(F.array("one", "other")).alias("node"), min_hash_node.alias("lower")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("lower", hash_node("lower")).alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    endpoint_cols = ["first", "second"]
    return (
        edges.join(representatives.toDF("one", "first"), "one")
        .join(representatives.toDF("other", "second"), "other")
        .where(F.col("first") != F.col("second"))
        .select(
            F.least(*endpoint_cols).alias("one"),
            F.greatest(*endpoint_cols).alias("other"),
        )
        .distinct()
    )
