"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.skew import skew_aware_join, left_join_dimensions
from orderlake.storage.scratch import materialize


def _choose_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each vertex with the lowest-ranked vertex among itself and its neighbours.

    The first iteration ranks by id, which immediately collapses stars centred on their smallest id.
    Later iterations rank by a fresh hash, so a chain of ascending ids contracts as fast as any other.
    """
    endpoints = F.col("source"), F.col("target")
    ranks = [
        F.xxhash64(endpoint, F.lit(iteration)) if iteration else endpoint
        for endpoint in endpoints
    ]
    return (
        edges.select(
            F.explode(F.array(*endpoints)).alias("vertex"),
            F.when(ranks[0] <= ranks[1], endpoints[0])
            .otherwise(endpoints[1])
            .alias("label"),
            F.least(*ranks).alias("rank"),
        )
        .groupBy("vertex")
        .agg(F.min_by("label", "rank").alias("label"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    contracted = left_join_dimensions(
        edges, {key: labels.toDF(key, f"{key}_label") for key in ("source", "target")}
    )
    return (
        contracted.filter(F.col("source_label") != F.col("target_label"))
        .select(
            F.least("source_label", "target_label").alias("source"),
            F.greatest("source_label", "target_label").alias("target"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component `label` for each `vertex` of the undirected `source`-`target` edges.

    Each iteration merges vertices with the same label, which shrinks the graph by a constant factor
    on average. The number of iterations is therefore logarithmic in the size of the largest component,
    regardless of its diameter, and the total work is linear in the number of edges.
    """
    edges = materialize(edges.select("source", "target"))
    label_history = []
    while not label_history or not edges.isEmpty():
        label_history.append(materialize(_choose_labels(edges, len(label_history))))
        edges = materialize(_contract_edges(edges, label_history[-1]))

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        relabelled = skew_aware_join(
            previous_labels, labels.toDF("label", "final_label"), ["label"]
        )
        labels = materialize(
            relabelled.select(
                "vertex", F.coalesce("final_label", "label").alias("label")
            )
        )
    return labels
