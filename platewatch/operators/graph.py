"""Connected components of large graphs by iterative minimum-label propagation.

Every node starts with its own label; each round, a node takes the least
label among itself and its neighbours, until no label changes.  Edges of hub
nodes (a plate reported by thousands of authors) meet their labels map-side
through a size-bounded broadcast, and each round's labels are checkpointed to
the shared folder so lineage stays short however many rounds the graph needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions.authors import ANONYMOUS_NAMES
from platewatch.plans.skew import HOT_KEY_FRACTION, join_per_key, split_hot_keys
from platewatch.session import materialize


def connected_components(edges: DataFrame, nodes: DataFrame,
                         fraction: float = HOT_KEY_FRACTION) -> DataFrame:
    """``node, label``: label = least node id (string order) of the node's component.

    ``edges`` has string columns ``src, dst`` (undirected); ``nodes`` has
    ``node`` and may include isolated nodes.  Edges are split once by the
    degree of their source: edges of hub nodes (degree at least ``fraction``
    of all edge ends, so at most 1 / fraction hubs) meet their labels through
    a broadcast, the rest through an ordinary shuffle join.
    """
    both = materialize(edges.select("src", "dst")
                       .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                       .where(F.col("src") != F.col("dst")).distinct())
    degree = both.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    hot, _ = split_hot_keys(degree, "_deg", fraction)
    hubs = materialize(hot.select("src"))
    hub_edges = materialize(both.join(F.broadcast(hubs), "src", "left_semi"))
    other_edges = materialize(both.join(F.broadcast(hubs), "src", "left_anti"))
    labels = materialize(nodes.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        as_src = labels.select(F.col("node").alias("src"), "label")
        hub_labels = F.broadcast(as_src.join(F.broadcast(hubs), "src", "left_semi"))
        offers = (hub_edges.join(hub_labels, "src")
                  .unionByName(other_edges.join(as_src, "src"))
                  .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer")))
        updated = materialize(
            labels.join(offers, "node", "left")
            .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"),
                    (F.coalesce("offer", "label") < F.col("label")).alias("_changed")))
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels
        labels = _shortcut(labels, fraction)


def _shortcut(labels: DataFrame, fraction: float) -> DataFrame:
    """Pointer jumping: each node also takes the label of its label.

    Labels are node ids, so a label can be looked up like any node; this
    halves the remaining distance to the component's least node each round,
    so the number of rounds grows with the logarithm of the component's
    diameter instead of the diameter.  Many nodes share one label (a big
    component), so the lookup joins through :func:`join_per_key`, which sends
    the most shared labels through a bounded broadcast.
    """
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    lookup = labels.select(F.col("node").alias("label"), F.col("label").alias("_ll"))
    keyed = counts.join(lookup, "label")
    jumped = join_per_key(labels, keyed, ["label"], "_n", fraction=fraction)
    return materialize(jumped.select("node", F.least("label", "_ll").alias("label")))


def reporting_clusters(reports: DataFrame) -> DataFrame:
    """Plates connected through the named authors who reported them.

    Nodes are plates (as stored) and named authors (not NULL, not an
    anonymous placeholder); each report links its author and plate.  Per
    plate: the least plate of its component and the component's plate and
    author counts.  Plates sort before authors in node ids, so the component
    label is always its least plate.
    """
    plates = reports.select(F.concat(F.lit("0"), "license_plate").alias("node")).distinct()
    named = reports.where(F.col("author_name").isNotNull() & ~F.col("author_name").isin(*ANONYMOUS_NAMES))
    edges = named.select(F.concat(F.lit("1"), "author_name").alias("src"),
                         F.concat(F.lit("0"), "license_plate").alias("dst")).distinct()
    nodes = plates.unionByName(edges.select(F.col("src").alias("node"))).distinct()
    labels = connected_components(edges, nodes)
    sizes = (labels.groupBy("label")
             .agg(F.count_if(F.substring("node", 1, 1) == "0").alias("plates_in_component"),
                  F.count_if(F.substring("node", 1, 1) == "1").alias("authors_in_component")))
    return (labels.where(F.substring("node", 1, 1) == "0").join(sizes, "label")
            .select(F.expr("substring(node, 2)").alias("license_plate"),
                    F.expr("substring(label, 2)").alias("component"),
                    "plates_in_component", "authors_in_component"))
