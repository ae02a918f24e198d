"""Graph operators over edge tables: resolving reply chains to their roots and counting
distinct neighbours per node."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage, cut_lineage_observed
from sparkfold.sources.tables import union_all

_OPEN, _DONE, _BROKEN = 0, 1, 2


def resolve_roots(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Root and depth of every node of a parent-pointer forest, by pointer jumping.

    ``nodes`` holds one row per node with its parent (null for a root). Each round, every
    unresolved node jumps to its pointer's pointer, so a chain of length ``d`` resolves in
    about ``log2(d)`` rounds. A chain that reaches a missing parent, or that leads into a
    loop, gets a null root and depth; loops are recognised by a round that resolves no
    node (or, at the latest, by the pointer distance exceeding the node count).

    Nodes that are settled stay in the part that settled them, and a round writes only
    the nodes it stepped. A round looks up only the nodes that open nodes point at (a
    semi-join with their distinct pointers, which Spark can broadcast once few nodes are
    open), so late rounds neither rewrite nor shuffle the settled majority.
    Every round is written to the shared checkpoint folder, so the plan stays small and a
    lost executor recomputes one round only.

    Returns (node, root_id, depth).
    """
    base = nodes.select(F.col(node).alias("node"), F.col(parent).alias("ptr"))
    state = base.select(
        "node",
        F.when(F.col("ptr").isNull(), F.lit(_DONE)).otherwise(F.lit(_OPEN)).alias("status"),
        "ptr",
        F.when(F.col("ptr").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.when(F.col("ptr").isNull(), F.col("node")).alias("root"),
    )
    state, seen = cut_lineage_observed(
        state, nodes=F.count(F.lit(1)), open=F.count_if(F.col("status") == _OPEN))
    max_rounds = max(1, math.ceil(math.log2(max(seen["nodes"], 2)))) + 1
    settled = [state.where(F.col("status") != _OPEN)]
    open_nodes = state.where(F.col("status") == _OPEN)
    previous_open = None
    for _ in range(max_rounds):
        # Every round resolves at least one node of each open chain that ends at a root
        # or a missing parent; a round that resolves nothing leaves only loops.
        if seen["open"] == 0 or seen["open"] == previous_open:
            break
        previous_open = seen["open"]
        targets = open_nodes.select(F.col("ptr").alias("node")).distinct()
        lookup = union_all(settled + [open_nodes]).join(targets, "node", "left_semi")
        lookup = lookup.select(F.col("node").alias("ptr"), F.col("status").alias("p_status"),
                               F.col("ptr").alias("p_ptr"), F.col("dist").alias("p_dist"),
                               F.col("root").alias("p_root"))
        stepped = open_nodes.join(lookup, "ptr", "left").select(
            "node",
            F.when(F.col("p_status").isNull(), F.lit(_BROKEN))
             .otherwise(F.col("p_status")).alias("status"),
            F.when(F.col("p_status") == _OPEN, F.col("p_ptr")).alias("ptr"),
            (F.col("dist") + F.coalesce(F.col("p_dist"), F.lit(0))).alias("dist"),
            F.when(F.col("p_status") == _DONE, F.col("p_root")).alias("root"),
        )
        stepped, seen = cut_lineage_observed(stepped,
                                             open=F.count_if(F.col("status") == _OPEN))
        settled.append(stepped.where(F.col("status") != _OPEN))
        open_nodes = stepped.where(F.col("status") == _OPEN)
    return union_all(settled + [open_nodes]).select(
        F.col("node").alias(node),
        F.when(F.col("status") == _DONE, F.col("root")).alias("root_id"),
        F.when(F.col("status") == _DONE, F.col("dist")).cast("int").alias("depth"))


def below_marked(nodes: DataFrame, node: str, parent: str, marked: DataFrame) -> DataFrame:
    """Nodes whose chain of parents leads to a node of ``marked`` (column ``row_id``), without
    the marked ones: one column ``row_id``.

    Each round doubles how far every node looks up its chain, so a chain of length ``d`` takes
    about ``log2(d)`` rounds. Nodes that only lead round a loop are never reached. When a round
    finds nothing, no node further down can lead to a marked one either. A round keeps only
    nodes that are still undecided and have something above them.
    """
    rows = (nodes.select(F.col(node).alias("row_id"), F.col(parent).alias("above"))
            .where(F.col("row_id").isNotNull()).join(marked, "row_id", "left_anti"))
    reached, found = marked.where(F.col("row_id").isNotNull()), []
    undecided = cut_lineage(rows.where(F.col("above").isNotNull()))
    while True:
        known = reached.select(F.col("row_id").alias("above"), F.lit(True).alias("hit"))
        step, seen = cut_lineage_observed(undecided.join(known, "above", "left"), hits=F.count_if("hit"))
        if not seen["hits"]:
            break
        found.append(step.where("hit").select("row_id"))
        reached = reached.union(found[-1])
        # Look up the parent's own view: twice as far as before.
        further = step.where("hit IS NULL")
        higher = step.select(F.col("row_id").alias("above"), F.col("above").alias("higher"))
        undecided = further.join(higher, "above").select("row_id", F.col("higher").alias("above"))
    return union_all(found) if found else reached.limit(0)


def distinct_degrees(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Per node, the number of distinct other nodes pointing at it (``in_n``) and that it
    points at (``out_n``). Self edges and nulls are ignored.

    Pairs are de-duplicated once (spread by the pair, so a very popular node does not
    land on one task); each pair then counts once for each of its two ends in a single
    aggregate that combines map-side. Returns (node, in_n, out_n) for nodes with an edge.
    """
    pairs = (edges.select(F.col(source).alias("_s"), F.col(target).alias("_t"))
             .where(F.col("_s").isNotNull() & F.col("_t").isNotNull()
                    & (F.col("_s") != F.col("_t")))
             .distinct())
    ends = pairs.select(F.inline(F.array(
        F.struct(F.col("_t").alias("node"), F.lit(1).alias("_in"), F.lit(0).alias("_out")),
        F.struct(F.col("_s").alias("node"), F.lit(0).alias("_in"), F.lit(1).alias("_out")))))
    return ends.groupBy("node").agg(F.sum("_in").cast("bigint").alias("in_n"),
                                    F.sum("_out").cast("bigint").alias("out_n"))
