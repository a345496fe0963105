"""Iterative graph algorithms on DataFrames.

Every pass is a few joins and aggregations whose result is written to the shared folder, so plans
stay short and a lost executor costs one pass at most. No node's neighbours are ever gathered in a
list, so hubs are harmless. None of the algorithms has a limit on its number of passes.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.columns import union_all
from tripmart.operators.joins import skew_join
from tripmart.sources.scratch import materialize

_MERGE_FAN_IN = 16


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node other than its component's least node, the root.

    ``links`` has the columns ``node`` and ``neighbour``. Alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never
    add links and about halve the length of chains in each pass.
    """
    downward = links.filter("node <> neighbour").selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS root"
    )
    edges = materialize(downward.distinct()).rows
    while True:
        below_root = _min_neighbours(edges).withColumnRenamed("node", "root")
        large_star = skew_join(edges, below_root, ["root"], "left").selectExpr(
            "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
        )
        small_star = skew_join(
            large_star, _min_neighbours(large_star), ["node"]
        ).selectExpr(
            "if(root = lowest, node, root) AS node",
            "lowest AS root",
            "moved OR root <> lowest AS moved",
        )
        merged = small_star.groupBy("node", "root").agg(F.expr("max(moved) AS moved"))
        result = materialize(merged, count_if="moved")
        edges = result.rows.drop("moved")
        if not result.matching:
            return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(root) AS lowest"))


def follow_pointers(nodes: DataFrame) -> DataFrame:
    """Walk from every node along its single pointer, doubling the stride in each pass.

    ``nodes`` has one row per ``node`` with its ``pointer``, possibly null. The result adds how
    the walk ends: ``ending`` is 'complete' at a node without a pointer, 'broken' at one that
    points to no node, and 'cycle' if it never does. ``last`` is that final node and ``depth`` the
    pointers followed to it; both are null for a cycle.
    """
    nodes = materialize(nodes).rows
    roots = nodes.filter("pointer IS NULL").selectExpr(
        "node", "node AS last", "0L AS depth", "'complete' AS ending"
    )
    # The first step settles all that the roots can tell, so the passes never read them.
    targets = nodes.selectExpr("node AS pointer", "pointer IS NULL AS is_root")
    first_step = skew_join(
        nodes.filter("pointer IS NOT NULL"), targets, ["pointer"], "left"
    )
    advanced = first_step.selectExpr(
        "node",
        "if(is_root IS NULL, node, pointer) AS last",
        "if(is_root IS NULL, 0L, 1L) AS depth",
        "CASE WHEN is_root IS NULL THEN 'broken' WHEN is_root THEN 'complete' END AS ending",
    )
    walks = materialize(advanced, count_if="ending IS NULL")
    open_before = None
    # Every finite walk that is still open passes through one that has just ended, so once a pass
    # ends no walk, only cycles are left.
    while walks.matching not in (0, open_before):
        open_before = walks.matching
        ahead = walks.rows.selectExpr(
            "node AS last", "struct(last, depth, ending) AS ahead"
        )
        doubled = skew_join(
            walks.rows.filter("ending IS NULL"), ahead, ["last"]
        ).selectExpr(
            "node", "ahead.last", "depth + ahead.depth AS depth", "ahead.ending"
        )
        advanced = union_all([walks.rows.filter("ending IS NOT NULL"), doubled])
        walks = materialize(advanced.hint("rebalance"), count_if="ending IS NULL")
    return union_all([roots, walks.rows]).selectExpr(
        "node",
        "if(ending IS NULL, NULL, last) AS last",
        "if(ending IS NULL, NULL, depth) AS depth",
        "coalesce(ending, 'cycle') AS ending",
    )


def shortest_paths(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """``(node, distance, source)`` for every reachable node; ties go to the least source.

    ``arcs`` has the columns ``node``, ``neighbour`` and a ``length`` that is not negative, and is
    read in every pass. ``sources`` has ``node`` and the ``source`` value that stands for it.

    Each pass offers the labels that have just improved to their neighbours, and writes only the
    offers that improve a label again. Chains get shortcuts first, so that crossing one takes
    passes in proportion to the logarithm of its length.
    """
    arcs = arcs.select("node", "neighbour", "length")
    arcs = union_all([arcs, *_build_shortcut_arcs(arcs)])
    zero = F.lit(0).cast(arcs.schema["length"].dataType).alias("distance")
    frontier = materialize(_min_distance_labels(sources.select("node", zero, "source")))
    written = [frontier]
    while frontier.row_count:
        offers = skew_join(arcs, frontier.rows, ["node"]).selectExpr(
            "neighbour AS node", "distance + length AS distance", "source"
        )
        # Written out, a few offers are known to be few, and the earlier labels are only scanned.
        offers = materialize(_min_distance_labels(offers)).rows
        labels = union_all(table.rows for table in written)
        rivals = skew_join(labels, offers.select("node"), ["node"], "left_semi")
        # On a tie the old label wins, because false sorts before true.
        contest = rivals.withColumn("is_new", F.lit(False)).unionByName(
            offers.withColumn("is_new", F.lit(True))
        )
        frontier = materialize(
            _min_distance_labels(contest).filter("is_new").drop("is_new")
        )
        written = sorted([*written, frontier], key=lambda table: table.row_count)
        if len(written) == 2 * _MERGE_FAN_IN:
            smallest = union_all(table.rows for table in written[:_MERGE_FAN_IN])
            written[:_MERGE_FAN_IN] = [materialize(_min_distance_labels(smallest))]
    return _min_distance_labels(union_all(table.rows for table in written))


def _min_distance_labels(labels: DataFrame) -> DataFrame:
    least = F.min(F.struct(*labels.columns[1:])).alias("best")
    return labels.groupBy("node").agg(least).select("node", "best.*")


def _build_shortcut_arcs(arcs: DataFrame) -> Iterator[DataFrame]:
    """Arcs that span 2, 4, 8 and more links, wherever a walk has only one way to go on.

    A walk is known by its first arc, and knows its ``last`` node and the ``onward`` one. Two walks
    of one stride join into one of the next. If both have the same ``least`` node they have run
    round a cycle, which shortens nothing.
    """
    links = arcs.filter("node <> neighbour").groupBy("node", "neighbour")
    links = links.agg(F.expr("min(length) AS length"))
    exits = links.groupBy(F.col("node").alias("neighbour")).agg(
        F.expr("min(neighbour) AS one"),
        F.expr("max(neighbour) AS other"),
        F.expr("count(*) ways"),
    )
    first_steps = skew_join(
        links, exits.filter("ways <= 2"), ["neighbour"], "left"
    ).selectExpr(
        "node",
        "neighbour",
        "length",
        "node AS least",
        "neighbour AS last",
        """CASE WHEN one = other THEN nullif(one, node)
                WHEN one = node THEN other WHEN other = node THEN one END AS onward""",
    )
    walks = materialize(first_steps, count_if="onward IS NOT NULL")
    while walks.matching:
        ahead = walks.rows.selectExpr(
            "node AS last",
            "neighbour AS onward",
            "struct(length, least, last, onward) AS ahead",
        )
        joined = skew_join(
            walks.rows.filter("onward IS NOT NULL"), ahead, ["last", "onward"]
        )
        doubled = joined.filter("least <> ahead.least").selectExpr(
            "node",
            "neighbour",
            "length + ahead.length AS length",
            "least(least, ahead.least) AS least",
            "ahead.last",
            "ahead.onward",
        )
        walks = materialize(doubled, count_if="onward IS NOT NULL")
        yield walks.rows.selectExpr("node", "last AS neighbour", "length")
