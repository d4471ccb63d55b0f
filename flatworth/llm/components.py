"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and each iteration is materialised before the next. To avoid skew, the edges of a hub
(a node with more edges than an average shuffle partition) stay distributed across tasks, and its minimum neighbour
is computed with an aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    when,
)

from flatworth.operators.joins import MIN_HOT_KEY_ROWS
from flatworth.session import get_shuffle_partitions, create_local_df
from flatworth.sources.sinks import stage_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has bigint endpoints ``a`` and ``b``. Root nodes get no output row. Self-loops, duplicate edges
    and edges with a null endpoint are ignored.
    """
    spark = input_edges.sparkSession
    edges = _stage_edges(input_edges)
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        hub_threshold = max(
            2 * edges.count() / get_shuffle_partitions(spark), MIN_HOT_KEY_ROWS
        )
        stats = (
            symmetric_edges.groupBy("node")
            .agg(count("*").alias("degree"), F.min("other").alias("lowest"))
            .groupBy(when(col("degree") > hub_threshold, col("node")).alias("hub"))
            .agg(
                F.min("lowest").alias("lowest"),
                expr("bool_or(lowest < node AND degree > 1) AS unsettled"),
            )
            .collect()
        )
        if not any(row.unsettled for row in stats):
            return edges.toDF("node", "root")
        hubs = create_local_df(
            spark,
            (row[:2] for row in stats if row.hub is not None),
            "node bigint, known bigint",
        )

        large_star = (
            _with_min_neighbour(symmetric_edges, hubs)
            .where("other > node")
            .selectExpr("other AS node", "lowest AS other")
        )
        small_star = _with_min_neighbour(large_star, hubs).selectExpr(
            "explode(array(node, other)) AS a", "lowest AS b"
        )
        edges = _stage_edges(small_star)


def _stage_edges(input_edges: DataFrame) -> DataFrame:
    edges = input_edges.where("a <> b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    return stage_table(edges.distinct(), "edges")


def _with_min_neighbour(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of each ``node`` and its neighbours in ``other``."""
    node_window = Window.partitionBy(
        "node", when(col("known").isNotNull(), col("other"))
    )
    min_neighbour = least("node", coalesce("known", F.min("other").over(node_window)))
    return edges.join(broadcast(hubs), "node", "left").withColumn(
        "lowest", min_neighbour
    )
