"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.staging import stored


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges from ``high`` to a smaller ``low``.

    The result has the same two columns, with one row per node except each component's minimum.
    The large-star and small-star steps of Kiveris et al. (2014) alternate until convergence, which
    takes a polylogarithmic number of iterations. Each iteration is materialized. High-degree nodes
    only appear on the ``low`` side of a join whose skewed partitions Spark can split.
    """
    edges_df = stored(edges_df.select("high", "low"), "links")
    while True:
        min_neighbours_df = edges_df.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("lower")
        )
        large_star_df = edges_df.join(
            stored(min_neighbours_df, "least"), "low", "left"
        ).select(
            "high",
            F.coalesce("lower", "low").alias("low"),
            F.isnotnull("lower").alias("moved"),
        )
        min_node = F.min("low").over(Window.partitionBy("high"))
        small_star_df = large_star_df.select(
            F.when(F.col("low") > min_node, F.col("low"))
            .otherwise(F.col("high"))
            .alias("node"),
            min_node.alias("lowest"),
            (F.col("moved") | (F.col("low") > min_node)).alias("moved"),
        )
        grouped_edges = small_star_df.groupBy(
            F.col("node").alias("high"), F.col("lowest").alias("low")
        )
        edges_df = stored(grouped_edges.agg(F.max("moved").alias("moved")), "links")
        if edges_df.filter("moved").isEmpty():
            return edges_df.drop("moved")
