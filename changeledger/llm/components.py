"""Connected components of a graph that is only ever held as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """The smallest node that links ``a, b`` lead to: ``node, component`` for every node with a link.

    Every node repeatedly takes the smallest label around it, then its label's own label, so chains shrink by
    half at least in each pass.  Each pass is written to ``path``, which cuts the lineage and lets adaptive
    execution split the join when one component holds a large part of the nodes.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("label"), F.lit(True).alias("moved")), "labels-0")
    step = 0
    while not labels.where("moved").isEmpty():
        step += 1
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("upper"))
        short = stored(labels.select("node", "label").join(above, "label")
                       .select("node", F.col("label").alias("before"), F.least("label", "upper").alias("label")), f"short-{step}")
        near = (both.join(short.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        label = F.least("label", "near")
        labels = stored(short.join(near, "node").select("node", label.alias("label"), (label < F.col("before")).alias("moved")),
                        f"labels-{step}")
    return labels.select("node", F.col("label").alias("component"))
