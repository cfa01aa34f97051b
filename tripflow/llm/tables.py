"""Intermediate tables and connected components shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, not a re-computation.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(nodes: DataFrame, links: DataFrame, label: str = "components") -> DataFrame:
    """Give every node the smallest node it reaches: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b`` in any direction, repeats allowed.  Each round takes the smallest
    component among a node's neighbours, then that component's own component, so long chains halve.
    The rounds end when nothing changes; only that one flag reaches the driver.
    """
    ends = saved(links.selectExpr("a", "b").union(links.selectExpr("b", "a")).distinct(), f"{label}-links")
    now = nodes.selectExpr("node", "node as component")
    while True:
        near = (ends.join(now.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        closer = now.join(near, "node", "left").select("node", "component", F.least("component", "near").alias("next"))
        jump = now.selectExpr("node as next", "component as jump")
        new = saved(closer.join(jump, "next", "left")
                    .select("node", F.least("next", "jump").alias("component"),
                            (F.least("next", "jump") < F.col("component")).alias("moved")), label)
        now = new.select("node", "component")
        if new.filter("moved").isEmpty():
            return now
