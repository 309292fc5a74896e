"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.session import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    In each pass a node learns the smallest label among its neighbours and passes it on to the node that its own
    label names. Each then takes the label of its label. All nodes of a label thus move together, so the number of
    passes grows with the logarithm of the longest chain. Labels stay distributed. Each pass stores them as a table:
    a lost executor costs one pass at most, and the next pass is planned by their true size. Estimates carried
    over from pass to pass would multiply until they alone filled the driver's memory.
    """
    # Both directions come from one reading of each edge: edges may differ when they are computed again.
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    links = stored(edges.where("a <> b").select(F.inline(ways)).distinct())
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    while True:
        near = links.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        told = labels.join(near, labels.node == near.a).select("node", "label", F.least("label", "near").alias("best"))
        # A label is a node as well, one with a row of its own.
        heard = F.array(F.struct("node", "label", "best"), F.struct(F.col("label").alias("node"), F.lit(None).cast(labels.schema["label"].dataType).alias("label"), "best"))
        hooked = told.select(F.inline(heard)).groupBy("node").agg(F.max("label").alias("label"), F.min("best").alias("best"))
        above = hooked.select(F.col("node").alias("best"), F.col("best").alias("top"))
        moved = stored(hooked.join(above, "best").select("node", F.col("top").alias("label"), (F.col("top") < F.col("label")).alias("moved")))
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
