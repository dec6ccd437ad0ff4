"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame, functions as F

from tierline.llm.batches import written


def components(links: DataFrame, most_rounds: int = 50) -> DataFrame:
    """``node, component`` (its least node) of every node in ``links`` (a, b).

    Each round points all neighbours of a node, then the node and its lesser
    neighbours, to the least of them, so chains halve and stars form.  The
    tables stay as large as the links.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    for _ in range(most_rounds):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        after = written(small, "links")
        same = after.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first() == edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        edges = after
        if same:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
    raise RuntimeError(f"components have not settled after {most_rounds} rounds")
