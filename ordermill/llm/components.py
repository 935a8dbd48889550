"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.shared import materialize, shared_files


def smallest_neighbours(links: DataFrame) -> DataFrame:
    """``node, component``: each node with the smallest of its neighbours and itself."""
    both = F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other")))
    return links.select(F.inline(both)).groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("component"))


def links_between(links: DataFrame, names: DataFrame) -> DataFrame:
    """What is left of links ``node, other`` once nodes are known by their component: one for each two tied components."""
    others = names.select(F.col("node").alias("other"), F.col("component").alias("other_component"))
    return (links.join(names, "node").join(others, "other").filter("component != other_component")
            .select(F.greatest("component", "other_component").alias("node"),
                    F.least("component", "other_component").alias("other")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (node, other)``; a component is named by its smallest node.

    Each round a node follows its smallest neighbour, that one's, and so on to
    the end.  Only links between different ends go on to the next round, so
    nearly all links are joined once, however many rounds there are.
    """
    with ExitStack() as files:
        # Files, as each round's size estimates then start afresh from what is really there.
        def written(df: DataFrame) -> DataFrame:
            return files.enter_context(shared_files(df))

        links, rounds = written(edges.select("node", "other").distinct()), []
        while not rounds or not links.isEmpty():
            names, moving = written(smallest_neighbours(links)), True
            while moving:
                further = names.select(F.col("node").alias("component"), F.col("component").alias("further"))
                moved = written(names.join(further, "component").select(
                    "node", F.col("further").alias("component"), (F.col("further") < F.col("component")).alias("moved")))
                names, moving = moved.drop("moved"), not moved.filter("moved").isEmpty()
            rounds.append(names)
            links = written(links_between(links, names))
        names = rounds.pop()
        while rounds:
            later = names.select(F.col("node").alias("component"), F.col("component").alias("later"))
            names = rounds.pop().join(later, "component", "left").select(
                "node", F.coalesce("later", "component").alias("component"))
        return materialize(names)
