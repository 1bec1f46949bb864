"""Connected components of a graph whose links are rows of a table.

Links are rewritten in turns until each node points straight at the smallest node of its
component. In one turn, every node first hands its smallest neighbour to the larger ones, then
every node does so for the smaller ones. A chain of n nodes takes about log(n) turns. A node with
very many links costs no more than others, since its smallest neighbour is found before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scrubline.sources import storage


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _turn(links: DataFrame) -> DataFrame:
    """Rewrite links (node, other), where node > other."""
    ends = F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other")))
    least = _least(links.select(F.inline(ends))).select(F.col("node").alias("other"), F.least("node", "least").alias("least"))
    # joins ask for nodes that aren't null; asking here gives both uses of the links the same plan, which then runs once
    links = links.join(least, "other").select("node", F.col("least").alias("other")).where("node is not null").distinct()
    met = links.join(_least(links), "node")
    return met.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")).where("node > other").distinct()


def _settled(links: DataFrame) -> bool:
    """Every node has one link, and it leads to a node without one."""
    ends = links.select("node", F.lit(1).alias("links"), F.lit(0).alias("is_end"))
    ends = ends.unionAll(links.select("other").distinct().select("other", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("is_end").alias("is_end")).where("links + is_end > 1").isEmpty()


def _settle(links: DataFrame) -> tuple[DataFrame, str]:
    """Links (node, other) rewritten until each leads to the smallest node of its component, and the folder with them."""
    links, folder = storage.stored(links)
    while not _settled(links):
        before = folder
        links, folder = storage.stored(_turn(links))
        storage.delete_own(links.sparkSession, before)
    return links, folder


def _members(links: DataFrame) -> DataFrame:
    """node and component, given settled links."""
    ends = links.select("other").distinct()
    return links.toDF("node", "component").unionAll(ends.select("other", "other"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, its smallest member, for every node of links (a, b) that some other node is linked with.

    The order and repetition of links change nothing, and a link with a null end or between a node
    and itself counts for nothing. Texts are numbered in their order first, so that the turns move
    numbers only. The result is stored in the session's shared folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    if not isinstance(links.schema["node"].dataType, StringType):
        return _members(_settle(links)[0])
    links, told = storage.stored(links)
    texts = links.select(F.explode(F.array("node", "other")).alias("text")).distinct().orderBy("text")
    numbers, numbered = storage.stored(texts.select("text", F.monotonically_increasing_id().alias("number")))
    by_text = lambda end: numbers.toDF(end, f"{end}_number")
    settled, turned = _settle(links.join(by_text("node"), "node").join(by_text("other"), "other").select("node_number", "other_number").toDF("node", "other"))
    by_number = lambda end: numbers.select(F.col("number").alias(end), F.col("text").alias(f"{end}_text"))
    named = _members(settled).join(by_number("node"), "node").join(by_number("component"), "component")
    members, _ = storage.stored(named.select("node_text", "component_text").toDF("node", "component"))
    for folder in (told, numbered, turned):
        storage.delete_own(links.sparkSession, folder)
    return members
