"""How tightly a graph's vertices are knit: cores and triangles.

Links have no direction; repeated links and links of a vertex to itself don't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.sources.storage import checkpoint_dir


def contacts(links: DataFrame) -> DataFrame:
    """(id, other) for every pair of linked vertices, in both directions; checkpointed."""
    checkpoint_dir(links.sparkSession)
    known = links.where("src != dst")
    return known.select(F.col("src").alias("id"), F.col("dst").alias("other")).union(known.select("dst", "src")).distinct().checkpoint()


def _all_vertices(people: DataFrame, links: DataFrame) -> DataFrame:
    ids = people.select("id").union(links.select("src")).union(links.select("dst"))
    return ids.where("id IS NOT NULL").distinct()


def cores(people: DataFrame, links: DataFrame) -> DataFrame:
    """(id, contacts, core) for every vertex; core = the deepest k-core that holds it.

    Every vertex starts at its number of contacts and falls to the greatest k for which
    k of its contacts stand at k or more, until none falls (Montresor et al., 2011).  A
    hub's contacts are counted by where they stand, so they are never gathered.
    """
    pairs = contacts(links)
    degrees = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("contacts")).checkpoint()
    now = degrees.select("id", F.col("contacts").alias("core"))
    at_least = Window.partitionBy("id").orderBy(F.desc("stand"))
    while True:
        stands = pairs.join(now.select(F.col("id").alias("other"), F.col("core").alias("stand")), "other")
        counted = stands.groupBy("id", "stand").agg(F.count(F.lit(1)).alias("n"))
        # The greatest k is either where so many stand, or how many stand higher.
        held = counted.select("id", F.least("stand", F.sum("n").over(at_least)).alias("held"))
        reached = held.groupBy("id").agg(F.max("held").alias("held"))
        after = now.join(reached, "id").select("id", F.least("core", "held").alias("core"), (F.col("held") < F.col("core")).alias("fell")).checkpoint()
        now = after.drop("fell")
        if not after.where("fell").limit(1).count():
            break
    return _all_vertices(people, links).join(degrees, "id", "left").join(now, "id", "left").na.fill(0, ["contacts", "core"])


def triangles(people: DataFrame, links: DataFrame) -> DataFrame:
    """(id, contacts, triangles, closeness) for every vertex.

    Each link points to the end with more contacts.  A vertex then has few outgoing
    links, at most the square root of twice their number, and only pairs of these are
    tried; a hub's contacts never form all pairs.
    """
    pairs = contacts(links)
    degrees = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("contacts")).checkpoint()
    rank = F.struct("contacts", "id")
    ends = pairs.join(degrees, "id").select("id", "other", rank.alias("here"))
    ends = ends.join(degrees.select(F.col("id").alias("other"), rank.alias("there")), "other")
    out = ends.where("here < there").select("id", "other", "there").checkpoint()
    second = out.select("id", F.col("other").alias("third"), F.col("there").alias("_there"))
    wedges = out.join(second, "id").where("there < _there").select("id", "other", "third")
    closed = wedges.join(out.select(F.col("id").alias("other"), F.col("other").alias("third")), ["other", "third"])
    counted = closed.select(F.explode(F.array("id", "other", "third")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    found = _all_vertices(people, links).join(degrees, "id", "left").join(counted, "id", "left").na.fill(0, ["contacts", "triangles"])
    possible = F.col("contacts") * (F.col("contacts") - 1) / 2
    return found.withColumn("closeness", F.when(F.col("contacts") < 2, 0.0).otherwise(F.col("triangles") / possible))
