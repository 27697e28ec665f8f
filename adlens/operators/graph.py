"""Connected components of an undirected graph, as DataFrame rounds.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest vertex in O(log^2 n) rounds, where plain label
propagation would need one round per hop.  Each step is a ``groupBy(...).min``
and an equi-join, so a hub vertex is summed per task before the shuffle and is
never gathered as a neighbour list.  The minima are checkpointed before the
join, which leaves adaptive execution free to split a hub's edges over tasks; the
final labels are checkpointed for the same reason.  The edge set is checkpointed
after every round, which cuts the lineage and lets a lost executor resume from the
last round.

Vertices are numbered by a hash without clashes, and tasks join their own links
first, so the rounds carry few and short rows whatever the ids look like.  Vertices
that hang on a single smaller one skip the rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from adlens.operators.links import starred_links
from adlens.sources.storage import checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest vertex of u's neighbourhood.

    Each edge yields at most one edge, so the output never outgrows the
    input; repeats are removed by the small-star step that follows.
    """
    both = _undirected(edges)
    smallest = both.groupBy("u").agg(F.min("v").alias("_m")).checkpoint()
    return (
        both.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least(F.col("u"), F.col("_m")).alias("v"))
    )


def small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    down = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("_m")).checkpoint()
    neighbours = down.join(smallest, "u").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    centres = smallest.select("u", F.col("_m").alias("v"))
    return neighbours.unionByName(centres).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every child (u) has one parent (v) and no parent has a parent.

    One shuffle: every vertex meets its parents and the mark that its children leave.
    """
    none = F.lit(None).cast(edges.schema["v"].dataType)
    child = F.struct(F.col("u").alias("n"), F.col("v").alias("parent"))
    parent = F.struct(F.col("v").alias("n"), none.alias("parent"))
    vertices = edges.select(F.explode(F.array(child, parent)).alias("e")).groupBy("e.n").agg(
        F.min("e.parent").alias("least"), F.max("e.parent").alias("most"), F.max(F.col("e.parent").isNull()).alias("has_children")
    )
    return vertices.where("least < most OR (least IS NOT NULL AND has_children)").limit(1).count() == 0


def _families(edges: DataFrame) -> DataFrame:
    """(n, parents, has_children) of every vertex; tasks have joined their links, so parents are few."""
    child = F.struct(F.col("u").alias("n"), F.col("v").alias("parent"))
    parent = F.struct(F.col("v").alias("n"), F.lit(None).cast("bigint").alias("parent"))
    return edges.select(F.explode(F.array(child, parent)).alias("e")).groupBy("e.n").agg(
        F.collect_set("e.parent").alias("parents"), F.max(F.col("e.parent").isNull()).alias("has_children")
    )


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    src: str = "src",
    dst: str = "dst",
    vertex: str = "id",
) -> DataFrame:
    """(id, component) for every vertex, component = smallest id of its component.

    ``edges`` may hold repeated links, both directions and self-links.
    ``vertices`` adds vertices with no link; each becomes its own component.
    Vertex ids may be of any orderable type.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    links = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    # A self-link only names its vertex, once.
    links = links.select("u", F.when(F.col("u") != F.col("v"), F.col("v")).alias("v")).checkpoint()
    ids = links.select(F.explode(F.array_compact(F.array("u", "v"))).alias(vertex))
    if vertices is not None:
        ids = ids.unionByName(vertices.select(vertex).where(F.col(vertex).isNotNull()))
    ids = ids.distinct().checkpoint()
    whole = isinstance(ids.schema[vertex].dataType, IntegralType)
    for seed in count():
        def number(c, seed=seed):
            return F.col(c).cast("bigint") if whole else F.xxhash64(F.lit(seed), c)

        numbers = ids.groupBy(number(vertex).alias("n")).agg(F.count(F.lit(1)).alias("ids"))
        if whole or not numbers.where("ids > 1").limit(1).count():
            break

    apart = links.where("v IS NOT NULL").select(number("u").alias("src"), number("v").alias("dst"))
    current = starred_links(apart).select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    # Most vertices are linked with a single smaller one by now.  They wait for its component.
    parts = _families(current).checkpoint()
    waiting = (F.size("parents") == 1) & ~F.col("has_children")
    current = parts.where(~waiting).select(F.col("n").alias("u"), F.explode("parents").alias("v")).checkpoint()
    # A large-star step leaves a star forest unchanged, so testing before it
    # finds convergence no later than testing after the small-star step, and
    # sometimes a step earlier.
    while not _is_star_forest(current):
        current = large_star(current).checkpoint()
        if _is_star_forest(current):
            break
        current = small_star(current).checkpoint()

    ends = F.explode(F.array(F.struct(F.col("u").alias("n"), F.col("v").alias("root")), F.struct(F.col("v").alias("n"), F.col("v").alias("root"))))
    roots = current.select(ends.alias("e")).select(F.col("e.n").alias("next"), "e.root").distinct()
    parts = parts.select("n", F.when(waiting, F.get("parents", F.lit(0))).otherwise(F.col("n")).alias("next"))
    roots = parts.join(roots, "next", "left").select("n", F.coalesce("root", "next").alias("root"))
    rooted = ids.withColumn("n", number(vertex)).join(roots, "n", "left").select(vertex, "root").checkpoint()
    # A vertex without links is its own component and needs no further shuffle.
    alone = rooted.where("root IS NULL").select(vertex, F.col(vertex).alias("component"))
    linked = rooted.where("root IS NOT NULL")
    smallest = linked.groupBy("root").agg(F.min(vertex).alias("component")).checkpoint()
    return alone.unionByName(linked.join(smallest, "root").select(vertex, "component")).checkpoint()
