"""Components of a social graph of people and their members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.graph import connected_components


def people_components(people: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component) for every person and every linked id."""
    return connected_components(links, vertices=people.select("id"), src="src", dst="dst", vertex="id")


def members(people: DataFrame, components: DataFrame) -> DataFrame:
    """(component, members) with the (id, name, age) of each person, sorted by id."""
    joined = people.join(components, "id")
    return joined.groupBy("component").agg(
        F.array_sort(F.collect_list(F.struct("id", "name", "age"))).alias("members")
    )


def distinct_groups(people: DataFrame, components: DataFrame) -> DataFrame:
    """Distinct (component, name, age) over the people rows."""
    return people.join(components, "id").select("component", "name", "age").distinct()
