"""Jobs over the people graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import circles, people
from adlens.plans import sql_parts as S
from adlens.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "people"), read_table(spark, root, "people_links")


def people_components(spark: SparkSession, root: str) -> DataFrame:
    return people.people_components(*_inputs(spark, root))


def component_members(spark: SparkSession, root: str) -> DataFrame:
    persons, links = _inputs(spark, root)
    return people.members(persons, people.people_components(persons, links))


def distinct_groups(spark: SparkSession, root: str) -> DataFrame:
    persons, links = _inputs(spark, root)
    return people.distinct_groups(persons, people.people_components(persons, links))


def people_cores(spark: SparkSession, root: str) -> DataFrame:
    """How deep in the network each person sits."""
    return circles.cores(*_inputs(spark, root))


def people_triangles(spark: SparkSession, root: str) -> DataFrame:
    """How closely each person's contacts know each other."""
    return circles.triangles(*_inputs(spark, root))


# Plain-SQL statements of the people-graph jobs (see adlens.plans.sql_parts).
_EDGES = "SELECT src, dst FROM people_links UNION ALL SELECT id, id FROM people"
PEOPLE_COMPONENTS_SQL = S.components(_EDGES)
COMPONENT_MEMBERS_SQL = f"""
SELECT c.component, list_sort(list({{'id': p.id, 'name': p.name, 'age': p.age}})) AS members
FROM people p JOIN ({PEOPLE_COMPONENTS_SQL}) c ON p.id = c.id GROUP BY c.component
"""
DISTINCT_GROUPS_SQL = f"""
SELECT DISTINCT c.component, p.name, p.age
FROM people p JOIN ({PEOPLE_COMPONENTS_SQL}) c ON p.id = c.id
"""
