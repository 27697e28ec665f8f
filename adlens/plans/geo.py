"""Jobs over the stored geocoder answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import areas, nearest, poi
from adlens.plans import sql_parts as S
from adlens.plans.inputs import ad_log, area_table
from adlens.sources import geocode
from adlens.sources.tables import read_table


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "geo_responses")


def geocode_scan(spark: SparkSession, root: str) -> DataFrame:
    return geocode.scan(_responses(spark, root))


def poi_flatten(spark: SparkSession, root: str) -> DataFrame:
    return geocode.poi_rows(geocode_scan(spark, root))


def poi_area_counts(spark: SparkSession, root: str) -> DataFrame:
    return poi.area_counts(poi_flatten(spark, root))


def poi_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return poi.type_counts(poi_flatten(spark, root))


def poi_area_totals(spark: SparkSession, root: str) -> DataFrame:
    return poi.area_counts(poi_flatten(spark, root), by=[])


def poi_type_totals(spark: SparkSession, root: str) -> DataFrame:
    return poi.type_counts(poi_flatten(spark, root), by=[])


def area_at_event_time(spark: SparkSession, root: str) -> DataFrame:
    """The business areas of each event's place as they were known at that time."""
    return areas.areas_at_event_time(ad_log(spark, root), _responses(spark, root))


def nearest_area(spark: SparkSession, root: str) -> DataFrame:
    """The nearest place with known areas for places with events but without areas."""
    log = ad_log(spark, root)
    return nearest.nearest_areas(log, area_table(spark, root, log))


# Plain-SQL statements of the geocoder jobs (see adlens.plans.sql_parts).
_KEPT = S.RESPONSE_AREAS.replace("list_filter(", "body, list_filter(", 1)
_POIS = f"""
SELECT response_id,
  CASE WHEN json_type(p, '$.businessarea') IN ('VARCHAR') THEN json_extract_string(p, '$.businessarea')
       WHEN json_type(p, '$.businessarea') IS NULL OR json_type(p, '$.businessarea') = 'NULL' THEN NULL
       ELSE CAST(json_extract(p, '$.businessarea') AS VARCHAR) END AS businessarea,
  json_extract_string(p, '$.type') AS type
FROM (SELECT response_id,
        unnest(coalesce(TRY_CAST(json_extract(body, '$.regeocode.pois') AS JSON[]), []::JSON[])) AS p
      FROM ({_KEPT}))
"""
POI_FLATTEN_SQL = _POIS
POI_AREA_COUNTS_SQL = f"""
SELECT response_id, businessarea AS area, CAST(count(*) AS BIGINT) AS n FROM ({_POIS})
WHERE businessarea IS NOT NULL AND businessarea <> '[]' GROUP BY response_id, businessarea
"""
POI_AREA_TOTALS_SQL = f"""
SELECT businessarea AS area, CAST(count(*) AS BIGINT) AS n FROM ({_POIS})
WHERE businessarea IS NOT NULL AND businessarea <> '[]' GROUP BY businessarea
"""
POI_TYPE_COUNTS_SQL = f"""
SELECT response_id, type, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT response_id, unnest({S.split_drop_trailing('type', ';')}) AS type FROM ({_POIS}) WHERE type IS NOT NULL)
GROUP BY response_id, type
"""
POI_TYPE_TOTALS_SQL = f"""
SELECT type, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT unnest({S.split_drop_trailing('type', ';')}) AS type FROM ({_POIS}) WHERE type IS NOT NULL)
GROUP BY type
"""
_POI_STRUCT = """{
  'businessarea': CASE WHEN json_type(p, '$.businessarea') = 'VARCHAR' THEN json_extract_string(p, '$.businessarea')
                       WHEN json_type(p, '$.businessarea') IS NULL OR json_type(p, '$.businessarea') = 'NULL' THEN NULL
                       ELSE CAST(json_extract(p, '$.businessarea') AS VARCHAR) END,
  'type': json_extract_string(p, '$.type')}"""
GEOCODE_SCAN_SQL = f"""
SELECT response_id, cell, json_extract_string(body, '$.status') AS status,
  list_transform(coalesce(TRY_CAST(json_extract(body, '$.regeocode.pois') AS JSON[]), []::JSON[]),
                 lambda p: {_POI_STRUCT}) AS pois
FROM ({_KEPT})
"""
