"""Profile and identity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import tags as T
from adlens.functions.ids import has_device_id, primary_user_id
from adlens.operators import identity, profiles
from adlens.plans import sql_parts as S
from adlens.plans.inputs import ad_log, tagging_inputs
from adlens.sources.tables import read_table

# Buckets (as a power of two) of the distinct-user sketch: relative standard
# error about 0.4% for large groups, exact lists for small ones.
HLL_LG_CONFIG_K = 16

# The day a profile run stores when none is given.
DEFAULT_DAY = "2024-03-07"


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.user_profiles(*tagging_inputs(spark, root))


def identity_edges(spark: SparkSession, root: str) -> DataFrame:
    return identity.identity_edges(ad_log(spark, root))


def identity_components(spark: SparkSession, root: str) -> DataFrame:
    return identity.identity_components(ad_log(spark, root))


def identity_vertices(spark: SparkSession, root: str) -> DataFrame:
    return identity.identity_vertices(*tagging_inputs(spark, root))


def component_join(spark: SparkSession, root: str) -> DataFrame:
    log = ad_log(spark, root)
    return identity.component_join(identity.event_ids(log), identity.identity_components(log))


def identity_component_sizes(spark: SparkSession, root: str) -> DataFrame:
    log = ad_log(spark, root)
    return identity.component_sizes(log, identity.identity_components(log))


def unified_profiles(spark: SparkSession, root: str) -> DataFrame:
    log, dictionary, stops, table = tagging_inputs(spark, root)
    per_id = profiles.user_profiles(log, dictionary, stops, table, summed=False)
    return profiles.unified_profiles(per_id, identity.identity_components(log))


def unified_profile_tags(spark: SparkSession, root: str) -> DataFrame:
    """The merged users' tag weights, one row per user and tag."""
    log, dictionary, stops, table = tagging_inputs(spark, root)
    per_id = profiles.user_profiles(log, dictionary, stops, table, summed=False)
    return profiles.unified_profile_tags(per_id, identity.identity_components(log))


def retargeting_profiles(spark: SparkSession, root: str) -> DataFrame:
    """User profiles with channel tags and the ad orders and advertisers seen or clicked."""
    taggers = [*T.LIVE_TAGGERS, T.channel]
    return profiles.user_profiles(*tagging_inputs(spark, root), taggers, T.ad_orders)


def merged_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """All stored days' tag weights of lasting users, whose ids may meet on any day."""
    return profiles.merged_history(read_table(spark, root, "profile_store"))


def profile_pack(spark: SparkSession, root: str) -> DataFrame:
    return profiles.pack(user_profiles(spark, root))


def profile_rollup(spark: SparkSession, root: str) -> DataFrame:
    return profiles.rollup(read_table(spark, root, "profile_store"))


def profile_store_upsert(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The profile store after storing ``day``'s unified profiles."""
    store = read_table(spark, root, "profile_store")
    return profiles.upsert_day(store, unified_profiles(spark, root), day)


def approx_region_devices(spark: SparkSession, root: str, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Events and estimated distinct primary ids per province and city.

    A HyperLogLog sketch per group (Apache DataSketches, 2^lg_config_k
    buckets) keeps each group's memory fixed however many users it has; while
    a group is small the sketch keeps its exact list of hashed ids, so small
    counts are exact, and large ones stay within a fraction of a percent.
    """
    log = ad_log(spark, root)
    user = F.when(has_device_id(), primary_user_id())
    return log.groupBy("provincename", "cityname").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_config_k)).cast("double").alias("users_est"),
    )


# Plain-SQL statements of the profile and identity jobs (see
# adlens.plans.sql_parts); identity components use a recursive closure.
USER_PROFILES_SQL = S.USER_PROFILES
IDENTITY_EDGES_SQL = S.IDENTITY_EDGES
IDENTITY_COMPONENTS_SQL = S.IDENTITY_COMPONENTS
IDENTITY_COMPONENT_SIZES_SQL = f"""
WITH c AS ({S.IDENTITY_COMPONENTS}),
ev AS (SELECT {S.PRIMARY_USER_ID} AS id FROM ad_log WHERE {S.HAS_DEVICE_ID})
SELECT c.component AS user_id, CAST(count(DISTINCT c.id) AS BIGINT) AS n_ids,
  CAST((SELECT count(*) FROM ev JOIN c c2 ON ev.id = c2.id WHERE c2.component = c.component) AS BIGINT) AS n_events
FROM c GROUP BY c.component
"""
UNIFIED_PROFILE_TAGS_SQL = f"""
SELECT c.component AS user_id, p.tag, CAST(sum(p.weight) AS BIGINT) AS weight
FROM ({S.USER_PROFILES}) p JOIN ({S.IDENTITY_COMPONENTS}) c ON p.user_id = c.id GROUP BY c.component, p.tag
"""
UNIFIED_PROFILES_SQL = f"""
WITH c AS ({S.IDENTITY_COMPONENTS}),
p AS ({S.USER_PROFILES}),
t AS (SELECT c.component, p.tag, CAST(sum(p.weight) AS BIGINT) AS weight
      FROM p JOIN c ON p.user_id = c.id GROUP BY c.component, p.tag),
ids AS (SELECT component, list_sort(list(id)) AS ids FROM c GROUP BY component),
tl AS (SELECT component, list_sort(list({{'tag': tag, 'weight': weight}})) AS tags FROM t GROUP BY component)
SELECT ids.component AS user_id, ids.ids,
  coalesce(tl.tags, []::STRUCT(tag VARCHAR, weight BIGINT)[]) AS tags
FROM ids LEFT JOIN tl ON ids.component = tl.component
"""
PROFILE_PACK_SQL = f"""
SELECT user_id, array_to_string(list_transform(list_sort(list({{'tag': tag, 'weight': weight}})),
  lambda t: t.tag || ',' || CAST(t.weight AS VARCHAR)), ',') AS tags
FROM ({S.USER_PROFILES}) GROUP BY user_id
"""
PROFILE_ROLLUP_SQL = """
SELECT user_id, t.tag AS tag, CAST(sum(t.n) AS BIGINT) AS weight, CAST(count(DISTINCT day) AS BIGINT) AS days
FROM (SELECT user_id, day, unnest(tags) AS t FROM profile_store)
GROUP BY user_id, t.tag
"""
APPROX_REGION_DEVICES_SQL = f"""
SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT CASE WHEN {S.HAS_DEVICE_ID} THEN {S.PRIMARY_USER_ID} END) AS DOUBLE) AS users_est
FROM ad_log GROUP BY provincename, cityname
"""
_VERTEX_ROWS = f"""
SELECT sessionid, list_sort(tags) AS tags, {S.ALL_USER_IDS} AS ids
FROM ({S.tagged_rows(S.LIVE_TAGGERS)}) WHERE {S.HAS_DEVICE_ID}
"""
IDENTITY_VERTICES_SQL = f"""
SELECT sessionid, ids[i] AS id, CAST(i - 1 AS INTEGER) AS pos,
  CASE WHEN i = 1 THEN tags ELSE []::VARCHAR[] END AS tags,
  CASE WHEN i = 1 THEN ids ELSE []::VARCHAR[] END AS ids
FROM ({_VERTEX_ROWS}) v, unnest(range(1, len(v.ids) + 1)) AS t(i)
"""
COMPONENT_JOIN_SQL = f"""
SELECT v.sessionid, v.id, v.pos, c.component
FROM ({IDENTITY_VERTICES_SQL}) v JOIN ({S.IDENTITY_COMPONENTS}) c ON v.id = c.id
"""
PROFILE_STORE_UPSERT_SQL = f"""
WITH u AS ({UNIFIED_PROFILES_SQL}),
new_rows AS (
  SELECT user_id, '{DEFAULT_DAY}' AS day, ids,
    list_transform(tags, lambda t: {{'tag': t.tag, 'n': t.weight}}) AS tags FROM u)
SELECT user_id, day, ids, tags FROM profile_store WHERE day <> '{DEFAULT_DAY}'
UNION ALL
SELECT user_id, day, ids, tags FROM profile_store
WHERE day = '{DEFAULT_DAY}' AND user_id NOT IN (SELECT user_id FROM u)
UNION ALL
SELECT user_id, day, ids, tags FROM new_rows
"""
