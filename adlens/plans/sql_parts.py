"""Shared pieces of the plain-SQL statements of the jobs.

Each job module keeps, beside its code, one SQL statement per job that states
the same result in plain SQL (DuckDB dialect, over views named like the
tables).  The test suite runs them with DuckDB and compares the results with
the Spark jobs.  The pieces below are the parts several statements share.
"""

from __future__ import annotations

from adlens import schema
from adlens.functions.text import NOT_BLANK_PATTERN, WHITESPACE_CHARS


def not_blank(x: str) -> str:
    """SQL test: the value holds a character other than white space."""
    return f"coalesce(regexp_matches({x}, '{NOT_BLANK_PATTERN}'), false)"


def split_drop_trailing(x: str, sep: str) -> str:
    """SQL list: ``x`` split at every ``sep``, inner empty pieces kept,
    trailing empty pieces dropped ('' gives one empty piece)."""
    esc = "\\" + sep
    stripped = f"regexp_replace({x}, '{esc}+$', '')"
    return (
        f"(CASE WHEN {x} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, '{sep}') END)"
    )


def code_case(x: str, table: dict, other: str) -> str:
    """SQL CASE mapping exact values of ``x`` through ``table``."""
    whens = " ".join(
        f"WHEN {x} = {v if isinstance(v, int) else repr(v)} THEN '{label}'" for v, label in table.items()
    )
    return f"(CASE {whens} ELSE '{other}' END)"


DEVICE_CLASS = code_case("devicetype", schema.DEVICE_CLASSES, schema.DEVICE_OTHER)
OS_CLASS = code_case("client", schema.OS_CLASSES, schema.OS_OTHER)

PRIMARY_USER_ID = "coalesce(" + ", ".join(
    f"CASE WHEN {not_blank(c)} THEN '{p}' || {c} END" for c, p in schema.ID_COLUMNS
) + ")"

ALL_USER_IDS = "list_filter([" + ", ".join(
    f"CASE WHEN {not_blank(c)} THEN '{p}' || {c} END" for c, p in schema.ID_COLUMNS
) + "], lambda v: v IS NOT NULL)"

HAS_DEVICE_ID = "(" + " OR ".join(not_blank(c) for c, _ in schema.ID_COLUMNS) + ")"

# Strict measures per group of ad_log rows; {keys} are the select-list keys and
# {group} the GROUP BY list.
STRICT_FUNNEL = """
SELECT {keys},
  CAST(count_if(coalesce(requestmode = 1 AND processnode IN (1, 2, 3), false)) AS BIGINT) AS raw_requests,
  CAST(count_if(coalesce(requestmode = 1 AND processnode IN (2, 3), false)) AS BIGINT) AS valid_requests,
  CAST(count_if(coalesce(requestmode = 1 AND processnode = 3, false)) AS BIGINT) AS ad_requests,
  CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false)) AS BIGINT) AS bids,
  CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0, false)) AS BIGINT) AS wins,
  CAST(count_if(coalesce(requestmode = 2 AND iseffective = 1, false)) AS BIGINT) AS impressions,
  CAST(count_if(coalesce(requestmode = 3 AND iseffective = 1, false)) AS BIGINT) AS clicks,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0
           THEN winprice ELSE 0.0 END) / 1000 AS DOUBLE) AS spend,
  CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0
           THEN adpayment ELSE 0.0 END) / 1000 AS DOUBLE) AS cost
FROM {source}
GROUP BY {group}
"""

RATES = (
    "coalesce(CAST(wins AS DOUBLE) / nullif(bids, 0), 0.0) AS win_rate, "
    "coalesce(CAST(clicks AS DOUBLE) / nullif(impressions, 0), 0.0) AS ctr"
)


def strict_report(keys: str, group: str | None = None, source: str = "ad_log") -> str:
    """Strict funnel with rates per key."""
    inner = STRICT_FUNNEL.format(keys=keys, group=group or keys, source=source)
    return f"SELECT *, {RATES} FROM ({inner})"


def _dictionary(file_name: str) -> str:
    return f"""
    SELECT appid, arg_max(appname, line_no) AS appname FROM (
      SELECT f[5] AS appid, f[2] AS appname, line_no FROM (
        SELECT string_split(line, chr(9)) AS f, line_no FROM app_dict_lines
        WHERE file_name = '{file_name}')
      WHERE len(f) >= 5)
    GROUP BY appid
"""


# App dictionary parsed on tabs from the main file; the later line wins.
APP_DICTIONARY = _dictionary("app_dict.txt")
APP_DICTIONARY_UPDATE = _dictionary("app_dict_2024-03-08.txt")

STOP_WORDS = "SELECT DISTINCT word FROM stop_word_lines"

# Parsed coordinates, box test and geohash cell of every ad_log row.
_WHITE = "concat(" + ", ".join(f"chr({ord(ch)})" for ch in WHITESPACE_CHARS) + ")"
_LON = f"coalesce(TRY_CAST(trim(long, {_WHITE}) AS DOUBLE), 0.0)"
_LAT = f"coalesce(TRY_CAST(trim(lat, {_WHITE}) AS DOUBLE), 0.0)"


def _spread(v: str) -> str:
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        v = f"((({v}) << {shift}) | ({v})) & {mask}"
    return v


def log_cells(source: str = "ad_log") -> str:
    """Every row of ``source`` with parsed coordinates, box test and cell."""
    return f"""
SELECT *, CASE WHEN in_box THEN
  concat({", ".join(f"substr('{schema.GEOHASH_ALPHABET}', CAST(((z >> {35 - 5 * i}) & 31) + 1 AS INTEGER), 1)" for i in range(8))})
  END AS cell
FROM (
  SELECT *, ({_spread('gx')} << 1) | ({_spread('gy')}) AS z FROM (
    SELECT *,
      least(greatest(CAST(floor((plong + 180) / 360 * 1048576) AS BIGINT), 0), 1048575) AS gx,
      least(greatest(CAST(floor((plat + 90) / 180 * 1048576) AS BIGINT), 0), 1048575) AS gy,
      coalesce(plong BETWEEN 73 AND 135 AND plat BETWEEN 3 AND 54, false) AS in_box
    FROM (SELECT *, {_LON} AS plong, {_LAT} AS plat FROM {source})))
"""


LOG_CELLS = log_cells()

# Successful geocoder answers with their area names.
RESPONSE_AREAS = """
SELECT response_id, cell, fetched_at,
  list_filter(
    list_transform(
      coalesce(TRY_CAST(json_extract(body, '$.regeocode.addressComponent.businessAreas') AS JSON[]), []::JSON[]),
      lambda e: CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR'
                     THEN json_extract_string(e, '$.name') END),
    lambda n: n IS NOT NULL) AS areas
FROM geo_responses
WHERE json_valid(body)
  AND json_extract_string(body, '$.status') IS NOT NULL
  AND json_extract_string(body, '$.status') <> '0'
  AND (coalesce(json_type(body, '$.regeocode.addressComponent'), 'NULL') <> 'NULL'
       OR coalesce(json_type(body, '$.regeocode.pois'), 'NULL') <> 'NULL')
"""

def area_table(source: str = "ad_log") -> str:
    """The area table refreshed for the events of ``source``."""
    return f"""
WITH entries AS (
  SELECT cell, list_filter(string_split(areas, ','), lambda n: n <> '') AS names
  FROM area_cache
  WHERE areas IS NOT NULL AND areas NOT IN ('status=0', 'regeocode isEmpty', 'addressComponent')
),
good AS (
  SELECT cell, CASE WHEN count(*) = 1 THEN first(names)
                    ELSE list_sort(list_distinct(flatten(list(names)))) END AS areas
  FROM entries WHERE len(names) > 0 GROUP BY cell
),
answers AS (
  SELECT cell, arg_max(areas, (fetched_at, response_id)) AS areas
  FROM ({RESPONSE_AREAS}) WHERE len(areas) > 0 GROUP BY cell
),
event_cells AS (SELECT DISTINCT cell FROM ({log_cells(source)}) WHERE in_box)
SELECT cell, areas FROM good
UNION ALL
SELECT a.cell, a.areas FROM answers a JOIN event_cells e ON a.cell = e.cell
WHERE a.cell NOT IN (SELECT cell FROM good)
"""


AREA_TABLE = area_table()


def _tag(cond: str, tag: str) -> str:
    return f"CASE WHEN {cond} THEN [{tag}] ELSE []::VARCHAR[] END"


_KEYWORDS = (
    f"list_transform(list_filter({split_drop_trailing('keywords', '|')}, "
    "lambda p: length(p) BETWEEN 3 AND 8 AND NOT list_contains(stop_list, p)), "
    "lambda p: 'K' || p)"
)

# Each tagger as a list expression over the row of LOG_CELLS joined with the
# dictionary name (dict_name) and the area table (cell_areas).
TAGGER_SQL = {
    "ad_slot_type": _tag("adspacetype > 0", "printf('LC%02d', adspacetype)"),
    "ad_slot_name": _tag(not_blank("adspacetypename"), "'LN' || adspacetypename"),
    "app": (
        f"CASE WHEN {not_blank('appname')} THEN ['APP' || appname] "
        f"WHEN {not_blank('appid')} THEN ['APP' || coalesce(dict_name, '0')] ELSE []::VARCHAR[] END"
    ),
    "channel": _tag("adplatformproviderid IS NOT NULL", "'CN' || CAST(adplatformproviderid AS VARCHAR)"),
    "os": "[" + code_case("client", schema.OS_TAGS, schema.OS_TAG_OTHER) + "]",
    "network": "[" + code_case("networkmannername", schema.NETWORK_TAGS, schema.NETWORK_TAG_OTHER) + "]",
    "carrier": "[" + code_case("ispname", schema.CARRIER_TAGS, schema.CARRIER_TAG_OTHER) + "]",
    "keywords": f"coalesce({_KEYWORDS}, []::VARCHAR[])",
    "region": (
        f"list_concat({_tag(not_blank('provincename'), chr(39) + 'ZP' + chr(39) + ' || provincename')}, "
        f"{_tag(not_blank('cityname'), chr(39) + 'ZC' + chr(39) + ' || cityname')})"
    ),
    "business_area": "coalesce(cell_areas, []::VARCHAR[])",
}

LIVE_TAGGERS = [
    "ad_slot_type", "ad_slot_name", "app", "keywords", "os", "network", "carrier", "region", "business_area",
]


def tagged_rows(taggers: list[str], extra: str = "", source: str = "ad_log") -> str:
    """One row per row of ``source`` with ``tags`` (the list of its tags) and
    ``extra`` columns; the rows carry every log column too."""
    tag_list = "flatten([" + ", ".join(TAGGER_SQL[t] for t in taggers) + "])"
    return f"""
SELECT *, {tag_list} AS tags {extra} FROM (
  SELECT l.*, d.appname AS dict_name, a.areas AS cell_areas, stop_list
  FROM ({log_cells(source)}) l
  LEFT JOIN ({APP_DICTIONARY}) d ON l.appid = d.appid
  LEFT JOIN ({area_table(source)}) a ON l.cell = a.cell
  CROSS JOIN (SELECT list(DISTINCT word) AS stop_list FROM stop_word_lines))
"""


def tag_events(taggers: list[str]) -> str:
    """(sessionid, tag, weight) for the given taggers."""
    return (
        f"SELECT sessionid, unnest(tags) AS tag, 1 AS weight FROM ({tagged_rows(taggers)})"
    )


def user_profiles(source: str = "ad_log") -> str:
    """(user_id, tag, weight) over the identified rows of ``source``."""
    return f"""
SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM (
  SELECT {PRIMARY_USER_ID} AS user_id, unnest(tags) AS tag
  FROM ({tagged_rows(LIVE_TAGGERS, source=source)}) WHERE {HAS_DEVICE_ID})
GROUP BY user_id, tag
"""


USER_PROFILES = user_profiles()

IDENTITY_EDGES = f"""
SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM (
  SELECT {ALL_USER_IDS} AS ids FROM ad_log WHERE {HAS_DEVICE_ID})
"""


def components(edges: str) -> str:
    """(id, component) by transitive closure over undirected edges (src, dst)."""
    return f"""
WITH RECURSIVE e AS (
  SELECT src AS a, dst AS b FROM ({edges}) UNION SELECT dst, src FROM ({edges})
  UNION SELECT src, src FROM ({edges}) UNION SELECT dst, dst FROM ({edges})
),
reach(id, r) AS (
  SELECT a, b FROM e
  UNION
  SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a
)
SELECT id, min(r) AS component FROM reach GROUP BY id
"""


IDENTITY_COMPONENTS = components(IDENTITY_EDGES)
