"""Taggers: each maps an event to its tags, as an array column of strings.

Most taggers give at most one tag (two for the region); they return
fixed-length arrays whose entries are null when the event has no such tag, so
the position of every tag is known when the tag lists are put together.  The
keyword tagger gives any number of pieces and always comes after the fixed
ones: a position then tells whether an entry is a keyword piece, which gets
its 'K' prefix there and is the only kind checked against the stop words
(area names carry no prefix and could look like any word).  The
business-area tagger needs the area table and is applied separately.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens import schema
from adlens.functions.labels import code_label
from adlens.functions.text import not_blank

# Keyword pieces of this many characters (code points) become tags.
KEYWORD_MIN_CHARS = 3
KEYWORD_MAX_CHARS = 8
KEYWORD_PREFIX = "K"


def _when(cond: Column, tag: Column) -> Column:
    return F.when(cond, tag)


def ad_slot_type() -> Column:
    """'LC' + adspacetype zero-padded to two digits, for types above 0."""
    c = F.col("adspacetype")
    return F.array(_when(F.coalesce(c > 0, F.lit(False)), F.format_string("LC%02d", c)))


def ad_slot_name() -> Column:
    """'LN' + adspacetypename when not blank."""
    return F.array(_when(not_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename"))))


def app(dict_name: str = "_dict_name") -> Column:
    """'APP' + appname; for a blank name, 'APP' + the dictionary name of appid,
    'APP0' on a miss; nothing when appid is blank too."""
    from_dict = F.concat(F.lit("APP"), F.coalesce(F.col(dict_name), F.lit("0")))
    return F.array(
        F.when(not_blank("appname"), F.concat(F.lit("APP"), F.col("appname")))
        .when(not_blank("appid"), from_dict)
    )


def channel() -> Column:
    """'CN' + adplatformproviderid, for every non-null value (0 included)."""
    c = F.col("adplatformproviderid")
    return F.array(_when(c.isNotNull(), F.concat(F.lit("CN"), c.cast("string"))))


def os() -> Column:
    """Operating-system code from client."""
    return F.array(code_label("client", schema.OS_TAGS, schema.OS_TAG_OTHER))


def network() -> Column:
    """Network code from the exact network type name."""
    return F.array(code_label("networkmannername", schema.NETWORK_TAGS, schema.NETWORK_TAG_OTHER))


def carrier() -> Column:
    """Carrier code from the exact carrier name."""
    return F.array(code_label("ispname", schema.CARRIER_TAGS, schema.CARRIER_TAG_OTHER))


def region() -> Column:
    """'ZP' + provincename and 'ZC' + cityname, each when not blank."""
    return F.array(
        _when(not_blank("provincename"), F.concat(F.lit("ZP"), F.col("provincename"))),
        _when(not_blank("cityname"), F.concat(F.lit("ZC"), F.col("cityname"))),
    )


# A keyword piece of 3 to 8 characters: a run of non-'|' characters bounded
# by '|' or the ends of the value.  Java regex classes match whole code
# points, so the length counts characters, not UTF-16 units.
KEYWORD_PIECE_PATTERN = (
    f"(?<![^|])[^|]{{{KEYWORD_MIN_CHARS},{KEYWORD_MAX_CHARS}}}(?![^|])"
)


CLICK_WEIGHT = 5


def keywords() -> Column:
    """Each keyword piece of 3 to 8 characters, in order, repeats kept.

    Pieces are the values between '|' separators, not trimmed.  The pieces
    are returned bare: the tag is 'K' + piece (:func:`keyword_tag`), added
    once the tags are exploded, and stop words are removed by a join on the
    piece.
    """
    found = F.regexp_extract_all(F.col("keywords"), F.lit(KEYWORD_PIECE_PATTERN), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def keyword_tag(piece: Column) -> Column:
    """The tag of a keyword piece."""
    return F.concat(F.lit(KEYWORD_PREFIX), piece)


def business_area(areas: str = "_areas") -> Column:
    """One tag per area name of the event's cell, in stored order, no prefix."""
    return F.coalesce(F.col(areas), F.array().cast("array<string>"))


def ad_orders() -> Column:
    """(tag, n) of the ad order and the advertiser that an event showed or had clicked.

    A click weighs as much as ``CLICK_WEIGHT`` impressions.
    """
    names = F.array(
        F.concat(F.lit("AO"), F.col("adorderid").cast("string")),
        F.concat(F.lit("AV"), F.col("advertisersid").cast("string")),
    )
    weight = F.when(F.col("requestmode") == 3, CLICK_WEIGHT).otherwise(1).cast("bigint")
    pairs = F.transform(F.array_compact(names), lambda tag: F.struct(tag.alias("tag"), weight.alias("n")))
    seen = (F.col("iseffective") == 1) & F.col("requestmode").isin(2, 3) & (F.col("adorderid") != 0)
    return F.when(seen, pairs)


# Number of entries of each fixed-length tagger.
FIXED_SLOTS: dict[Callable[[], Column], int] = {
    ad_slot_type: 1, ad_slot_name: 1, app: 1, channel: 1, os: 1, network: 1, carrier: 1, region: 2,
}

# The taggers applied to every event, in order; channel is opt-in.
LIVE_TAGGERS: list[Callable[[], Column]] = [
    ad_slot_type, ad_slot_name, app, keywords, os, network, carrier, region, business_area,
]

TAGGERS: dict[str, Callable[[], Column]] = {
    "ad_slot_type": ad_slot_type,
    "ad_slot_name": ad_slot_name,
    "app": app,
    "channel": channel,
    "os": os,
    "network": network,
    "carrier": carrier,
    "keywords": keywords,
    "region": region,
    "business_area": business_area,
}


def tag_list(taggers: list[Callable[[], Column]]) -> tuple[Column, int]:
    """All tags of an event from the given taggers (business area excluded):
    the fixed-length taggers first, then the keywords.

    Returns the list (with null entries for absent tags) and the number of
    fixed entries; entries from that position on are keyword tags.
    """
    fixed = [t for t in taggers if t in FIXED_SLOTS]
    slots = sum(FIXED_SLOTS[t] for t in fixed)
    parts = [t() for t in fixed]
    if keywords in taggers:
        parts.append(keywords())
    if not parts:
        return F.array().cast("array<string>"), 0
    return (F.concat(*parts) if len(parts) > 1 else parts[0]), slots
