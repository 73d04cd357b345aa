"""Projection of raw tweet records onto the 19-column post table.

A single ``select`` of native expressions: no per-row Python, so the projection
is fused into the scan stage and also works on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import POST_SCHEMA

PROVIDER = "twitter"
SITE = "https://twitter.com/"


def language(lang: Column) -> Column:
    """The collector writes Indonesian as 'in'; the post table uses 'id'."""
    return F.when(lang == "in", F.lit("id")).otherwise(lang)


def point_latitude(ctype: Column, coords: Column) -> Column:
    ok = (ctype == "Point") & (F.size(coords) >= 2)
    return F.when(ok, F.get(coords, 1))


def point_longitude(ctype: Column, coords: Column) -> Column:
    ok = (ctype == "Point") & (F.size(coords) >= 2)
    return F.when(ok, F.get(coords, 0))


def bbox_centre_latitude(bbox: Column) -> Column:
    """Mean latitude of the first two ring corners (points are [lon, lat], flattened)."""
    return (F.get(bbox, 1) + F.get(bbox, 3)) / 2


def bbox_centre_longitude(bbox: Column) -> Column:
    """Mean longitude of the first and third ring corners."""
    return (F.get(bbox, 0) + F.get(bbox, 4)) / 2


def prefixed(value: Column, prefix: str = PROVIDER + "-") -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(prefix), value))


def tweets_to_posts(tweets: DataFrame) -> DataFrame:
    """Flatten raw tweets into the post table; one row per input row, captures kept."""
    t = F.col
    cols = {
        "id": F.concat(F.lit(PROVIDER + "-"), t("id_str")),
        "provider": F.lit(PROVIDER),
        "timestamp": F.trim(t("timestamp_ms")).try_cast("bigint"),
        "text": F.regexp_replace(t("text"), "[\r\n]", ""),
        "language": language(t("lang")),
        "link": F.concat(F.lit(SITE), t("user_id_str"), F.lit("/status/"), t("id_str")),
        "actor_id": F.concat(F.lit(PROVIDER + "-"), t("user_id_str")),
        "actor_name": t("user_name"),
        "actor_link": F.concat(F.lit(SITE), t("user_id_str")),
        "coordinate_latitude": point_latitude(t("coordinates_type"), t("coordinates")),
        "coordinate_longitude": point_longitude(t("coordinates_type"), t("coordinates")),
        "place_id": prefixed(t("place_id")),
        "place_link": t("place_url"),
        "place_name": t("place_full_name"),
        "place_type": t("place_type"),
        "place_country": t("place_country_code"),
        "place_latitude": bbox_centre_latitude(t("place_bbox")),
        "place_longitude": bbox_centre_longitude(t("place_bbox")),
        "data": F.lit(None),
    }
    return tweets.select(
        *[cols[f.name].cast(f.dataType).alias(f.name) for f in POST_SCHEMA.fields]
    )


def distinct_posts(posts: DataFrame, key: str = "id") -> DataFrame:
    """One row per post id. Captures of one post share their content, so any row will do.

    ``dropDuplicates`` aggregates map-side first, so a post captured many times
    (or one hot key) is combined before the shuffle; the result is
    hash-partitioned by ``key``, which later per-post aggregations reuse.
    """
    return posts.dropDuplicates([key])


def merged_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """(id, columns...) per post id: each column's smallest value other than null over the post's captures.

    Unlike ``distinct_posts`` the result doesn't depend on the order of rows when
    captures of a post differ.
    """
    return posts.groupBy("id").agg(*[F.min(c).alias(c) for c in columns])
