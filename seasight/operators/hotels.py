"""Hotel identity: resolving scraped names to hotel ids, registering new hotels, finding duplicates.

Names are trimmed and lower-cased but not accent-folded or Unicode-normalised
when resolving, so composed and decomposed spellings of one name stay apart.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from seasight.functions import norm_name, strip_query, trim_ws
from seasight.functions.ids import consecutive_ids
from seasight.operators.components import connected_components

# Substring aliases tried in order before the dimension lookup: (substrings, hotel id).
ALIASES: tuple[tuple[tuple[str, ...], int], ...] = (
    (("muong thanh", "mường thanh"), 2),
    (("sala",), 3),
    (("stella maris",), 4),
    (("novotel",), 5),
)
OWN_HOTEL_ID = 1

NEW_HOTEL_DEFAULTS = {
    "hotel_code": "AUTO_GEN",
    "hotel_type": "Competitor",
    "star_rating": 0,
    "total_rooms": 0,
    "address": "Unknown",
    "location_area": "Unknown",
    "distance_to_beach_m": 0,
    "has_pool": 0,
    "has_spa": 0,
    "has_restaurant": 0,
    "data_source": "Scraper Auto-Discovery",
}
DIM_HOTEL_COLUMNS = (
    "hotel_id", "hotel_code", "hotel_name", "hotel_type", "star_rating", "total_rooms", "address",
    "location_area", "distance_to_beach_m", "has_pool", "has_spa", "has_restaurant", "data_source",
)
LINK_ORIGIN = "https://stays.example.test"


def alias_id(n: Column, own_name: Column, aliases=ALIASES) -> Column:
    """The alias id of a normalised name, or null; the own hotel's name is the last alias."""
    expr = None
    for subs, hid in aliases:
        cond = None
        for sub in subs:
            c = n.contains(sub)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(hid)) if expr is None else expr.when(cond, F.lit(hid))
    own = n == own_name
    return expr.when(own, F.lit(OWN_HOTEL_ID)) if expr is not None else F.when(own, F.lit(OWN_HOTEL_ID))


def resolve_names(names: DataFrame, hotels: DataFrame, name_col: str = "competitor_hotel_name", aliases=ALIASES) -> DataFrame:
    """Map each row's name to a hotel id: aliases first, then the dimension by normalised name.

    The dimension is reduced to one id per normalised name (the largest id
    wins) before the join, and the own hotel's normalised name is attached as
    a column from that same reduced table.
    """
    by_name = hotels.groupBy(norm_name("hotel_name").alias("_n")).agg(F.max("hotel_id").alias("_dim_id"))
    # The own hotel's name is one value of the dimension: read it once as a literal.
    own_rows = hotels.where(F.col("hotel_id") == OWN_HOTEL_ID).select(norm_name("hotel_name").alias("_own")).head(1)
    own = F.lit(own_rows[0]["_own"] if own_rows else None).cast("string")
    with_n = names.withColumn("_n", norm_name(name_col))
    joined = with_n.join(by_name, "_n", "left")
    hid = F.coalesce(alias_id(F.col("_n"), own, aliases), F.col("_dim_id")).cast("int")
    return joined.withColumn("hotel_id", hid).drop("_n", "_dim_id")


def resolve_hotels(snapshots: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per distinct scraped name (exact text) with its resolved hotel id or null."""
    names = snapshots.select("competitor_hotel_name").distinct()
    return resolve_names(names, hotels).select("competitor_hotel_name", "hotel_id")


def register_hotels(
    sightings: DataFrame,
    hotels: DataFrame,
    name_col: str = "competitor_hotel_name",
    time_col: str = "snapshot_datetime",
    order_col: str = "snapshot_id",
    aliases=ALIASES,
) -> DataFrame:
    """New dimension rows for names that resolve to nothing, numbered by first appearance.

    Unresolved sightings are grouped by normalised name with a partial
    aggregation (min of (time, tiebreak, name)), so only one row per new name
    remains; those rows are numbered in first-sighting order by a distributed
    sort (see ``consecutive_ids``), never in a single task.
    """
    resolved = resolve_names(sightings.select(name_col, time_col, order_col), hotels, name_col, aliases)
    unresolved = resolved.where(F.col("hotel_id").isNull() & F.col(name_col).isNotNull())
    firsts = unresolved.groupBy(norm_name(name_col).alias("_n")).agg(
        F.min(F.struct(F.col(time_col), F.col(order_col), F.col(name_col))).alias("_first")
    )
    alias_max = max(hid for _, hid in aliases) if aliases else 0
    top = hotels.agg(F.max("hotel_id").alias("_top")).collect()[0]["_top"]
    start = max(alias_max, OWN_HOTEL_ID, top if top is not None else 0)
    order = [F.col("_first").getField(time_col), F.col("_first").getField(order_col), F.col("_n")]
    numbered = consecutive_ids(firsts, order, "hotel_id", start + 1).withColumn("hotel_id", F.col("hotel_id").cast("int"))
    cols = {"hotel_id": F.col("hotel_id"), "hotel_name": trim_ws(F.col("_first").getField(name_col))}
    for k, v in NEW_HOTEL_DEFAULTS.items():
        cols[k] = F.lit(v)
    return numbered.select(*[cols[c].alias(c) for c in DIM_HOTEL_COLUMNS])


def link_key(link: Column, origin: str = LINK_ORIGIN) -> Column:
    """A scraped link as an absolute URL without its query string."""
    absolute = F.when(link.startswith("/"), F.concat(F.lit(origin), link)).otherwise(link)
    return strip_query(absolute)


def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


nfc = F.pandas_udf(_nfc, StringType())


def hotel_duplicate_groups(hotels: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Connected components of dimension rows linked by equal names or shared scraped links.

    Links are built as stars (every member of a key links to the key's
    smallest id), never as all pairs; only building them scans the snapshots.
    """
    nodes = hotels.where(F.col("hotel_id") != -1).select("hotel_id").distinct()
    by_name = hotels.where(F.col("hotel_id") != -1).select(
        "hotel_id", F.lower(trim_ws(nfc(F.col("hotel_name")))).alias("k")
    )
    by_link = (
        snapshots.select("hotel_id", link_key(F.col("hotel_link")).alias("k"))
        .where(F.col("k").isNotNull() & F.col("hotel_id").isNotNull())
        .join(nodes, "hotel_id", "left_semi")
        .distinct()
    )
    members = by_name.where(F.col("k").isNotNull()).select(F.lit("n").alias("kind"), "k", "hotel_id").unionByName(
        by_link.select(F.lit("l").alias("kind"), "k", "hotel_id")
    )
    hub = members.groupBy("kind", "k").agg(F.min("hotel_id").alias("hub"))
    star = members.join(hub, ["kind", "k"]).where(F.col("hotel_id") != F.col("hub"))
    edges = star.select(F.col("hotel_id").alias("a"), F.col("hub").alias("b")).distinct()
    groups = connected_components(edges).withColumnRenamed("node", "hotel_id")
    labels = nodes.join(groups, "hotel_id", "left").select("hotel_id", F.coalesce("component", "hotel_id").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select(F.col("hotel_id").cast("int"), F.col("group_id").cast("int"), "group_size")
