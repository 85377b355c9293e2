"""Live rankings: typed rows from extracted cells, and the choice of batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from courtside.functions import full_name, name_key, parse_grouped_int, parse_strict_int, plain_name_key, utc_date
from courtside.operators.asof import latest_on_or_before
from courtside.plans.staging import ranking_rows, stg_live_rankings

LIVE_COLUMNS = ["rk", "name", "points", "age", "scraped_at"]


def parse_ranking_rows(rows: DataFrame) -> DataFrame:
    """Typed ``(page_id, row_no, rk, name, points, age)``: cells 1, 3, 4 and 5.
    Rows with fewer than five cells or a bad rank, points or age are skipped;
    an empty name is kept."""
    c = F.col("cells")
    typed = rows.where(F.size(c) >= 5).select(
        "page_id", "row_no",
        parse_strict_int(F.get(c, 0)).alias("rk"),
        F.get(c, 2).alias("name"),
        parse_grouped_int(F.get(c, 3)).alias("points"),
        parse_strict_int(F.get(c, 4)).alias("age"))
    return typed.where(F.col("rk").isNotNull() & F.col("points").isNotNull()
                       & F.col("age").isNotNull())


def stamped_batches(parsed: DataFrame, pages: DataFrame) -> DataFrame:
    """Parsed rows with their page's fetch time and load date (UTC)."""
    meta = pages.select("page_id", "fetched_at", utc_date("fetched_at").alias("scraped_at"))
    return parsed.join(meta, "page_id")


def latest_nonempty_page(batches: DataFrame, per_date: bool = False) -> DataFrame:
    """The page(s) whose batch ends up in the table when batches are applied in
    (fetched_at, page_id) order and empty batches change nothing: the last page
    with rows overall, or the last one of each load date.  Works on one row per
    page, so it never gathers rows."""
    order = F.struct("fetched_at", "page_id")
    pages = batches.select("page_id", "fetched_at", "scraped_at").distinct()
    keys = ["scraped_at"] if per_date else []
    return (pages.groupBy(*keys).agg(F.max(order).alias("last"))
            .select(F.col("last.page_id").alias("page_id")))


def live_name_to_player(live: DataFrame, players: DataFrame) -> DataFrame:
    """Link each distinct (name, scraped_at, rk) of the staged live table to the
    one player whose full name matches after normalisation, if exactly one does."""
    entries = stg_live_rankings(live).select("name", "scraped_at", "rk").distinct()
    named = (players.where(F.col("player_id").isNotNull() & F.col("name_first").isNotNull()
                           & F.col("name_last").isNotNull())
             .select("player_id", F.concat_ws(" ", "name_first", "name_last").alias("full"))
             .select("player_id", name_key("full").alias("key")).distinct())
    keyed = entries.withColumn("key", name_key("name"))
    return (keyed.join(named, "key", "left")
            .groupBy("name", "scraped_at", "rk")
            .agg(F.count_distinct("player_id").alias("candidates"),
                 F.min("player_id").alias("only"))
            .select("name", "scraped_at", "rk",
                    F.when(F.col("candidates") == 1, F.col("only")).alias("player_id"),
                    "candidates"))


def load_log(pages: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per page: how many rows of its date the page replaced and loaded when
    pages are applied in (fetched_at, page_id) order and empty ones change nothing."""
    loaded = batches.groupBy("page_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    day = Window.partitionBy("scraped_at").orderBy("fetched_at", "page_id")
    replaced = (pages.select("page_id", "fetched_at", utc_date("fetched_at").alias("scraped_at")).join(loaded, "page_id")
                .select("page_id", "rows_loaded", F.lag("rows_loaded", 1, 0).over(day).alias("rows_deleted")))
    return (pages.select("page_id", utc_date("fetched_at").alias("scraped_at")).join(replaced, "page_id", "left")
            .select("page_id", "scraped_at", F.coalesce("rows_deleted", F.lit(0)).alias("rows_deleted"),
                    F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
                    F.when(F.col("rows_loaded").isNull(), "empty").when(F.col("rows_deleted") > 0, "replaced")
                    .otherwise("new").alias("status")))


def live_vs_official_rankings(live: DataFrame, players: DataFrame, rankings: DataFrame) -> DataFrame:
    """Every scraped live ranking beside the player's latest official one of that
    day or before; positive ``rank_change`` is a climb.  Names that fit no player or
    several have no official side."""
    entries = stg_live_rankings(live).select("scraped_at", "rk", "name", F.col("points").alias("live_points")).distinct()
    entries = entries.join(live_name_to_player(live, players).drop("candidates"), ["scraped_at", "rk", "name"])
    # The smallest rank of the day and, among its rows, the most points; rows without points come last.
    best = F.min(F.struct("rank", F.col("points").isNull(), F.negative("points").alias("less")))
    official = (ranking_rows(rankings).groupBy(F.col("player").alias("player_id"), F.col("day").alias("scraped_at")).agg(best.alias("best"))
                .select("player_id", "scraped_at", F.struct(
                    F.col("scraped_at").alias("day"), "best.rank", (-F.col("best.less")).alias("points")).alias("found")))
    asked = entries.where("player_id is not null").select("player_id", "scraped_at").distinct()
    known = latest_on_or_before(asked, official, "player_id", "scraped_at")
    return entries.join(known, ["player_id", "scraped_at"], "left").select(
        "scraped_at", "rk", "name", "live_points", "player_id", F.col("found.day").alias("official_date"),
        F.col("found.rank").alias("official_rank"), F.col("found.points").alias("official_points"),
        (F.col("found.rank") - F.col("rk")).alias("rank_change"),
        (F.col("live_points") - F.col("found.points")).alias("points_change"))


MOST_EDITS = 2


def similar_names(asked: DataFrame, known: DataFrame) -> DataFrame:
    """``asked, known, distance`` of the names (column ``key``) at most two edits apart.

    A known name is cut into three parts, of which two edits leave one whole, moved by
    two places at most; names meet there.  Known names of less than three characters
    have no parts and meet all asked ones of up to four."""
    n, parts = F.length("key"), MOST_EDITS + 1

    def meeting(size: Column, part: Column, text: Column) -> Column:
        return F.concat_ws(":", size, part, text)

    def begin(size: Column, part: Column | int) -> Column:
        return F.floor(size * part / parts).cast("int")

    short = F.lit("short")
    cuts = [meeting(n, F.lit(i), F.substring("key", begin(n, i) + 1, begin(n, i + 1) - begin(n, i))) for i in range(parts)]
    held = known.select(F.col("key").alias("known"), F.explode(F.when(n < parts, F.array(short)).otherwise(F.array(*cuts))).alias("at"))
    places = F.array(*[F.struct(F.lit(longer).alias("longer"), F.lit(i).alias("part"), F.lit(moved).alias("moved"))
                       for longer in range(-MOST_EDITS, MOST_EDITS + 1) for i in range(parts) for moved in range(-MOST_EDITS, MOST_EDITS + 1)])
    size = n + F.col("longer")
    start, length = begin(size, F.col("part")) + F.col("moved"), begin(size, F.col("part") + 1) - begin(size, F.col("part"))
    sought = asked.select("key", F.inline(places)).where((size >= parts) & (start >= 0) & (start + length <= n)).select(
        F.col("key").alias("asked"), meeting(size, F.col("part"), F.substring("key", start + 1, length)).alias("at"))
    sought = sought.unionByName(asked.where(n < parts + MOST_EDITS).select(F.col("key").alias("asked"), short.alias("at")))
    return (sought.distinct().join(held, "at").select("asked", "known").distinct()
            .withColumn("distance", F.levenshtein("asked", "known", MOST_EDITS)).where("distance >= 0"))


def live_name_suggestions(live: DataFrame, players: DataFrame, matches: DataFrame) -> DataFrame:
    """Scraped names that fit no player exactly, each with the players whose names, in
    the player list or in matches, are at most two edits away."""
    missing = live_name_to_player(live, players).where("candidates = 0").select("name").distinct().withColumn("key", plain_name_key("name"))
    sides = [matches.select(F.col(f"{side}_id").alias("player_id"), F.col(f"{side}_name").alias("known_as")) for side in ("winner", "loser")]
    named = players.select("player_id", full_name("name_first", "name_last").alias("known_as")).unionByName(sides[0]).unionByName(sides[1])
    named = named.dropna().distinct().select("player_id", plain_name_key("known_as").alias("key")).distinct()
    near = similar_names(missing.select("key").distinct(), named.select("key").distinct())
    found = (near.join(named, near["known"] == named["key"]).groupBy(F.col("asked").alias("key"), "player_id")
             .agg(F.min("distance").alias("distance")))
    return missing.join(found, "key", "left").select("name", "player_id", "distance")
