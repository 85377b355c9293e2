"""Curated tables: matches that occur once, and one row per player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from courtside.functions import full_name, yyyymmdd_to_date
from courtside.plans.quality import SURFACE_DOMAIN
from courtside.plans.staging import DATE_SQL

MATCH_KEY = ["tourney_id", "match_num"]
KEY_WORDS = 1 << 19  # of 64 bits each, in which repeated match keys are marked


def standardised_matches(raw_matches: DataFrame) -> DataFrame:
    """All matches after surfaces got their documented spelling and start dates
    became dates; other columns stay as they are."""
    surface = F.lower(F.trim("surface"))
    spelled = F.coalesce(*[F.when(surface == name.lower(), name) for name in SURFACE_DOMAIN], F.col("surface"))
    return raw_matches.withColumns({
        "surface": spelled, "tourney_date": yyyymmdd_to_date("tourney_date")})


def _unusable() -> Column:
    return (F.when(F.col("tourney_id").isNull() | F.col("match_num").isNull(), "no key")
            .when(F.col("winner_id").isNull() | F.col("loser_id").isNull(), "unknown player")
            .when(F.col("winner_id") == F.col("loser_id"), "player against themselves"))


def _bit_of(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(F.lit(64 * KEY_WORDS - 1))


def repeated_keys(matches: DataFrame) -> DataFrame:
    """``word, bits``: a bit is set for every key that several usable rows share.  The
    table has at most ``KEY_WORDS`` rows, whatever the number of matches."""
    repeated = (matches.where(_unusable().isNull()).groupBy(F.xxhash64(*MATCH_KEY).alias("hash")).agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1").select(_bit_of(F.col("hash")).alias("bit")))
    return repeated.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))


def split_by_key(matches: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable matches whose key no other usable row has, and all other rows.

    The first need no comparison, so they are not shuffled.  A few of them may be
    among the others, where keys share a bit of ``repeated``."""
    marked = matches.withColumn("_bit", _bit_of(F.xxhash64(*MATCH_KEY))).join(F.broadcast(repeated), F.shiftright("_bit", 6) == F.col("word"), "left")
    alone = _unusable().isNull() & (F.coalesce(F.getbit("bits", F.col("_bit").bitwiseAND(F.lit(63)).cast("int")), F.lit(0)) == 0)
    return marked.where(alone).select(*matches.columns), marked.where(~alone).select(*matches.columns)


def judged_matches(matches: DataFrame) -> DataFrame:
    """The distinct standardised matches with ``reason``: why a row is unusable, NULL
    for good ones.  Of rows that contradict each other under one key none is good.

    Whole rows are shuffled once, by match key: there copies meet as well as
    contradictions.  Unusable rows, whose keys may all be NULL, are spread by content."""
    unusable = _unusable()
    place = [*MATCH_KEY, "_apart"]
    rows = (matches.select(*MATCH_KEY, F.when(unusable.isNotNull(), F.xxhash64(*matches.columns)).alias("_apart"),
                           F.struct(*matches.columns).alias("_match"))
            .repartition(*place).distinct())
    contradicted = F.count(F.lit(1)).over(Window.partitionBy(*place)) > 1
    return rows.withColumn("_contradicted", contradicted).select("_match.*", "_contradicted").select(
        *matches.columns, F.coalesce(unusable, F.when(F.col("_contradicted"), "contradicts another row")).alias("reason"))


CLEAN_MATCHES_SQL = f"""
WITH m AS (SELECT DISTINCT * REPLACE (
    {DATE_SQL.format(c='tourney_date')} AS tourney_date,
    CASE lower(trim(surface, ' ')) WHEN 'hard' THEN 'Hard' WHEN 'clay' THEN 'Clay' WHEN 'grass' THEN 'Grass'
      WHEN 'carpet' THEN 'Carpet' ELSE surface END AS surface) FROM raw_matches)
SELECT * FROM m WHERE tourney_id IS NOT NULL AND match_num IS NOT NULL AND winner_id <> loser_id
QUALIFY count(*) OVER (PARTITION BY tourney_id, match_num) = 1
"""

# Where a player's facts come from; the highest source that has a value decides.
RANKED, PLAYED, LISTED = 0, 1, 2
# Each attribute and the type in which its values are compared.
ATTRIBUTES = {"full_name": "text", "hand": "text", "ioc": "text", "wikidata_id": "text", "dob": "day", "height": "number"}
_TYPES = {"text": "string", "day": "date", "number": "double"}


def _text(column: str) -> Column:
    return F.nullif(F.trim(column), F.lit(""))


def player_dimension(raw_players: DataFrame, raw_matches: DataFrame, raw_rankings: DataFrame) -> DataFrame:
    """One row per player id that any of the tables holds.

    Each attribute is its most frequent value in the player list, or among the
    player's matches where the list has none; of equally frequent ones the
    greatest.  Rows are first counted by their whole set of values, so a busy
    player reaches the later steps as a few counted rows."""
    listed = raw_players.select("player_id", F.lit(LISTED).alias("source"), full_name(_text("name_first"), _text("name_last")).alias("full_name"),
                                _text("hand").alias("hand"), _text("ioc").alias("ioc"), _text("wikidata_id").alias("wikidata_id"), "dob", "height")
    sides = raw_matches.select(F.inline(F.array(*[F.struct(
        F.col(f"{side}_id").alias("player_id"), F.lit(PLAYED).alias("source"), _text(f"{side}_name").alias("full_name"),
        _text(f"{side}_hand").alias("hand"), _text(f"{side}_ioc").alias("ioc"), F.col(f"{side}_ht").cast("double").alias("height"))
        for side in ("winner", "loser")])))
    ranked = raw_rankings.select(F.col("player").alias("player_id"), F.lit(RANKED).alias("source"))
    rows = (listed.unionByName(sides, allowMissingColumns=True).unionByName(ranked, allowMissingColumns=True)
            .where("player_id is not null").groupBy("player_id", "source", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("n")))

    values = F.array(*[F.struct(F.lit(name).alias("attribute"), *[
        (F.col(name) if kind == own else F.lit(None).cast(_TYPES[kind])).alias(kind) for kind in _TYPES])
        for name, own in ATTRIBUTES.items()])
    counted = (rows.select("player_id", "source", "n", F.inline(values))
               .groupBy("player_id", "source", "attribute", *_TYPES).agg(F.sum("n").alias("n")))
    best = {name: F.max(F.when((F.col("attribute") == name) & F.col(kind).isNotNull(), F.struct("source", "n", kind)))[kind]
            for name, kind in ATTRIBUTES.items()}
    return counted.groupBy("player_id").agg(
        *[best[name].alias(name) for name in ("full_name", "hand", "dob", "ioc", "height", "wikidata_id")],
        (F.max("source") == LISTED).alias("listed"))


def _most_frequent_sql(name: str) -> str:
    return f"""{name}_of AS (SELECT id, first(x ORDER BY source DESC, n DESC, x DESC) AS {name}
      FROM (SELECT id, source, {name} AS x, count(*) AS n FROM v WHERE x IS NOT NULL GROUP BY ALL) GROUP BY id)"""


PLAYER_DIMENSION_SQL = f"""
WITH v AS (
  SELECT player_id AS id, 2 AS source, nullif(trim(name_first, ' '), '') || ' ' || nullif(trim(name_last, ' '), '') AS full_name,
    nullif(trim(hand, ' '), '') AS hand, dob, nullif(trim(ioc, ' '), '') AS ioc, height,
    nullif(trim(wikidata_id, ' '), '') AS wikidata_id FROM raw_players
  UNION ALL SELECT winner_id, 1, nullif(trim(winner_name, ' '), ''), nullif(trim(winner_hand, ' '), ''), NULL,
    nullif(trim(winner_ioc, ' '), ''), winner_ht, NULL FROM raw_matches
  UNION ALL SELECT loser_id, 1, nullif(trim(loser_name, ' '), ''), nullif(trim(loser_hand, ' '), ''), NULL,
    nullif(trim(loser_ioc, ' '), ''), loser_ht, NULL FROM raw_matches
  UNION ALL SELECT player, 0, NULL, NULL, NULL, NULL, NULL, NULL FROM raw_rankings),
{", ".join(_most_frequent_sql(name) for name in ATTRIBUTES)}
SELECT id, full_name, hand, dob, ioc, height, wikidata_id, listed
FROM (SELECT id, max(source) = 2 AS listed FROM v WHERE id IS NOT NULL GROUP BY id)
{" ".join(f"LEFT JOIN {name}_of USING (id)" for name in ATTRIBUTES)}
"""
