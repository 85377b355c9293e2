"""Data-quality checks: the ten not-null assertions on the marts and validation
reports over the raw tables.

Each report makes one pass per table: all counters of a table are computed in a
single aggregate (``count_if`` per column) and turned into rows with
``unpivot``, instead of one job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.functions import yyyymmdd_to_date
from courtside.plans.staging import DATE_SQL, stg_raw_matches, stg_raw_rankings
from courtside.schemas import RAW_MATCHES, RAW_SCHEMAS

# The ten not-null assertions: (model, column).
ASSERTIONS = [
    ("player_ranking_history", "ranking_date"),
    ("player_serve_stats", "player_id"),
    ("dashboard_overview", "winner_id"),
    ("matches_over_years", "match_year"),
    ("player_wins_by_surface", "player_id"),
    ("stg_live_rankings", "rk"),
    ("stg_live_rankings", "name"),
    ("stg_live_rankings", "points"),
    ("stg_live_rankings", "age"),
    ("stg_live_rankings", "scraped_at"),
]


class QualityCheckFailed(RuntimeError):
    """Raised when at least one assertion has failing rows."""


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL; the assertion passes when there are none."""
    return df.where(F.col(column).isNull())


def _null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: (column, nulls), from a single aggregate."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return row.unpivot([], columns, "column", "nulls")


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """Run the ten assertions; ``models`` maps model name to its DataFrame."""
    by_model: dict[str, list[str]] = {}
    for model, column in ASSERTIONS:
        by_model.setdefault(model, []).append(column)
    parts = [_null_counts(models[m], cols).select(F.lit(m).alias("model"), "column",
                                                   F.col("nulls").alias("failures"))
             for m, cols in by_model.items()]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def require_passed(report: DataFrame) -> DataFrame:
    """Raise ``QualityCheckFailed`` listing the failing assertions, if any."""
    failing = report.where(~F.col("passed")).select("model", "column", "failures").collect()
    if failing:
        detail = ", ".join(f"{r.model}.{r.column}={r.failures}" for r in failing)
        raise QualityCheckFailed(f"not-null assertions failed: {detail}")
    return report


def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULL count of every column of each given table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(agg.unpivot(["__rows"], cols, "column_name", "nulls")
                     .select(F.lit(name).alias("table_name"), "column_name",
                             F.col("__rows").alias("rows"), "nulls"))
    return reduce(DataFrame.unionByName, parts)


# Documented domains; values compare exactly (case and spaces matter).
SURFACE_DOMAIN = ["Hard", "Clay", "Grass", "Carpet"]
HAND_DOMAIN = ["R", "L", "A"]
BEST_OF_DOMAIN = [3, 5]


def _outside(df: DataFrame, checks: list[tuple[str, str, list]]) -> DataFrame:
    """One scan of ``df``: explode (column, value) for values outside domains."""
    items = [F.when(F.col(c).isNotNull() & ~F.col(c).isin(domain),
                    F.struct(F.lit(label).alias("column"), F.col(c).cast("string").alias("value")))
             for label, c, domain in checks]
    return (df.select(F.explode(F.array(*items)).alias("v"))
              .where(F.col("v").isNotNull()).select("v.column", "v.value"))


def domain_violations(raw_matches: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Rows per (column, value) outside the documented domains; NULL is not a violation."""
    m = _outside(raw_matches, [("raw_matches.surface", "surface", SURFACE_DOMAIN),
                               ("raw_matches.winner_hand", "winner_hand", HAND_DOMAIN),
                               ("raw_matches.loser_hand", "loser_hand", HAND_DOMAIN),
                               ("raw_matches.best_of", "best_of", BEST_OF_DOMAIN)])
    p = _outside(raw_players, [("raw_players.hand", "hand", HAND_DOMAIN)])
    return m.unionByName(p).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


ORPHAN_SOURCES = ["winner_id", "loser_id", "ranking_player"]


def orphan_references(spark: SparkSession, raw_matches: DataFrame, raw_rankings: DataFrame,
                      raw_players: DataFrame) -> DataFrame:
    """Player references that no listing resolves, per source.

    References are first counted per (source, id) - a map-side-combined
    aggregate, so a very frequent id is one row - and only those distinct ids are
    anti-joined with the known ids."""
    m = stg_raw_matches(raw_matches).select(
        F.explode(F.array(F.struct(F.lit("winner_id").alias("source"), F.col("winner_id").alias("id")),
                          F.struct(F.lit("loser_id").alias("source"), F.col("loser_id").alias("id"))))
         .alias("r")).select("r.source", "r.id")
    r = stg_raw_rankings(raw_rankings).select(F.lit("ranking_player").alias("source"),
                                              F.col("player").alias("id"))
    refs = (m.unionByName(r).where(F.col("id").isNotNull())
            .groupBy("source", "id").agg(F.count(F.lit(1)).alias("n")))
    known = raw_players.where(F.col("player_id").isNotNull()).select(F.col("player_id").alias("id"))
    orphans = (refs.join(known, "id", "left_anti")
               .groupBy("source").agg(F.sum("n").alias("orphan_rows"),
                                      F.count(F.lit(1)).alias("orphan_ids")))
    labels = spark.createDataFrame([(s,) for s in ORPHAN_SOURCES], "source string")
    return (labels.join(orphans, "source", "left")
            .select("source", F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                    F.coalesce("orphan_ids", F.lit(0)).cast("bigint").alias("orphan_ids")))


def invalid_dates_report(raw_matches: DataFrame, raw_rankings: DataFrame) -> DataFrame:
    """yyyymmdd values that are not real calendar dates, with their row counts."""
    def bad(df, column, label):
        v = F.col(column)
        return (df.where(v.isNotNull() & yyyymmdd_to_date(v).isNull())
                  .select(F.lit(label).alias("source"), v.alias("value")))
    both = bad(raw_matches, "tourney_date", "raw_matches.tourney_date").unionByName(
        bad(raw_rankings, "ranking_date", "raw_rankings.ranking_date"))
    return both.groupBy("source", "value").agg(F.count(F.lit(1)).alias("rows"))


def _duplicates(df: DataFrame, key: list[str], n_name: str, distinct_name: str) -> DataFrame:
    """Keys held by more than one row, with how many rows differ.

    First the keys held more than once are found with an aggregate on the key
    columns alone; only rows of those keys (a semi-join, usually a tiny share)
    are then grouped on every column (NULLs group together) to count distinct
    versions, so the wide grouping never sees the bulk of the table."""
    repeated = (df.groupBy(*key).agg(F.count(F.lit(1)).alias(n_name))
                .where(F.col(n_name) > 1))
    rows = df.join(repeated.select(*key), key, "left_semi")
    versions = (rows.groupBy(*df.columns).agg(F.lit(1).alias("__v"))
                .groupBy(*key).agg(F.count(F.lit(1)).alias(distinct_name)))
    return repeated.join(versions, key).select(*key, n_name, distinct_name)


def duplicate_match_keys(raw_matches: DataFrame) -> DataFrame:
    return _duplicates(stg_raw_matches(raw_matches), ["tourney_id", "match_num"],
                       "n", "distinct_rows")


def player_record_duplicates(raw_players: DataFrame) -> DataFrame:
    return _duplicates(raw_players.where(F.col("player_id").isNotNull()), ["player_id"],
                       "listings", "distinct_listings")


def duplicate_ranking_keys(raw_rankings: DataFrame, raw_players: DataFrame) -> DataFrame:
    """(player, ranking_date) keys of the named ranking history that repeat.

    Equivalent to counting the joined history, without building it: a key's
    rows are its ranking rows times the player's listings."""
    r = (stg_raw_rankings(raw_rankings)
         .withColumn("ranking_date", yyyymmdd_to_date("ranking_date"))
         .where(F.col("ranking_date").isNotNull())
         .groupBy("player", "ranking_date").agg(F.count(F.lit(1)).alias("k")))
    listings = (raw_players.where(F.col("player_id").isNotNull())
                .groupBy("player_id").agg(F.count(F.lit(1)).alias("l")))
    return (r.join(listings, r.player == listings.player_id)
             .select("player", "ranking_date", (F.col("k") * F.col("l")).alias("n"))
             .where(F.col("n") > 1))


# Reference SQL (DuckDB dialect) over the raw tables.
def _null_profile_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fieldNames():
            parts.append(f"SELECT '{table}' AS table_name, '{field}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE \"{field}\" IS NULL) AS nulls FROM {table}")
    return "\nUNION ALL\n".join(parts)


RAW_NULL_PROFILE_SQL = _null_profile_sql()

DOMAIN_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'raw_matches.surface' AS "column", surface AS value FROM raw_matches
  WHERE surface NOT IN ('Hard', 'Clay', 'Grass', 'Carpet')
  UNION ALL SELECT 'raw_matches.winner_hand', winner_hand FROM raw_matches WHERE winner_hand NOT IN ('R', 'L', 'A')
  UNION ALL SELECT 'raw_matches.loser_hand', loser_hand FROM raw_matches WHERE loser_hand NOT IN ('R', 'L', 'A')
  UNION ALL SELECT 'raw_matches.best_of', CAST(best_of AS VARCHAR) FROM raw_matches WHERE best_of NOT IN (3, 5)
  UNION ALL SELECT 'raw_players.hand', hand FROM raw_players WHERE hand NOT IN ('R', 'L', 'A'))
SELECT "column", value, count(*) AS rows FROM v GROUP BY 1, 2
"""

ORPHAN_REFERENCES_SQL = """
WITH known AS (SELECT DISTINCT player_id FROM raw_players WHERE player_id IS NOT NULL),
st AS (SELECT * FROM raw_matches WHERE tourney_id IS NOT NULL AND match_num IS NOT NULL),
refs AS (
  SELECT 'winner_id' AS source, winner_id AS id FROM st
  UNION ALL SELECT 'loser_id', loser_id FROM st
  UNION ALL SELECT 'ranking_player', player FROM raw_rankings
  WHERE ranking_date IS NOT NULL AND player IS NOT NULL),
o AS (SELECT source, count(*) AS orphan_rows, count(DISTINCT id) AS orphan_ids FROM refs
      WHERE id IS NOT NULL AND id NOT IN (SELECT player_id FROM known) GROUP BY source),
s AS (SELECT unnest(['winner_id', 'loser_id', 'ranking_player']) AS source)
SELECT s.source, coalesce(o.orphan_rows, 0) AS orphan_rows, coalesce(o.orphan_ids, 0) AS orphan_ids
FROM s LEFT JOIN o USING (source)
"""

INVALID_DATES_REPORT_SQL = f"""
WITH v AS (
  SELECT 'raw_matches.tourney_date' AS source, tourney_date AS value FROM raw_matches
  WHERE tourney_date IS NOT NULL AND {DATE_SQL.format(c='tourney_date')} IS NULL
  UNION ALL
  SELECT 'raw_rankings.ranking_date', ranking_date FROM raw_rankings
  WHERE ranking_date IS NOT NULL AND {DATE_SQL.format(c='ranking_date')} IS NULL)
SELECT source, value, count(*) AS rows FROM v GROUP BY 1, 2
"""

DUPLICATE_MATCH_KEYS_SQL = """
WITH r AS (SELECT tourney_id, match_num, count(*) AS k FROM raw_matches
           WHERE tourney_id IS NOT NULL AND match_num IS NOT NULL
           GROUP BY {columns})
SELECT tourney_id, match_num, CAST(sum(k) AS BIGINT) AS n, count(*) AS distinct_rows
FROM r GROUP BY tourney_id, match_num HAVING sum(k) > 1
""".format(columns=", ".join(f'"{c}"' for c in RAW_MATCHES.fieldNames()))

PLAYER_RECORD_DUPLICATES_SQL = """
WITH r AS (SELECT player_id, count(*) AS k FROM raw_players WHERE player_id IS NOT NULL
           GROUP BY player_id, name_first, name_last, hand, dob, ioc, height, wikidata_id)
SELECT player_id, CAST(sum(k) AS BIGINT) AS listings, count(*) AS distinct_listings
FROM r GROUP BY player_id HAVING sum(k) > 1
"""

DUPLICATE_RANKING_KEYS_SQL = f"""
WITH h AS (
  SELECT r.player, {DATE_SQL.format(c='r.ranking_date')} AS ranking_date
  FROM raw_rankings r JOIN raw_players p ON r.player = p.player_id
  WHERE r.ranking_date IS NOT NULL AND r.player IS NOT NULL)
SELECT player, ranking_date, count(*) AS n FROM h WHERE ranking_date IS NOT NULL
GROUP BY player, ranking_date HAVING count(*) > 1
"""
