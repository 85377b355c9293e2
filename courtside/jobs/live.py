"""Live rankings jobs over saved ranking pages.

Three ways to keep the live table, all computed from the parsed batches in one
pass and equal to applying the batches one by one in fetch order:

* ``daily_scrape``: a non-empty batch replaces the whole table, so the table
  ends as the last non-empty batch; it is replaced by committed versions, so a
  failed write never leaves it empty;
* ``keep_history``: a non-empty batch replaces the rows of its own load date in one
  commit, so each date ends as its last non-empty batch;
* ``append_history``: every batch is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.jobs.context import JobContext
from courtside.plans import live
from courtside.schemas import LIVE_RANKINGS
from courtside.session import checkpoint_root, new_work_dir
from courtside.sources.pages import extract_table_rows
from courtside.sources.sinks import VersionedTable, append_rows, ensure_table
from courtside.sources.tables import read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ranking_pages")


def extract_ranking_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return extract_table_rows(_pages(spark, root))


def parse_live_ranking_rows(spark: SparkSession, root: str) -> DataFrame:
    return live.parse_ranking_rows(extract_table_rows(_pages(spark, root)))


def parsed_batches(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Parsed rows of every page with their fetch time and load date.  Parsing
    runs in Python, so the result is checkpointed once (the session's reliable
    checkpoint folder) before the batch selection, emptiness check and write
    read it again."""
    checkpoint_root(spark)
    parsed = live.parse_ranking_rows(extract_table_rows(pages))
    return live.stamped_batches(parsed, pages).checkpoint(eager=True)


class LiveTable:
    """The stored live rankings table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def replace_with(self, batch: DataFrame) -> DataFrame:
        """Replace the whole table by a non-empty batch; an empty batch changes
        nothing.  The table is created empty if missing."""
        table = VersionedTable(self.spark, self.path)
        if table.log.last() is None:
            table.write(self.spark.createDataFrame([], LIVE_RANKINGS), tag="created")
        batch = batch.select(*live.LIVE_COLUMNS)
        if not batch.isEmpty():
            table.write(batch, tag="batch")
        return table.read(LIVE_RANKINGS)

    def replace_days(self, batch: DataFrame) -> DataFrame:
        """Replace the rows of each load date present in a batch, in one commit;
        other dates stay."""
        table = VersionedTable(self.spark, self.path)
        if table.log.last() is None or not batch.isEmpty():
            table.replace_keys(batch, ["scraped_at"], LIVE_RANKINGS)
        return table.read(LIVE_RANKINGS)

    def append(self, batch: DataFrame) -> DataFrame:
        ensure_table(self.spark, self.path, LIVE_RANKINGS, ["scraped_at"])
        append_rows(batch.select(*live.LIVE_COLUMNS), self.path, ["scraped_at"])
        return self.spark.read.schema(LIVE_RANKINGS).parquet(self.path)


MODES = ("latest", "by_day", "append")


def apply_fetch(spark: SparkSession, pages: DataFrame, table_path: str, mode: str = "latest") -> DataFrame:
    """Apply fetched pages to the live table at ``table_path`` as if each page's
    batch were applied in (fetched_at, page_id) order, and return the table.

    ``latest``: a non-empty batch replaces the whole table (the last non-empty
    page wins); ``by_day``: a non-empty batch replaces its load date (per date
    the last non-empty page wins); ``append``: every batch is added.  Empty
    batches change nothing.  The winners are found from one row per page, so the
    whole fetch is applied in one pass whatever its size.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    return apply_batches(spark, parsed_batches(spark, pages), table_path, mode)


def apply_batches(spark: SparkSession, batches: DataFrame, table_path: str, mode: str) -> DataFrame:
    """``apply_fetch`` for pages that are already parsed."""
    table = LiveTable(spark, table_path)
    if mode == "append":
        return table.append(batches).select(*live.LIVE_COLUMNS)
    last = live.latest_nonempty_page(batches, per_date=(mode == "by_day"))
    final = batches.join(last, "page_id", "left_semi")
    if mode == "latest":
        return table.replace_with(final).select(*live.LIVE_COLUMNS)
    return table.replace_days(final).select(*live.LIVE_COLUMNS)


def live_rankings_daily_scrape(spark: SparkSession, root: str) -> DataFrame:
    return apply_fetch(spark, _pages(spark, root), new_work_dir(spark, "live_latest"), "latest")


def live_rankings_keep_history(spark: SparkSession, root: str) -> DataFrame:
    return apply_fetch(spark, _pages(spark, root), new_work_dir(spark, "live_by_day"), "by_day")


def live_rankings_append_history(spark: SparkSession, root: str) -> DataFrame:
    return apply_fetch(spark, _pages(spark, root), new_work_dir(spark, "live_append"), "append")


def live_rankings_load_log(spark: SparkSession, root: str) -> DataFrame:
    """Load all pages into a new live table, day by day, and report what each did."""
    pages = _pages(spark, root)
    batches = parsed_batches(spark, pages)
    apply_batches(spark, batches, new_work_dir(spark, "live_by_day"), "by_day")
    return live.load_log(pages, batches)


def live_vs_official_rankings(spark: SparkSession, root: str) -> DataFrame:
    raw = JobContext(spark, root).raw
    return live.live_vs_official_rankings(raw.live, raw.players, raw.rankings)


def live_name_to_player(spark: SparkSession, root: str) -> DataFrame:
    raw = JobContext(spark, root).raw
    return live.live_name_to_player(raw.live, raw.players)


def live_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    raw = JobContext(spark, root).raw
    return live.live_name_suggestions(raw.live, raw.players, raw.matches)
