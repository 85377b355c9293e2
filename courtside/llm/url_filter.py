"""Allow and block rules for URLs, tested by a blocked Bloom filter before an
exact join.

A rule names a host, with all its subdomains, and a path prefix.  Every distinct
URL offers the keys that a rule for it could have; keys that miss the filter are
dropped at once, and the few that pass are joined to the rules themselves, which
removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BITS_PER_KEY = 32
WORDS = 4
BROADCAST_BLOCKS = 1 << 18  # of 40 bytes each
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _masks(key: Column) -> list[Column]:
    """One bit in each word of the key's block."""
    bits = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter over column ``key``: at most ``blocks`` rows of four 64-bit words."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(
        *[F.bit_or(mask).alias(f"word{i}") for i, mask in enumerate(_masks(F.col("key")))])


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               unlisted: str = "allow") -> DataFrame:
    """One row per row of ``pages``: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``rule`` (``host/path-prefix``) and ``verdict``.  The longest
    fitting rule decides; of equally long ones the last in text order, and of
    contradicting verdicts for one rule the last in text order.  A URL that no
    rule fits, also a null or malformed one, has a null rule and the verdict
    ``unlisted``.  Rules without a ``/`` or null are ignored."""
    listed = (rules.where(F.col("rule").contains("/")).groupBy(
        F.concat(F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER),
                 F.expr("substr(rule, instr(rule, '/'))")).alias("key"))
        .agg(F.max(F.struct("verdict", "rule")).alias("told")).select("key", "told.*"))
    shapes = listed.select(F.size(F.split(F.substring_index("key", "/", 1), r"\.")).alias("labels"),
                           F.length(F.expr("substr(key, instr(key, '/'))")).alias("chars"))
    shapes = [tuple(r) for r in shapes.distinct().collect()]
    blocks = max(1, listed.count() * BITS_PER_KEY // (64 * WORDS))
    bloom = bloom_blocks(listed, blocks)

    urls = pages.select(F.col(id_column).alias("page_id"), url_host(F.col(url_column)).alias("host"),
                        url_path(F.col(url_column)).alias("path"))
    labels = F.size(F.split("host", r"\."))
    offered = F.array(*[F.when((labels >= n) & (F.length("path") >= chars), F.concat(
        F.substring_index("host", ".", -n), F.substring("path", 1, chars))) for n, chars in shapes]
        or [F.lit(None).cast("string")])
    keys = (urls.select("host", "path").distinct()
            .select("host", "path", F.explode(F.array_compact(offered)).alias("key")))
    possible = keys.withColumn("block", _block(F.col("key"), blocks)).join(
        F.broadcast(bloom) if blocks <= BROADCAST_BLOCKS else bloom, "block")
    for i, mask in enumerate(_masks(F.col("key"))):
        possible = possible.where(F.col(f"word{i}").bitwiseAND(mask) != 0)
    verdicts = (possible.join(listed, "key").groupBy("host", "path")
                .agg(F.max(F.struct(F.length("key").alias("chars"), "key", "rule", "verdict")).alias("best"))
                .select("host", "path", "best.rule", "best.verdict"))
    return urls.join(verdicts, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(unlisted)).alias("verdict"))
