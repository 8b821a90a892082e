"""URL allow and block lists: a blocked Bloom filter ahead of an exact join.

Every URL is asked for all listed entries it could fall under (each parent domain with each
listed path length).  Nearly all of those keys are unlisted, and a small Bloom filter drops them
where they arise; only possible hits are shuffled to the exact join that settles them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LANES = 8
MAX_BLOCKS = 1 << 14
"""Blocks of LANES 64-bit words: the broadcast filter stays under 2 MB whatever the list's length."""

DEFAULT_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

BLOCKED_SITES = [f"{name}.example.{top}" for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
                 for top in ("com", "net", "org")]
"""Advertising, gambling, adult and link-farm sites; listed with all their subdomains and pages."""


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z in lower case; empty without `://`."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The path after the host, up to `?` or `#`; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column) -> list[Column]:
    """One bit for each word of a key's block."""
    h = F.xxhash64(key, F.lit("bits"))
    return [F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(LANES)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _one(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def bloom_blocks(keys: DataFrame, blocks: int = MAX_BLOCKS) -> DataFrame:
    """The filter over column `key`: one row for each block in use, with its words as columns."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(
        *[F.bit_or(_one(bit)).alias(f"word{i}") for i, bit in enumerate(_bits(F.col("key")))])


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame) -> DataFrame:
    """Judge every page's url by the longest rule it falls under, else by the list of blocked URLs.

    `rules` has host, path and verdict; `blocked` has host and path.  An entry fits its host and all
    subdomains when the url's path starts with the entry's.  Returns page_id, host, path, rule
    (host and path of the rule that decided, or null) and verdict: urls under no rule are blocked
    if listed and allowed otherwise.  Null urls and urls without `://` have an empty host and path.
    Repeated pages give repeated rows; a rule given twice counts once, with the verdict that sorts
    first; empty lists allow every url.
    """
    entries = (rules.select("host", "path", "verdict", F.lit(1).alias("is_rule"))
               .unionByName(blocked.select("host", "path", F.lit("block").alias("verdict"), F.lit(0).alias("is_rule"))))
    listed = (entries.groupBy(F.concat("host", "path").alias("key"), "is_rule")
              .agg(F.min("verdict").alias("listed_verdict")))
    lengths = entries.agg(F.sort_array(F.collect_set(F.length("path")))).first()[0]
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))

    labels = F.split("host", r"\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.lit(lengths or [0]), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(parents, lambda h: F.transform(
        fitting, lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))
    asked = (urls.select("host", "path").distinct()
             .select("host", "path", F.explode(F.array_distinct(keys)).alias("key")))
    present = reduce(Column.__and__, [F.col(f"word{i}").bitwiseAND(_one(bit)) != 0 for i, bit in enumerate(_bits(F.col("key")))])
    possible = (asked.withColumn("block", _block(F.col("key"), MAX_BLOCKS))
                .join(F.broadcast(bloom_blocks(listed.select("key"))), "block").filter(present).select("host", "path", "key"))
    hits = (possible.join(listed, "key").groupBy("host", "path")
            .agg(F.max(F.struct("is_rule", F.length("key").alias("n"), "key", "listed_verdict")).alias("best")))
    return urls.join(hits, ["host", "path"], "left").select(
        "page_id", "host", "path", F.when(F.col("best.is_rule") == 1, F.col("best.key")).alias("rule"),
        F.coalesce("best.listed_verdict", F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    blocked = spark.createDataFrame([(site, "/") for site in BLOCKED_SITES], "host string, path string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules, blocked)


PAGE_URL_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
parts AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages),
urls AS (
    SELECT page_id, lower(regexp_extract(rest, '^[^/?#]*')) AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts),
fits AS (
    SELECT u.*, r.host || r.path AS rule, r.verdict,
           row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) AS n
    FROM urls u LEFT JOIN rules r
    ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path))
SELECT page_id, host, path, rule, coalesce(verdict, CASE WHEN starts_with(path, '/') AND regexp_matches(
    host, '(^|[.])(ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)[.]example[.](com|net|org)$')
    THEN 'block' ELSE 'allow' END) AS verdict
FROM fits WHERE n = 1
"""
