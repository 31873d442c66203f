"""URL filters: explicit rules by host and path, spread to the aliases of a page.

A rule names a host and a path. It fits that host and all its subdomains where the URL's path starts with the rule's; the
longest fitting rule decides. URLs that redirect to each other or name the same canonical address are one page under
several names: they are the connected components over redirect and canonical-link edges found in the pages. A URL that
no rule fits is blocked if a rule blocks one of its aliases, unless another alias is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.components import connected_components
from revspark.llm.tables import read_text_table, saved

#: Host, path and verdict of the rules that the scan of a crawl applies.
CRAWL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty where there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _without_fragment(url: Column) -> Column:
    return F.regexp_replace(url, r"(?s)^(.*?://[^#]*)#.*$", "$1")


def _resolved(target: Column, url: Column) -> Column:
    """The absolute address of a link found at ``url``."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?:)//", 1)
    origin = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(path_of(url), "[^/]*$", "")
    return (
        F.when(target.rlike("^[a-zA-Z][a-zA-Z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("/"), F.concat(origin, target))
        .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), target))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Canonical links and redirects of the pages, as pairs of URLs without fragments: ``url``, ``target``."""
    tags = F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))
    telling = F.filter(tags, lambda tag: tag.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b|http-equiv\s*=\s*[\"']?refresh\b"))
    tag = F.explode(telling)
    found = pages.where("url is not null").select("url", tag.alias("tag"))
    quoted = r"""(?is)\bhref\s*=\s*(?:"\s*([^"]*?)\s*"|'\s*([^']*?)\s*'|([^\s"'>]+))"""
    href = F.concat(*[F.regexp_extract("tag", quoted, k) for k in (1, 2, 3)])
    refresh = F.regexp_extract("tag", r"""(?is)\bcontent\s*=\s*["']?\s*[\d.]*\s*[;,]?\s*url\s*=\s*['"]?\s*([^'"\s>]+)""", 1)
    target = F.replace(F.when(F.col("tag").rlike("(?i)^<link"), href).otherwise(refresh), F.lit("&amp;"), F.lit("&"))
    return found.withColumn("target", target).where("target != ''").select(
        _without_fragment(F.col("url")).alias("url"), _without_fragment(_resolved(F.col("target"), F.col("url"))).alias("target")
    )


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of every distinct URL that has one: ``url``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. Of equal rules with different verdicts, allow wins.
    """
    hosts = F.split(host_of(F.col("url")), r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(hosts)), lambda k: F.array_join(F.slice(hosts, k, F.size(hosts)), "."))
    fitting = (
        urls.select("url").distinct().withColumn("url_path", path_of(F.col("url"))).withColumn("host", F.explode(ends))
        .join(rules, "host").where(F.col("url_path").startswith(F.col("path")))
    )
    name = F.concat("host", "path")
    best = F.max(F.struct(F.length(name).alias("size"), (F.col("verdict") == "allow").alias("allow"), name.alias("rule")))
    return fitting.groupBy("url").agg(best.alias("best")).select(
        "url", "best.rule", F.when(F.col("best.allow"), "allow").otherwise("block").alias("verdict")
    )


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Host, path, fitting rule and verdict of every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``by_alias``.

    ``pages`` has ``page_id``, ``url`` and ``html``; more columns are ignored. ``by_alias`` marks verdicts taken over from an alias.
    A null URL, or one without ``://``, has an empty host and path, fits no rule, has no alias and is allowed. Every row gives one
    row, repeated rows included; an empty table gives an empty result.
    """
    links = saved(alias_links(pages))
    groups = saved(connected_components(links))
    page_urls = pages.select("page_id", "url", _without_fragment(F.col("url")).alias("plain_url"))
    urls = page_urls.select(F.col("plain_url").alias("url")).where("url is not null").union(groups.select("node"))
    ruled = judge_urls(urls, rules)
    spread = (
        groups.join(ruled, groups.node == ruled.url).groupBy("component")
        .agg(F.when(F.bool_or(F.col("verdict") == "allow"), "allow").otherwise("block").alias("alias_verdict"))
        .join(groups, "component").select(F.col("node").alias("plain_url"), "alias_verdict")
    )
    own = ruled.withColumnRenamed("url", "plain_url")
    return page_urls.join(own, "plain_url", "left").join(spread, "plain_url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
        (F.col("verdict").isNull() & F.col("alias_verdict").isNotNull()).alias("by_alias"),
    )


def url_verdict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page URL below ``base_dir`` by the crawl rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_pages(read_text_table(spark, base_dir, "pages"), rules)
