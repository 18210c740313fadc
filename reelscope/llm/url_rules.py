"""Judge urls by host and path rules, carried over to addresses that lead to the same page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null where none does.

    A rule such as ``example.net/en/`` fits its host and all subdomains where the path starts with its
    own. The rules become part of the plan, so the list should be one that people keep by hand.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        own, _, start = rule.partition("/")
        fits.append(F.when(((host == own) | host.endswith("." + own)) & path.startswith("/" + start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def address(url: Column) -> Column:
    """The address a url usually redirects to; null without a host.

    Sites send http to https, ``www.`` and ``m.`` hosts to the bare one, and drop fragments, index files,
    a final slash and parameters that only track a visit. Numbered pages of a list are different pages.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(F.regexp_replace(url_path(url), r"/index\.html?$", ""), r"/+$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike("^(utm_[a-z]+|ref)(=|$)")), "&")
    return F.when(url_host(url) != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def resolved(link: Column, url: Column) -> Column:
    """The full url of a link on a page: absolute, ``//host/...``, ``/path`` or beside the page."""
    scheme, host = F.regexp_extract(url, r"(?s)^(.*?)://", 1), url_host(url)
    folder = F.regexp_replace(F.when(url_path(url) == "", "/").otherwise(url_path(url)), r"[^/]*$", "")
    return (F.when(link == "", None).when(link.contains("://"), link)
            .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
            .when(link.startswith("/"), F.concat(scheme, F.lit("://"), host, link))
            .otherwise(F.concat(scheme, F.lit("://"), host, folder, link)))


def page_links(pages: DataFrame) -> DataFrame:
    """Edges ``source`` to ``target`` between addresses: canonical links and immediate redirects of pages."""
    found = pages.select("url", F.explode(F.array(*(
        F.regexp_extract("html", pattern, 1) for pattern in (_CANONICAL, _REFRESH)))).alias("link")).where("link != ''")
    return found.select(address(F.col("url")).alias("source"), address(resolved(F.col("link"), F.col("url"))).alias("target"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Host, path, rule and verdict of every page, with block decisions carried over to aliases.

    Urls are aliases if they have the same address, or are connected by canonical links, redirects in
    the pages, or rows of ``redirects`` (``source`` and ``target`` urls, e.g. from a crawl log). A page
    that a rule fits follows its rule. Any other page is blocked if an alias of it is blocked by a rule
    and none is allowed by one; else it is allowed. Rows with a null url, or one without ``://``, have
    empty host and path and are allowed. Repeated rows stay; columns besides ``page_id``, ``url`` and
    ``html`` play no part.
    """
    edges = page_links(pages)
    if redirects is not None:
        edges = edges.union(redirects.select(address(F.col("source")), address(F.col("target"))))
    groups = connected_components(edges)
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), address(F.col("url")).alias("node"))
    judged = judged.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    blocked = judged.where("fit is not null").groupBy("component").agg(
        F.bool_and(F.col("fit.verdict") == "block").alias("blocked")).where("blocked")
    return judged.join(blocked, "component", "left").select(
        "page_id", "host", "path", "fit.rule",
        F.coalesce("fit.verdict", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"), "component")
