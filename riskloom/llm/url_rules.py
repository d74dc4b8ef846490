"""Allow and block decisions for URLs, carried over to their aliases.

A page is an alias of the address that it names as canonical or redirects to.
Aliases form components; a block of one member reaches all others, except
those that an allow rule names themselves.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components


class UrlRule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""
    verdict: str
    host: str
    path: str


# The wanted attribute of a tag whose other attribute has a given value, in either order.
_ATTRIBUTE = r'''(?is)<{tag}\b(?=[^>]*\b{key}\s*=\s*["']?{value}\b)[^>]*\b{wanted}\s*=\s*["']?{start}([^"'\s>]+)'''
CANONICAL = _ATTRIBUTE.format(tag="link", key="rel", value="canonical", wanted="href", start="")
REFRESH = _ATTRIBUTE.format(tag="meta", key="http-equiv", value="refresh", wanted="content", start=r'''[^"'>]*?url\s*=\s*["']?''')


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest fitting rule as a struct ``(rule, verdict)``, or null."""
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ranked]
    return F.coalesce(*fits)


def page_key(url: Column) -> Column:
    """The address without its scheme and fragment: both lead to the same page."""
    return F.concat(host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def resolved(url: Column) -> Column:
    """``url`` without ``.`` and ``..`` in its path."""
    start, path, rest = (F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)([^?#]*)(.*)$", i) for i in (1, 2, 3))
    steps = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done).when(
        step == "..", F.when(F.size(done) > 1, F.slice(done, 1, F.size(done) - 1)).otherwise(done)).otherwise(F.concat(done, F.array(step))))
    end = F.when(path.rlike(r"/\.\.?$"), "/").otherwise("")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(start, F.array_join(steps, "/"), end, rest)).otherwise(url)


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page, other)`` for each page whose HTML names a canonical address or
    refreshes to another one.  Relative addresses stay on the page's host."""
    named = [F.regexp_extract(F.coalesce(F.col(html_col), F.lit("")), p, 1) for p in (CANONICAL, REFRESH)]
    links = (pages.where(F.col(url_col).contains("://")).select(F.col(url_col).alias("url"), F.explode(F.array(*named)).alias("to"))
             .withColumn("to", F.regexp_replace("to", "&(?:amp|#38|#x26);", "&")).where("to != ''"))
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    scheme = F.regexp_extract("url", r"(?s)^(.*?:)//", 1)
    folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/|))", 1)
    to = (F.when(F.col("to").contains("://"), F.col("to")).when(F.col("to").startswith("//"), F.concat(scheme, "to"))
          .when(F.col("to").startswith("/"), F.concat(site, "to")).otherwise(F.concat(F.rtrim(folder, F.lit("/")), F.lit("/"), "to")))
    return links.select(page_key(F.col("url")).alias("page"), page_key(resolved(to)).alias("other"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], links: DataFrame | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict, propagated)`` for each row of ``pages``.

    The longest fitting rule decides.  A page without one is blocked
    (``propagated``) if a block rule decides for any address in its component
    of ``links`` (``page``, ``other``: see :func:`alias_links`), and allowed
    otherwise.  Addresses known from links alone count too.  A null URL, or one
    without ``://``, has an empty host and path and is allowed.
    """
    url = F.col("url")
    judged = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
              .select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                      F.when(url.contains("://"), page_key(url)).alias("key"))
              .withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules)))
    if links is None:
        links = pages.sparkSession.createDataFrame([], "page string, other string")
    members = connected_components(links, "page", "other").toDF("key", "component")
    address = F.concat(F.lit("://"), "key")
    blocked = (members.where(fitting_rule(host_of(address), path_of(address), rules)["verdict"] == "block")
               .select("component").distinct())
    reached = members.join(blocked, "component").select("key", F.lit(True).alias("reached"))
    propagated = F.col("own").isNull() & F.coalesce("reached", F.lit(False))
    return judged.join(reached, "key", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(propagated, "block").otherwise("allow")).alias("verdict"), propagated.alias("propagated"))
