"""URL rules that also reach the other addresses of a blocked page.

Rules allow or block a host with all its subdomains, from a path on; the longest rule that
fits decides. Addresses joined by redirects or canonical links are one page: connected
components over those links carry a block to every address without a rule of its own. An
explicit allow always holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.components import connected_components
from clinicflow.llm.storage import stored

#: ``(verdict, host, path)``
Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does. Of rules of
    one length, the one that allows wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "allow")):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judged(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``by_alias`` (boolean) for every row of
    ``pages`` (``page_id``, ``url``; other columns are ignored).

    ``links`` (``url``, ``target``) has redirects and canonical links; their addresses need not be
    among the pages. A page without a rule is blocked if any address linked to it, directly or over
    others, is blocked by rule, and else allowed. Null links are no links; a null url has no host,
    no rule and no alias, and is allowed. Repeated rows each get a row."""
    rule = lambda url: deciding_rule(host_of(url), path_of(url), rules)
    # Stored, as the links may be costly to find and are read several times.
    edges = stored(links.select("url", "target").where("url IS NOT NULL AND target IS NOT NULL"), "links")
    groups = connected_components(edges.select(F.xxhash64("url").alias("a"), F.xxhash64("target").alias("b")))
    addresses = edges.select("url").union(edges.select("target"))
    bad = addresses.where(rule(F.col("url"))["verdict"] == "block").select(F.xxhash64("url").alias("node")).distinct()
    spoilt = groups.join(bad, "node").select("component").distinct()
    aliases = groups.join(spoilt, "component").select("node")
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), rule(F.col("url")).alias("found"), F.when(F.col("url").isNotNull(), F.xxhash64("url")).alias("key"))
    by_alias = F.col("found").isNull() & F.col("node").isNotNull()
    verdict = F.coalesce("found.verdict", F.when(by_alias, "block").otherwise("allow"))
    return rows.join(aliases, F.col("key") == F.col("node"), "left").select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), by_alias.alias("by_alias"))


def canonical_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` from the pages' own ``html``: ``<link rel="canonical">`` and refreshing ``<meta>``
    tags with an absolute address."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)(<(?:link|meta)\b[^>]*+>)"), 1)
    rows = pages.select("url", F.explode(tags).alias("tag"))
    link = F.when(F.col("tag").rlike(r"""(?i)\brel\s*=\s*["']?canonical\b"""), F.regexp_extract("tag", r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1))
    refresh = F.when(F.col("tag").rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""), F.regexp_extract("tag", r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    return rows.select("url", F.coalesce(link, refresh).alias("target")).where("target LIKE '%://%'")
