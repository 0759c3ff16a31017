"""Allow and block rules for URLs, found through an index of the words in the rules."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host and path, with its verdict.

    `literals` are lower-case words that every matching URL holds as whole tokens; at least
    one is needed. Of all matching rules, the one with the highest `priority` decides.
    """

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]
    priority: int


def prefix_rule(verdict: str, address: str) -> UrlRule:
    """The rule for a host with its subdomains and all paths that start alike: `host/path`.

    Longer addresses come first.
    """
    host, slash, rest = address.partition("/")
    path = slash + rest
    whole = path[: path.rfind("/") + 1]  # the last segment may go on in the URL
    literals = re.findall(TOKEN, host) + re.findall(TOKEN, whole.lower())
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}(?=/|$){re.escape(path)}"
    return UrlRule(address, verdict, pattern, tuple(literals), 1_000_000 + len(address))


def host_word_rule(word: str, verdict: str = "block") -> UrlRule:
    """The rule for hosts that hold a word between dots or hyphens, such as `ads` in ads-cdn.net."""
    return UrlRule(f"*{word}*", verdict, rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|$)", (word,), 0)


# Hosts that serve advertisements and count visits instead of holding pages.
ADVERTISING_RULES = tuple(
    host_word_rule(word) for word in ("ad", "ads", "adserver", "banner", "banners", "tracker", "tracking", "pixel")
)


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty without `://` and for null."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: list[UrlRule], id: str = "page_id", url: str = "url") -> DataFrame:
    """The deciding rule of every page: (id, host, path, rule, verdict), the last two null without one.

    Each rule waits under the one of its literals that is rarest in the pages' URLs. The
    tokens of a URL fetch candidate rules by an equi-join, and only those run their regular
    expression. Rows that repeat id and URL are all returned. Null ids are kept.
    """
    spark = pages.sparkSession
    host, path = host_and_path("url")
    urls = pages.select(F.col(id).alias("id"), F.col(url).alias("url")).select("id", host.alias("host"), path.alias("path"))
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0)))
    table = spark.createDataFrame(
        [(n, *r) for n, r in enumerate(sorted(((r.priority, r.name, r.verdict, r.pattern, list(r.literals)) for r in rules)))],
        "rank int, priority int, rule string, verdict string, pattern string, literals array<string>",
    )
    literals = table.select("rank", "pattern", F.explode("literals").alias("token"))
    seen = urls.select(F.explode(tokens).alias("token")).join(literals.select("token").distinct(), "token")
    counts = seen.groupBy("token").agg(F.count("*").alias("n"))
    rarest = F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token"))
    index = literals.join(counts, "token", "left").groupBy("rank", "pattern").agg(rarest.alias("token"))
    # The empty token matches no rule; it keeps every page in the result.
    fetched = urls.withColumn("token", F.explode(F.array_append(tokens, F.lit("")))).join(index, "token", "left")
    matches = F.expr("regexp_like(concat(host, path), pattern)")
    found = (
        fetched.filter((F.col("token") == "") | matches)
        .groupBy("id", "host", "path")
        .agg(F.max("rank").alias("rank"), F.count_if(F.col("token") == "").alias("rows"))
        .select("id", "host", "path", "rank", F.explode(F.expr("array_repeat(0, int(rows))")))
    )
    return found.join(table, "rank", "left").select("id", "host", "path", "rule", "verdict")
