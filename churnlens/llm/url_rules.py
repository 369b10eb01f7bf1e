"""Judge URLs by a list of host and path rules.

A rule names a host, with all its subdomains, and the start of a path. Each URL is expanded into
expressions: an end of its host and a start of its path, of just the lengths that occur in the
rules. Expressions meet the rules in an equality join on the first bytes of their SHA-256
digests, so only short keys move. For the few pairs that meet, the digest of the whole rule
confirms the hit, and the longest rule that fits decides.

The rules may number many millions: they are broadcast only if they are few, and otherwise
joined like any other table, where adaptive execution splits a host that holds much of the rows.

Defined results: a URL without `://`, or a null one, has an empty host and path; an empty path
starts with no rule's path but the empty one; a URL that no rule fits gets the default verdict;
of equally long rules the one with the longer host decides, and of equal rules that disagree,
the one that blocks. Every row of `pages` gives one row, repeated ones too.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.windows import sized_lookup

ALLOW, BLOCK = "allow", "block"
KEY_CHARS = 8  # hex digits of the digest that the join compares
PATH_CHARS = 64  # an expression holds no more of a path; the full digest confirms the rest


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path up to a query or fragment."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substr(url, begin + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return (F.coalesce(_lower(host), F.lit("")),
            F.coalesce(path, F.lit("")))


def _last_labels(host: Column, count: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -count)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path).cast("binary"), 256)


def _key(host: Column, path: Column) -> Column:
    return F.left(_digest(host, path), F.lit(KEY_CHARS))


def judge(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """page_id, host, path, rule (host and path of the rule that decides, else null) and verdict.

    `pages` needs page_id and url, `rules` host, path and verdict (`allow` or `block`).
    """
    listed = rules.select(
        _lower(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict").where(
        "rule_host <> ''").withColumns({
            "labels": F.size(F.split("rule_host", r"\.")),
            "cut": F.least(F.length("rule_path"), F.lit(PATH_CHARS))})
    # At most one shape per number of host labels and of compared path characters.
    shapes = [(r.labels, r.cut) for r in listed.select("labels", "cut").distinct().collect()]
    by_key = listed.select(
        _key(F.col("rule_host"), F.left("rule_path", F.col("cut"))).alias("key"),
        F.struct(_digest(F.col("rule_host"), F.col("rule_path")).alias("digest"), "labels",
                 F.length("rule_path").alias("chars"), F.length("rule_host").alias("host_chars"),
                 (F.col("verdict") == BLOCK).alias("blocks"),
                 F.concat("rule_host", "rule_path").alias("text")).alias("listed"))

    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.groupBy("page_id", "host", "path").agg(F.count(F.lit(1)).alias("rows"))
    keys = F.array(*[_key(_last_labels(F.col("host"), F.lit(labels)), F.left("path", F.lit(cut)))
                     for labels, cut in sorted(shapes)]).cast("array<string>")
    met = (urls.select("*", F.explode_outer(F.array_distinct(keys)).alias("key"))
           .join(sized_lookup(by_key, listed.count()), "key", "left"))
    hit = F.col("listed")
    fits = hit.digest == _digest(_last_labels(F.col("host"), hit.labels), F.left("path", hit.chars))
    rank = F.struct((hit.chars + hit.host_chars).alias("length"), hit.host_chars.alias("host_chars"),
                    hit.blocks.alias("blocks"), hit.text.alias("text"))
    judged = met.groupBy("page_id", "host", "path", "rows").agg(F.max(F.when(fits, rank)).alias("best"))
    verdict = F.when(F.col("best").isNull(), default).when(F.col("best.blocks"), BLOCK).otherwise(ALLOW)
    return (judged.select("page_id", "host", "path", F.col("best.text").alias("rule"), verdict.alias("verdict"),
                          F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).drop("row"))
