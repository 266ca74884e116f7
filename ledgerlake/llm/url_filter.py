"""URL filtering: a blocked Bloom filter of listed URLs in front of an exact join.

A list may hold millions of entries while few pages match one. Each page looks up its host and path in every form in
which an entry could cover it. The filter drops nearly all of these look-ups; the join removes false positives.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bloom import build_filter, flag_possible
from ledgerlake.llm.common import materialise, same

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _lookups(host: Column, path: Column, lengths: list[int], most_labels: int) -> Column:
    """All listed forms that would cover a URL: the host and the domains above it, with each beginning of the path.

    Only names of up to ``most_labels`` parts are tried, as the list has no longer ones.
    """
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.greatest(F.size(labels) - (most_labels - 1), F.lit(1)), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_compact(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)))
    return F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s)))))


def judge_urls(pages: DataFrame, listed: DataFrame, unlisted: str = "allow") -> DataFrame:
    """One row for each row of ``pages`` (``page_id``, ``url``, any others) with the verdict of the list.

    ``listed`` has ``rule`` (host in lower case, then a path from its ``/`` on) and ``verdict``. A rule covers its host and
    all subdomains where the path begins with the rule's; of several the longest decides, then the one with the longer
    host. Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``; without a rule, null and ``unlisted``. A
    null URL or one without ``://`` has an empty host and path, which no rule covers.
    """
    rules = listed.filter("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    lengths = sorted(r[0] for r in rules.select(F.length("rule") - F.instr("rule", "/") + 1).distinct().collect())
    most_labels = rules.agg(F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\.")))).first()[0]
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not lengths:
        return parts.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(unlisted))
    lookups = parts.select("page_id", "url", F.explode(_lookups(F.col("host"), F.col("path"), lengths, most_labels)).alias("rule"))
    possible = flag_possible(lookups, "rule", materialise(build_filter(rules, "rule")), "possible").filter("possible").drop("possible")
    order = F.struct(F.length("rule"), F.instr("rule", "/"), "rule", "verdict")
    best = possible.join(rules, "rule").groupBy(F.col("page_id").alias("__page"), F.col("url").alias("__url")).agg(F.max(order).alias("__best"))
    judged = parts.join(best, same(parts["page_id"], best["__page"]) & same(parts["url"], best["__url"]), "left")
    return judged.select(
        "page_id", "url", "host", "path", F.col("__best.rule").alias("rule"), F.coalesce("__best.verdict", F.lit(unlisted)).alias("verdict")
    )
