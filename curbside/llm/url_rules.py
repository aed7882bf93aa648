"""Allow and block rules for URLs, found with one sorted sweep.

Written with its labels reversed (``com.example.www.``), a host sorts right after the rule hosts
it belongs to: a rule for ``com.example.`` covers one unbroken interval of keys. Rules and URLs
are sorted together, and every URL takes the stack of nested rule hosts open at the last rule
before it. Those whose interval has ended by then are dropped, and the longest rule that fits the
path wins.

The sweep runs over many ranges of keys at once. Each range begins at a rule host, whose stack holds
all that is open there, so a range needs no rules but its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.common import cut_lineage, free_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``; the closing dot keeps ``example`` from covering ``examples``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def nested_rules(rules: DataFrame) -> DataFrame:
    """One row per rule host: its key, and the stack of rule hosts that cover it, itself included."""
    rule = F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
        "path", F.concat("host", "path").alias("rule"), "verdict",
    )
    hosts = rules.groupBy(reversed_host(F.col("host")).alias("key")).agg(F.sort_array(F.collect_set(rule)).alias("rules"))
    labels = F.split("key", r"\.")
    covering = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    return (
        hosts.select("key", F.explode(covering).alias("above"))
        .join(hosts.select(F.col("key").alias("above"), "rules"), "above")
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("above", "rules"))).alias("stack"))
    )


def range_starts(stacks: DataFrame, ranges: int) -> list[str]:
    """Rule hosts at which the key ranges begin, in order: about ``ranges`` of them, or all if there are fewer.

    They are picked by hash, so every run and every retried task cuts at the same keys.
    """
    every = max(1, stacks.count() // ranges)
    return sorted(row.key for row in stacks.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).select("key").collect())


def range_number(key: Column, starts: list[str]) -> Column:
    """How many of the sorted ``starts`` are at or before the key, by binary search."""
    if not starts:
        return F.lit(0)
    bounds, steps = F.array(*map(F.lit, starts)), F.array(*[F.lit(1 << n) for n in reversed(range(len(starts).bit_length()))])

    def advance(found: Column, step: Column) -> Column:
        return F.when(F.get(bounds, found + step - 1) <= key, found + step).otherwise(found)

    return F.aggregate(steps, F.lit(0), advance)


def range_shares(pages: DataFrame, starts: list[str], slices: int) -> list[int]:
    """The number of slices that each key range needs for slices of about equal numbers of pages; 0 without pages."""
    number = range_number(reversed_host(url_host(F.col("url"))), starts).alias("range")
    loads = dict(pages.groupBy(number).count().collect())
    fair = max(1, -(-sum(loads.values()) // slices))
    return [-(-loads.get(n, 0) // fair) for n in range(len(starts) + 1)]


def spread_rules(stacks: DataFrame, starts: list[str], shares: list[int]) -> DataFrame:
    """Each rule host once for every slice of its own range."""
    placed = stacks.withColumn("range", range_number(F.col("key"), starts))
    share = F.get(F.array(*map(F.lit, shares)), F.col("range"))
    return placed.where(share > 0).withColumn("slice", F.explode(F.sequence(F.lit(0), share - 1)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, the winning rule (null if none) and its verdict to every row of ``pages``.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains when the path
    starts with the rule's path; the longest rule text wins, then the longer host. URLs that no
    rule fits, null ones included, get the default verdict. Repeated rows are judged each, and
    without pages there are no rows. Names already taken in ``pages`` get an underscore before them.

    Ranges with many pages, such as that of a host with a third of them, are dealt over several
    slices by the page's content. Only these repeat their rules, once per slice. Only ``url`` and the
    columns the caller wants back should come in: all are sorted.
    """
    slices = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = {n: free_name(pages, n) for n in ("host", "path", "rule", "verdict")}
    stacks = cut_lineage(nested_rules(rules))
    starts = range_starts(stacks, slices)
    shares = range_shares(pages, starts, slices)
    atomic = [c for c, kind in pages.dtypes if not kind.startswith(("map", "variant"))]
    urls = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path"), F.xxhash64(*[F.col(f"`{c}`") for c in atomic]).alias("hash"))
    urls = urls.withColumn("key", reversed_host(F.col("host"))).withColumn("range", range_number(F.col("key"), starts))
    urls = urls.withColumn("slice", F.pmod("hash", F.get(F.array(*map(F.lit, shares)), F.col("range"))).cast("int")).drop("hash")
    sweep = Window.partitionBy("range", "slice").orderBy("key", F.col("page").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = (
        urls.unionByName(spread_rules(stacks, starts, shares), allowMissingColumns=True)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .where(F.col("page").isNotNull())
    )
    still_open = F.filter("stack", lambda entry: F.startswith(F.col("key"), entry["above"]))
    fitting = F.filter(F.flatten(F.transform(still_open, lambda entry: entry["rules"])), lambda rule: F.startswith(F.col("path"), rule["path"]))
    best = met.withColumn("best", F.array_max(fitting))
    return best.select(
        "page.*", F.col("host").alias(names["host"]), F.col("path").alias(names["path"]),
        F.col("best.rule").alias(names["rule"]), F.coalesce("best.verdict", F.lit(default)).alias(names["verdict"]),
    )
