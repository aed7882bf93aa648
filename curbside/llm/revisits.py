"""Web archive records: give "not modified" revisits the content they refer to.

A crawler that gets a 304 answer stores no body, only that the page had not changed. Such a
record is completed from the latest earlier full response for the same URL, provided that the
validators (ETag, else Last-Modified) agree, and with the headers a 304 is allowed to update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body or one connection; a 304 answer never updates them.
FIXED_HEADERS = (
    "content-length", "content-encoding", "content-type", "content-range",
    "connection", "keep-alive", "proxy-authenticate", "proxy-authorization", "proxy-connection",
    "te", "trailer", "transfer-encoding", "upgrade",
)
HEADERS = "array<struct<name:string,value:string>>"


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port and fragment, with its host in lower case."""
    rest = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(rest, r"^[^/?]*", "")
    return F.concat(host, F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(F.lit("/"), path)))


def header(headers: str, name: str) -> Column:
    """The first value of a header, whatever the case of its name; null if absent."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merge_headers(stored: Column, update: Column) -> Column:
    """The stored headers, with those that the update brings and may change taken from it."""
    allowed = F.filter(update, lambda h: ~F.lower(h["name"]).isin(*FIXED_HEADERS))
    replaced = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(replaced, F.lower(h["name"]))), allowed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record with the response it stands for.

    ``records`` has record_id, url, fetched_at, status, headers (an array of name and value) and
    body. Status 304 marks a revisit, 200 a full response; other records take no part. Earlier
    means an earlier time, or the same time and a smaller record_id.

    Returns record_id, url, response_id, outcome, headers and body. The outcome is ``resolved``;
    ``changed`` when the validators disagree (the earlier response is named, but lends nothing);
    or ``missing`` when the URL has no earlier full response. A revisit without validators takes
    what it finds. Null URLs or times match nothing. A null header list is an empty one. Repeated
    revisits, and those without record_id, give a row each. Full responses are known by their
    record_id: those that share one count as one, and those without lend nothing. An empty table
    gives an empty result.

    The as-of search runs within hours of one URL, and each hour starts from the last response of
    the hours before, so a URL that is fetched all the time is no single task's work. Bodies join
    by record_id only after that.
    """
    none = F.array().cast(HEADERS)
    full = F.col("status") == 200
    slim = records.where((full & F.col("record_id").isNotNull()) | (F.col("status") == 304)).select(
        "record_id", "url", "fetched_at", full.alias("full"), F.when(~full, F.coalesce("headers", none)).alias("update"),
        canonical_url(F.col("url")).alias("page"), F.date_trunc("hour", "fetched_at").alias("hour"),
        F.struct(F.regexp_replace(header("headers", "etag"), r"^\s*W/", "").alias("etag"), header("headers", "last-modified").alias("modified")).alias("validators"),
    )
    findable = slim.where(F.col("page").isNotNull() & F.col("fetched_at").isNotNull())
    response = F.struct("fetched_at", "record_id", "validators")
    within = Window.partitionBy("page", "hour").orderBy("fetched_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    near = findable.withColumn("near", F.last(F.when(F.col("full"), response), ignorenulls=True).over(within)).where(~F.col("full"))

    hours = findable.groupBy("page", "hour").agg(F.max(F.when(F.col("full"), response)).alias("latest"))
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("page", "hour", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    matched = near.join(carried, ["page", "hour"]).withColumn("found", F.coalesce("near", "carried"))

    own, other = F.col("validators"), F.col("found.validators")
    agree = F.when(own["etag"].isNotNull(), own["etag"].eqNullSafe(other["etag"])).when(
        own["modified"].isNotNull(), own["modified"].eqNullSafe(other["modified"])
    ).otherwise(True)
    outcome = F.when(F.col("found").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    links = matched.select("record_id", "url", F.col("found.record_id").alias("response_id"), outcome.alias("outcome"), "update")
    lost = slim.where(~F.col("full") & (F.col("page").isNull() | F.col("fetched_at").isNull()))
    links = links.unionByName(lost.select("record_id", "url", F.lit(None).cast("long").alias("response_id"), F.lit("missing").alias("outcome"), "update"))

    bodies = records.where(full).select(F.col("record_id").alias("stored_id"), F.coalesce("headers", none).alias("stored"), "body").dropDuplicates(["stored_id"])
    resolved = F.col("outcome") == "resolved"
    # Revisits that need no body are dealt out by their own id; as nulls they would all meet in one task.
    wanted = F.when(resolved, F.col("response_id")).otherwise(F.col("record_id"))
    return (
        links.join(bodies, resolved & (wanted == F.col("stored_id")), "left")
        .select("record_id", "url", "response_id", "outcome", F.when(resolved, merge_headers(F.col("stored"), F.col("update"))).otherwise(F.col("update")).alias("headers"), "body")
    )
