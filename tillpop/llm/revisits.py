"""Resolution of not-modified revisits in web archives.

A crawler that asks for a known page again often gets "not modified": a record
with headers but no body.  Each such revisit is joined to the latest earlier
full response for the same canonical URL.  It is resolved when the validators
agree (entity tag by weak comparison, else modification time); the stored
headers are then updated with those that a not-modified answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Describe the stored body itself or a single connection; a bodiless answer never replaces them.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range",
                 "content-type", "keep-alive", "proxy-authenticate", "te", "trailer",
                 "transfer-encoding", "upgrade")
#: Query parameters that name a visit, not a page.
TRACKING_PARAMETERS = r"(utm_[^=&]*|gclid|fbclid|ref|sessionid)"

#: A much-revisited page is joined in up to this many parts.
PARTS = 32


def canonical_url(url: Column) -> Column:
    """Lower-case host without ``www.`` and default port; sorted query without tracking.

    The scheme, the fragment and a trailing slash are dropped.  Null stays null.
    """
    rest = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)),
                            r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"(?s)^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_extract(rest, r"(?s)^[^?]*\?(.*)$", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "")
                                 & ~p.rlike(rf"(?i)^{TRACKING_PARAMETERS}(=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"),
                                                                F.array_join(kept, "&")))
                    .otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Headers under lower-case names; of repeated names the last value stays."""
    entries = F.coalesce(F.map_entries(headers), F.array())
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_entries(F.transform(names, lambda n: F.struct(
        n, F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"])))


def _tag(headers: Column) -> Column:
    return F.regexp_replace(F.try_element_at(headers, F.lit("etag")), "^W/", "")


def _latest_response(visits: DataFrame, slice_seconds: int) -> DataFrame:
    """Revisits with ``source``, the latest earlier full response for their page.

    Visits of one page are ordered within slices of time, and one row per slice is
    carried over to later slices, so a page that makes up much of the crawl is not
    sorted in one task.
    """
    response = F.when(F.col("full"), F.struct("at", "record_id", "key", "tag", "modified"))
    sliced = visits.withColumn("slice", F.floor(F.unix_micros("at") / (slice_seconds * 1_000_000)))
    earlier = (sliced.groupBy("page", "slice").agg(F.max(response).alias("latest"))
               .select("page", "slice", F.last("latest", ignorenulls=True).over(
                   Window.partitionBy("page").orderBy("slice").rowsBetween(
                       Window.unboundedPreceding, -1)).alias("before")))
    until_then = (Window.partitionBy("page", "slice").orderBy(F.unix_micros("at"))
                  .rangeBetween(Window.unboundedPreceding, -1))
    return (sliced.withColumn("within", F.max(response).over(until_then))
            .where(~F.col("full"))
            .join(earlier, ["page", "slice"], "left")
            .withColumn("source", F.coalesce("within", "before"))
            .drop("within", "before", "slice"))


def _row_key() -> Column:
    """Equal for rows that repeat a whole record, whatever columns of it are null."""
    columns = ("record_id", "url", "captured_at", "status", "body")
    # Hashing skips nulls, so where they stand is hashed as well.
    return F.xxhash64(*columns, F.array_sort(F.map_entries("headers")), *(F.col(c).isNull() for c in columns))


def resolve_revisits(records: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """One row per revisit: what the archive would have served.

    ``records`` holds record_id, url, captured_at (timestamp), status (int), headers
    (map) and body; status 304 marks a revisit and 200 a full response, others are
    ignored, as are further columns.  Rows that repeat a whole record count once; records
    that only share an id, or have none, are told apart and all stay.

    Returns record_id, url, captured_at, outcome, source_id, headers and body.
    ``outcome`` is ``resolved``; ``changed`` when a validator of the revisit differs
    from the stored response's; or ``no_response`` when there is no earlier one or the
    URL or time is null.  A response of the same moment is not earlier; of several latest ones
    that with the largest id counts.  Only resolved revisits have a source, a body and merged headers;
    the others keep their own headers.  A revisit without validators is resolved.
    """
    records = records.select("record_id", "url", "captured_at", "status",
                             _lower_names(F.col("headers")).alias("headers"), "body").withColumn("key", _row_key())
    light = (records.where(F.col("status").isin(200, 304))
             .select("record_id", "key", canonical_url(F.col("url")).alias("page"),
                     F.col("captured_at").alias("at"), (F.col("status") == 200).alias("full"),
                     _tag(F.col("headers")).alias("tag"),
                     F.try_element_at("headers", F.lit("last-modified")).alias("modified"))
             .where("page is not null and at is not null"))
    agrees = F.coalesce(F.col("tag") == F.col("source.tag"),
                        F.col("modified") == F.col("source.modified"), F.lit(True))
    links = (_latest_response(light, slice_seconds).where("source is not null")
             .select("key", F.col("source.record_id").alias("source_id"), F.col("source.key").alias("source_key"),
                     agrees.alias("agrees"))
             .dropDuplicates(["key"]))
    revisits = (records.where("status = 304").drop("body", "status")
                .dropDuplicates(["key"]).join(links, "key", "left")
                .withColumn("wanted", F.when(F.col("agrees"), F.col("source_key")))
                .withColumn("part", F.pmod("key", F.lit(PARTS))))
    # A response is copied only to the parts that ask for it, so a page with very many
    # revisits is joined by many tasks.
    wanted = revisits.where("wanted is not null").select("wanted", "part").distinct()
    stored = (records.where("status = 200")
              .select(F.col("key").alias("wanted"), F.col("headers").alias("stored"), "body")
              .dropDuplicates(["wanted"]).join(wanted, "wanted"))
    updates = F.map_filter("headers", lambda name, _: ~name.isin(*FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(
        updates, name)), updates)
    return (revisits.join(stored, ["wanted", "part"], "left")
            .select("record_id", "url", "captured_at",
                    F.when(F.col("agrees"), "resolved").when(~F.col("agrees"), "changed")
                    .otherwise("no_response").alias("outcome"),
                    F.when(F.col("agrees"), F.col("source_id")).alias("source_id"),
                    F.when(F.col("wanted").isNotNull(), merged).otherwise(F.col("headers"))
                    .alias("headers"), "body"))
