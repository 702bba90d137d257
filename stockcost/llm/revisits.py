"""Resolution of not-modified revisits in web captures.

A revisit record says that a page had not changed since an earlier capture and
holds no body.  It is resolved to the latest earlier full response of the same
canonical URL: the body is that of the response, and the headers are the
response's, updated by those that a not-modified answer may send anew.  A revisit
whose validators contradict the response's is refused.

Captures of one URL may be many, so they are cut into days.  The last response of
each earlier day is carried over from a table of one row per URL and day, and
only the captures of one day are sorted together.  At the same instant a response
counts as earlier than a revisit; of several, the one with the largest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a not-modified answer may update (RFC 9110, section 15.4.5, and RFC 9111, section 3.2).
UPDATED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Host in lower case without scheme, default port, ``www.``, fragment, tracking parameters or closing slash; parameters sorted.

    An address that doesn't begin with a scheme and ``//`` stays as it is; ``a.example/x`` is thus the page of ``http://a.example/x``."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*([^?]*)", 1), "/+$", "")
    query = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|gclid|fbclid)=")))
    known = F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))
    return F.when(bare.rlike("^[A-Za-z][A-Za-z0-9+.-]*://[^/?]"), known).otherwise(F.trim(url))


def _header(headers: Column, name: str) -> Column:
    return F.try_element_at(headers, F.lit(name))


def _tag(headers: Column) -> Column:
    """An entity tag without its mark for weak comparison."""
    return F.regexp_replace(_header(headers, "etag"), "^W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url``, ``status``, ``response_id`` and the merged ``headers``.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or
    ``revisit``) and ``headers``, a map with names in lower case.  The status is
    ``resolved``; ``no_response`` without an earlier response, URL or time; or
    ``changed`` if entity tags differ, or without tags the dates of last change.
    The last two keep the revisit's own headers.  Null headers count as none."""
    none = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))
    rows = captures.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "url", "captured_at", "kind", F.coalesce("headers", none).alias("headers"), F.coalesce(canonical_url(F.col("url")), F.concat(F.lit("no url "), F.col("record_id").cast("string"))).alias("page"), F.to_date("captured_at").alias("day"))
    is_response = (F.col("kind") == "response") & F.col("captured_at").isNotNull() & F.col("url").isNotNull()
    response = F.when(is_response, F.struct("captured_at", "record_id", "headers"))
    newest = F.max_by(response, F.when(is_response, F.struct("captured_at", "record_id")))
    days = rows.groupBy("page", "day").agg(newest.alias("last"))
    earlier = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("page", "day", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    in_day = Window.partitionBy("page", "day").orderBy("captured_at", "kind", "record_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revisits = rows.withColumn("today", F.last(response, ignorenulls=True).over(in_day)).where("kind = 'revisit'")
    found = revisits.join(days, ["page", "day"], "left").withColumn("source", F.coalesce("today", "before"))
    mine, theirs = F.col("headers"), F.col("source.headers")
    by_tag = _tag(mine) != _tag(theirs)
    by_date = _header(mine, "last-modified") != _header(theirs, "last-modified")
    status = F.when(F.col("source").isNull(), "no_response").when(F.coalesce(by_tag, by_date, F.lit(False)), "changed").otherwise("resolved")
    updates = F.map_filter(mine, lambda name, _: name.isin(*UPDATED))
    merged = F.map_concat(F.map_filter(theirs, lambda name, _: ~F.map_contains_key(updates, name)), updates)
    found = found.withColumn("status", status)
    return found.select("record_id", "url", "status", F.when(F.col("status") == "resolved", F.col("source.record_id")).alias("response_id"), F.when(F.col("status") == "resolved", merged).otherwise(mine).alias("headers"))
