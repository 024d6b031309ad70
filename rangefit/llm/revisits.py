"""Resolving "not modified" revisits in web archives to the response they stand for.

A revisit record says that a page was fetched again and had not changed, and holds no page. It is
joined, by canonical URL, to the latest earlier full response. If the validators of both agree, the
revisit gets that response's payload, and its headers brought up to date by the revisit's.

Records are sorted into ranges of (URL, time), so the history of a very common URL spreads over
many tasks. Each range is told the last response of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangefit.session import written

#: Headers that describe the message that carried them; a revisit must not change them.
FIXED_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case; no default port, no fragment; an empty path becomes /."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    site = F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substring(bare, F.length(site) + 1, F.length(bare))
    site = F.regexp_replace(site, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    return F.concat(site, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case, the first counts."""
    entries = F.coalesce(F.map_entries(headers), F.array())
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    first = F.filter(entries, lambda e, i: F.array_position(names, F.lower(e["key"])) == i + 1)
    return F.map_from_entries(F.transform(first, lambda e: F.struct(F.lower(e["key"]), e["value"])))


def _validator(headers: Column, name: str) -> Column:
    """A validator's value; the mark of a weak entity tag doesn't matter for revisits."""
    return F.regexp_replace(F.trim(F.element_at(headers, name)), "^W/", "")


def resolve_revisits(records: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per revisit of records(record_id, url, fetched_at, kind, headers).

    ``kind`` is 'response' for full responses and 'revisit' for revisits; other kinds are ignored.
    Returns record_id, url (canonical), fetched_at, refers_to, outcome and headers. ``outcome`` is
    'resolved'; 'changed' if the validator that decides differs: the entity tag if both have one, else
    the time of the last change; 'unproven' if they have none in common; 'orphan' if there is no earlier response or the revisit has no URL or time. Only
    resolved revisits have refers_to and merged headers. Among records of one time, a response
    comes before a revisit, and responses follow their record_id.
    """
    spark = records.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    headers = _lower_keys(F.col("headers"))
    rows = records.where(F.col("kind").isin("response", "revisit")).select(
        F.col("record_id").cast("long"),
        canonical_url(F.col("url")).alias("url"),
        F.col("fetched_at"),
        (F.col("kind") == "revisit").cast("int").alias("again"),
        headers.alias("headers"),
    )
    order = ["url", "fetched_at", "again", "record_id"]
    ranged = rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id())
    ranged = written(ranged, "capture-ranges")

    usable = F.col("url").isNotNull() & F.col("fetched_at").isNotNull()
    response = F.when(
        (F.col("again") == 0) & usable, F.struct("url", "fetched_at", "record_id", "headers")
    )
    place = F.struct(*order)
    lasts = ranged.where(response.isNotNull()).groupBy("part").agg(F.max_by(response, place).alias("last"))
    # one row per range, so one task orders them
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    known = spark.range(parts).select(F.col("id").cast("int").alias("part")).join(lasts, "part", "left")
    known = known.select("part", F.last("last", ignorenulls=True).over(before).alias("carried"))

    history = Window.partitionBy("part", "url").orderBy("fetched_at", "again", "record_id")
    earlier = F.last(response, ignorenulls=True).over(
        history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = ranged.withColumn("earlier", earlier).where("again = 1").join(F.broadcast(known), "part")
    carried = F.when(usable & (F.col("carried.url") == F.col("url")), F.col("carried"))
    found = found.withColumn("earlier", F.when(usable, F.coalesce("earlier", carried)))

    same = [
        _validator(F.col("headers"), v) == _validator(F.col("earlier.headers"), v)
        for v in ("etag", "last-modified")
    ]
    outcome = (
        F.when(F.col("earlier").isNull(), "orphan")
        .when(F.coalesce(*same).isNull(), "unproven")
        .when(F.coalesce(*same), "resolved")
        .otherwise("changed")
    )
    fresh = F.map_filter("headers", lambda k, _: ~k.isin(FIXED_HEADERS))
    kept = F.map_filter("earlier.headers", lambda k, _: ~F.map_contains_key(fresh, k))
    found = found.withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    return found.select(
        "record_id",
        "url",
        "fetched_at",
        F.when(resolved, F.col("earlier.record_id")).alias("refers_to"),
        "outcome",
        F.when(resolved, F.map_concat(kept, fresh)).alias("headers"),
    )


def attach_payloads(resolved: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``payload``, that of the response each revisit refers to; null where there is none."""
    payloads = records.where("kind = 'response' AND payload IS NOT NULL").select(
        F.col("record_id").cast("long").alias("refers_to"), "payload"
    )
    payloads = payloads.dropDuplicates(["refers_to"])  # records may be delivered twice
    return resolved.join(payloads, "refers_to", "left").select(*resolved.columns, "payload")
