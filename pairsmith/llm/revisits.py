"""Web archive records that only say "not modified", completed from the response they refer to.

A crawler that gets status 304 stores a revisit record without a body. Its
content is that of the latest earlier full response for the same url, if the
validators still agree. The as-of search runs over small rows in slices of
time: each slice starts from the last response of the slices before it, so a
url that fills a large part of the archive is spread over many tasks. Bodies
are moved once, for the responses that are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.session import materialize, work_dir

#: Header fields of a 304 response that replace the stored ones.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """One form for urls of the same page: no scheme, ``www.``, default port or fragment, lower-case host."""
    parts = r"(?s)^\s*(?:[A-Za-z][\w+.-]*://)?(?:[Ww]{3}\.)?([^/?#]*?)(?::80|:443)?(?=[/?#]|$)([^#]*).*$"
    rest = F.regexp_extract(url, parts, 2)
    return F.concat(F.lower(F.regexp_extract(url, parts, 1)), F.when(rest.startswith("/"), "").otherwise("/"), rest)


def resolve_revisits(records: DataFrame, time_slice: str = "hour") -> DataFrame:
    """Complete every revisit record with the latest earlier full response of its url.

    ``records`` has ``record_id``, ``record_type`` (``response`` or
    ``revisit``), ``url``, ``captured_at``, ``headers`` (array of ``name`` and
    ``value``) and ``body``. Returns one row for each revisit: ``record_id``,
    ``url``, ``captured_at``, ``outcome``, ``response_id``, ``headers`` and
    ``body``. The outcome is ``resolved``; ``changed`` if an ETag, or failing
    that a Last-Modified date, that both records have differs; or
    ``no response`` if there is no earlier one. Only resolved rows have a body
    and the response's headers, updated by the revisit's permitted ones; the
    others keep their own headers.

    A revisit with a null url or time finds no response, and such responses are
    not used. Of responses at the same time, the one of the largest id counts;
    records that repeat an id are taken for copies. Other columns are not read.
    """
    folder = work_dir(records.sparkSession, "revisits")
    fields = F.transform(
        F.coalesce("headers", F.array()), lambda h: F.struct(F.lower(F.trim(h["name"])).alias("name"), h["value"].alias("value"))
    )
    records = records.select("record_id", "record_type", "url", "captured_at", fields.alias("headers"), "body")
    usable = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    light = records.filter(usable & F.col("record_type").isin("response", "revisit")).select(
        "record_id", "record_type", canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at").alias("at"),
        F.date_trunc(time_slice, "captured_at").alias("slice"), _field("etag").alias("etag"), _field("last-modified").alias("modified"),
    )
    light = materialize(light.distinct(), f"{folder}/light")
    response = F.when(F.col("record_type") == "response", F.struct("at", "record_id", "etag", "modified"))

    last = light.groupBy("page", "slice").agg(F.max(response).alias("last"))
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = materialize(last.select("page", "slice", F.max("last").over(before).alias("carried")), f"{folder}/slices")
    earlier = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = light.withColumn("found", F.max(response).over(earlier)).filter("record_type = 'revisit'").join(carried, ["page", "slice"])
    found = found.withColumn("found", F.coalesce("found", "carried"))
    same = F.coalesce(F.col("etag") == F.col("found.etag"), F.col("modified") == F.col("found.modified"), F.lit(True))
    outcome = F.when(F.col("found").isNull(), "no response").when(same, "resolved").otherwise("changed")
    found = found.select("record_id", outcome.alias("outcome"), F.when(outcome != "no response", F.col("found.record_id")).alias("response_id"))
    found = materialize(found.dropDuplicates(["record_id"]), f"{folder}/found")

    needed = found.filter("outcome = 'resolved'").select("response_id").distinct()
    stored = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), F.col("body").alias("stored_body")
    )
    stored = materialize(stored.join(needed, "response_id", "left_semi").dropDuplicates(["response_id"]), f"{folder}/responses")
    completed = records.filter("record_type = 'revisit'").drop("body").join(found, "record_id", "left").join(stored, "response_id", "left")
    resolved = F.coalesce(F.col("outcome"), F.lit("no response")) == "resolved"
    return completed.select(
        "record_id", "url", "captured_at", F.coalesce("outcome", F.lit("no response")).alias("outcome"), "response_id",
        F.when(resolved, _merged()).otherwise(F.col("headers")).alias("headers"), F.when(resolved, F.col("stored_body")).alias("body"),
    )


def _field(name: str) -> Column:
    """The value of a header, without white space around it or the mark of a weak validator."""
    values = F.filter("headers", lambda h: h["name"] == name)
    return F.regexp_replace(F.trim(F.get(values, F.lit(0))["value"]), "^W/", "")


def _merged() -> Column:
    """The stored headers with the permitted ones of the revisit in place of their namesakes."""
    new = F.filter("headers", lambda h: h["name"].isin(PERMITTED))
    return F.concat(F.filter("stored", lambda old: ~F.exists(new, lambda h: h["name"] == old["name"])), new)
