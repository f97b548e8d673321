"""URL filtering by domain lists that change over time.

A list is a history of dated entries: from its day on, a domain is blocked,
allowed or no longer listed. Entries become validity intervals, and every
captured URL is judged by those in force on the day it was fetched, so a crawl
is filtered the same way however much later the filter runs.

An entry holds for the domain and everything below it; of several that
apply, the one for the longest domain decides. Of entries for one domain and day
the strictest holds: ``block``, then ``allow``, then ``remove``.

Captures without a URL, host or fetch time match no entry and are not blocked.
Entries without a domain, day or known action are ignored. Repeated rows are judged
alike and all returned. Days are those of the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: From the weakest to the strictest.
ACTIONS = ["remove", "allow", "block"]


def host_of(url: Column) -> Column:
    """The lower-case host of an absolute URL, or null."""
    host = F.regexp_extract(url, r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain``, ``action``, ``valid_from`` and ``valid_to`` (exclusive, null while in force).

    ``entries`` has ``domain``, ``listed_on`` and ``action``.
    """
    strictness = F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action"))
    daily = (entries.select(F.lower("domain").alias("domain"), F.to_date("listed_on").alias("valid_from"),
                            strictness.alias("strictness"))
             .where("domain IS NOT NULL AND valid_from IS NOT NULL AND strictness > 0")
             .groupBy("domain", "valid_from").agg(F.max("strictness").alias("strictness")))
    # One row per domain and day at most, so a window holds no more rows than there are days.
    following = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    action = F.element_at(F.array(*map(F.lit, ACTIONS)), F.col("strictness").cast("int"))
    return daily.select("domain", action.alias("action"), "valid_from", following.alias("valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame, capture_id: str = "page_id", url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """Every capture with its ``host``, the ``listed_domain`` that decided, and whether it is ``blocked``."""
    rows = captures.select(capture_id, url, fetched_at, host_of(F.col(url)).alias("host"),
                           F.to_date(fetched_at).alias("_day"))
    # A popular host is looked up once a day, not once a capture.
    visits = rows.select("host", "_day").where("host IS NOT NULL AND _day IS NOT NULL").distinct()
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    listed = visits.withColumn("domain", F.explode(above)).join(
        validity_intervals(entries).where("action != 'remove'"), "domain")
    in_force = listed.where("_day >= valid_from AND (valid_to IS NULL OR _day < valid_to)")
    closest = in_force.groupBy("host", "_day").agg(F.max(F.struct(F.length("domain"), "domain", "action")).alias("entry"))
    return rows.join(closest, ["host", "_day"], "left").select(
        capture_id, url, fetched_at, "host", F.col("entry.domain").alias("listed_domain"),
        F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"))
