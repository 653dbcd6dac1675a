"""Filtering web captures by lists of domains as they stood when each page was fetched.

Lists change: a domain is added, removed and perhaps added again.  Dated entries
become intervals in which a domain is listed, and every capture is compared with
the intervals that hold at its fetch time.  Only column functions and joins are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def listed_intervals(entries: DataFrame) -> DataFrame:
    """``list_name``, ``domain``, ``listed_from`` and ``listed_until`` (null: still listed).

    ``entries`` has ``list_name``, ``domain``, ``changed_at`` and ``listed`` (true: added,
    false: removed).  A state holds until the next change of the same domain in
    the same list; of changes at the same time, a removal wins.  Entries without
    a domain, a time or a state are ignored.  Domains are compared in lower case.
    """
    domain = F.lower(F.regexp_replace(F.trim("domain"), r"^\.+|\.+$", "")).alias("domain")
    dated = entries.where("domain IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL")
    states = dated.groupBy("list_name", domain, "changed_at").agg(F.min("listed").alias("listed"))
    later = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    return states.select(
        "list_name", "domain", "listed", F.col("changed_at").alias("listed_from"), F.lead("changed_at").over(later).alias("listed_until")
    ).where("listed AND domain != ''").drop("listed")


def match_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture: ``page_id``, ``url``, ``fetched_at``, ``blocked``, the ``lists`` that
    held its host or a parent domain at that time, and the longest such ``domain``.

    Captures without a URL, a host or a fetch time match nothing and pass.  Rows
    equal in all three columns are one capture.
    """
    host = F.regexp_extract(F.lower("url"), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    labels = F.split(F.regexp_replace(host, r"\.+$", ""), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda at: F.array_join(F.slice("labels", at, F.size("labels")), "."))
    asked = captures.select("page_id", "url", "fetched_at", F.coalesce(labels, F.array(F.lit(""))).alias("labels"))
    asked = asked.select("page_id", "url", "fetched_at", F.explode(parents).alias("asked"))
    held = listed_intervals(entries)
    then = (asked["fetched_at"] >= held["listed_from"]) & (held["listed_until"].isNull() | (asked["fetched_at"] < held["listed_until"]))
    matched = asked.join(held, (asked["asked"] == held["domain"]) & then, "left")
    longest = F.max(F.when(F.col("domain").isNotNull(), F.struct(F.length("domain").alias("length"), "domain")))
    return matched.groupBy("page_id", "url", "fetched_at").agg(
        (F.count("domain") > 0).alias("blocked"),
        F.array_sort(F.collect_set(F.when(F.col("domain").isNotNull(), F.col("list_name")))).alias("lists"),
        longest["domain"].alias("domain"),
    )
