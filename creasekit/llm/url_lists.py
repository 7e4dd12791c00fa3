"""Hold web captures against URL lists as they were when each page was fetched.

Lists change: entries are added and removed. Each entry's changes become intervals
in which it was active, and every capture is joined with the intervals around its
fetch time, so a later listing doesn't condemn an earlier capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalized(url: Column) -> Column:
    """Host and path of a url or list entry: no scheme, user, port, query, fragment or last slash; host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^[^/]*", 0), r"^.*@|:\d*$|\.$", ""))
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"/.*$", 0), r"/+$", ""))


def active_intervals(changes: DataFrame) -> DataFrame:
    """``list_name``, ``entry``, ``active_from`` and ``active_to`` from dated changes.

    ``changes`` has ``list_name``, ``entry``, ``action`` (``add`` or ``remove``) and
    ``changed_at``. An interval ends before the entry's next change; the last one
    has no end. Of changes at the same time a removal counts. Rows with a NULL are
    ignored, and repeated rows make no difference.
    """
    known = changes.select("list_name", normalized(F.col("entry")).alias("entry"), "action", "changed_at").dropna()
    last = known.groupBy("list_name", "entry", "changed_at").agg(F.max("action").alias("action"))
    following = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    return (last.withColumn("active_to", F.lead("changed_at").over(following)).where("action = 'add'")
            .select("list_name", "entry", F.col("changed_at").alias("active_from"), "active_to"))


def _covering(address: Column) -> Column:
    """Entries that would cover an address: its host, the domains above it, and the paths above it on its host."""
    host = F.regexp_extract(address, r"^[^/]*", 0)
    labels, steps = F.split(host, r"\."), F.split(address, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.array_join(F.slice(steps, F.lit(1), k), "/"))
    return F.array_distinct(F.concat(above, paths))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``blocked`` and ``lists``, the sorted names of the lists that were against them.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``, and other columns are
    ignored. An entry of a host covers its subdomains; one with a path covers that
    path on its host and what lies below. Captures with a NULL url or time aren't
    blocked. Repeated rows are each returned.
    """
    rows = captures.select("page_id", "url", "fetched_at")
    # The verdict follows from url and time, so equal captures are judged once.
    once = rows.dropna(subset=["url", "fetched_at"]).select("url", "fetched_at").distinct()
    keys = once.select("url", "fetched_at", F.explode(_covering(normalized(F.col("url")))).alias("entry"))
    active = (F.col("fetched_at") >= F.col("active_from")) & (
        F.col("active_to").isNull() | (F.col("fetched_at") < F.col("active_to")))
    listed = (keys.join(active_intervals(changes), "entry").where(active)
              .groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("list_name")).alias("lists")))
    return (rows.join(listed, ["url", "fetched_at"], "left")
            .select("page_id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"),
                    F.coalesce("lists", F.expr("cast(array() as array<string>)")).alias("lists")))
