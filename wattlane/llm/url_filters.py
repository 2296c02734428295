"""URL filters by a temporal list join: was a page's address on the block list when the page was fetched?

A block list changes over time. Its dated changes become validity intervals, and every capture is joined as of its fetch
time: an entry counts if its interval holds that time. An entry is a host, which covers its subdomains, or a host and its
first folder (``example.org/ads``). Captures of one entry are dealt into parts by their address, and the list, which is
short beside them, is repeated for every part: so neither a large host nor a top-level domain meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 16
TOP_LEVEL_PARTS = 256


def _parts(entry: str) -> Column:
    """How many parts the captures of an entry are dealt into; more if it is a whole top-level domain."""
    return F.when(F.contains(F.col(entry), F.lit(".")), PARTS).otherwise(TOP_LEVEL_PARTS)


def listed_intervals(changes: DataFrame) -> DataFrame:
    """When each entry was on the list: ``entry``, ``since``, ``until`` (exclusive; null while it still is).

    ``changes`` has ``entry``, ``action`` (``add`` or ``remove``) and ``changed_at``. Of several changes of an entry at one
    moment a removal wins. Changes with a null are ignored, repeated ones change nothing.
    """
    states = (
        changes.where("entry is not null and changed_at is not null and action in ('add', 'remove')")
        .groupBy(F.lower("entry").alias("entry"), "changed_at").agg(F.max("action").alias("action"))
    )
    history = Window.partitionBy("entry").orderBy("changed_at")
    turns = states.withColumn("before", F.lag("action", 1, "remove").over(history)).where("action != before")
    return turns.withColumn("until", F.lead("changed_at").over(history)).where("action = 'add'").select(
        "entry", F.col("changed_at").alias("since"), "until"
    )


def possible_entries(url: Column) -> Column:
    """All entries that would cover an address: its host, every parent domain, and host with first folder."""
    address = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?(/[^/?#]+(?=/))?", 0)
    host = F.lower(F.regexp_extract(address, r"//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    folder = F.regexp_extract(address, r"//[^/]+(/[^/?#]+)$", 1)
    parts = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    entries = F.when(folder != "", F.array_append(domains, F.concat(host, F.lower(folder)))).otherwise(domains)
    return F.when(host != "", F.array_distinct(entries))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """All captures with their columns, and whether the list in force at ``fetched_at`` blocks their ``url``.

    Adds ``blocked``, ``blocked_by`` (the longest entry that applied, the first in order of name among equals) and
    ``blocked_since``, both null if none did; input columns of these names are replaced. A capture without address or
    fetch time, or whose address has no host, is not blocked. Repeated captures are judged alike.
    """
    targets = captures.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).dropna().distinct()
    asked = targets.select("_url", "_at", F.explode(possible_entries(F.col("_url"))).alias("entry"))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("_url", "_at"), _parts("entry")).cast("int"))
    active = listed_intervals(changes).withColumn("part", F.explode(F.sequence(F.lit(0), _parts("entry") - 1)))
    hits = (
        asked.join(active, ["entry", "part"]).where("_at >= since and (until is null or _at < until)")
        .groupBy("_url", "_at").agg(F.min(F.struct((-F.length("entry")).alias("rank"), "entry", "since")).alias("_hit"))
    )
    kept = captures.drop("blocked", "blocked_by", "blocked_since")
    return (
        kept.join(hits, (kept.url == hits._url) & (kept.fetched_at == hits._at), "left")
        .withColumns({"blocked": F.col("_hit").isNotNull(), "blocked_by": F.col("_hit.entry"), "blocked_since": F.col("_hit.since")})
        .drop("_url", "_at", "_hit")
    )
