"""URL filter lists that change over time, applied as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def url_keys(url: Column) -> Column:
    """What a list entry may name to cover a URL: its host, each parent domain of two labels or
    more, and the host with each leading part of the path.  Scheme, user, port, query and fragment
    do not count, and neither does the case of the host."""
    rest = F.regexp_replace(F.trim(url), r"^([A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    host = F.lower(F.regexp_extract(rest, r"^(?:[^/?#]*@)?([^/?#:]*?)\.?(?::\d*)?(?:[/?#]|$)", 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    steps = F.array_remove(F.split(F.regexp_extract(rest, r"^[^/?#]*/([^?#]*)", 1), "/"), "")
    paths = F.transform(steps, lambda _, k: F.concat_ws("/", host, F.slice(steps, 1, k + 1)))
    return F.when(host != "", F.concat(domains, paths))


def validity(entries: DataFrame) -> DataFrame:
    """(entry, spans) from dated changes (list, entry, action, at): when each list held the entry.

    ``add`` opens a span and ``remove`` ends it; a repeated action changes nothing.  At one moment
    a removal comes first.  The case of an entry's host does not count.  Changes with a null in any column are left out.
    """
    host = F.substring_index("entry", "/", 1)
    entry = F.rtrim(F.concat(F.lower(host), F.substr("entry", F.length(host) + 1)), F.lit("/"))
    order = Window.partitionBy("list", "entry").orderBy("at", F.desc("action"))
    changes = entries.select("list", entry.alias("entry"), "action", "at").dropna().distinct()
    spans = changes.withColumn("until", F.lead("at").over(order)).filter("action = 'add' and (until is null or until > at)")
    return spans.groupBy("entry").agg(F.sort_array(F.collect_list(F.struct("list", F.col("at").alias("since"), "until"))).alias("spans"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and any others) with ``matched_lists``: the names, in order, of
    the lists that held an entry for the URL at the moment of fetching.

    An entry has one row with all its spans, so a busy host meets one row and its captures can be
    split over tasks.  URLs that are null or have no host, and unknown times, match nothing.
    """
    seen = captures.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).dropna().distinct()
    active = lambda s: (s["since"] <= F.col("_at")) & (s["until"].isNull() | (F.col("_at") < s["until"]))
    hits = seen.select("*", F.explode(url_keys(F.col("_url"))).alias("_entry")).join(
        validity(entries), F.col("_entry") == F.col("entry")).select(
        "_url", "_at", F.explode(F.filter("spans", active)).alias("span"))
    lists = hits.groupBy("_url", "_at").agg(F.sort_array(F.collect_set("span.list")).alias("_lists"))
    given = captures.drop("matched_lists").select(F.struct("*").alias("_row"))  # so that no name of theirs clashes
    out = given.join(lists, (F.col("_row.url") == F.col("_url")) & (F.col("_row.fetched_at") == F.col("_at")), "left")
    return out.select("_row.*", F.coalesce("_lists", F.array().cast("array<string>")).alias("matched_lists"))
