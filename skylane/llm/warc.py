"""Resolution of "not modified" revisits in web archives.

A crawler that finds a page unchanged stores a revisit record without a body. ``resolve``
finds the response that each revisit stands for: the latest earlier full response (status
200) for the same canonical URL. The validators of both must agree, and the headers that a
304 answer may update replace those of the stored response.

The as-of search runs inside (URL, time bucket) partitions joined by small summaries, so
a URL with a large share of all records is never scanned by one task.

Records need ``record_id``, ``url``, ``at`` (timestamp), ``kind`` (``response`` or ``revisit``),
``status`` and ``headers`` (map with lower-case names). A revisit with a null URL or time, or
without an earlier response, gets the outcome ``no_response``. Of responses at the same
time the one with the greatest id counts, and ids break ties with revisits as well. Exactly
repeated rows count once. Other columns aren't read. Empty tables give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.operators.scans import bucket_of, running_last

# Headers of a 304 answer that describe the transfer or the body, and so never replace stored ones.
KEPT_FROM_RESPONSE = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding",
                      "connection")
BUCKET_US = 3_600_000_000


def canonical_url(url: Column) -> Column:
    """Scheme, ``www.``, default port, fragment, tracking parameters and a last slash don't tell pages apart.

    The host is lower-cased and parameters are sorted.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$|^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|fbclid|gclid)="))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&")))
                    .otherwise(F.lit("")))


def _same(a: Column, b: Column, name: str) -> Column:
    """Whether a validator agrees; null when one side lacks it. Weak tags compare like strong ones."""
    return F.regexp_replace(a[name], "^W/", "") == F.regexp_replace(b[name], "^W/", "")


def resolve(records: DataFrame) -> DataFrame:
    """One row per revisit: ``outcome``, the response's ``refers_to`` id and the merged ``headers``."""
    rows = records.select("record_id", "at", "kind", "status", "headers", canonical_url(F.col("url")).alias("page"))
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    timeline = (rows.where((full | (F.col("kind") == "revisit")) & F.col("page").isNotNull() & F.col("at").isNotNull())
                .select("page", "record_id", full.alias("full"), F.struct("at", "record_id").alias("place")).distinct())
    seen = (running_last(timeline, ["page"], ["place"], {"seen": F.col("full")}, bucket_of(F.col("place.at"), BUCKET_US))
            .where("NOT full").select("record_id", F.col("seen.record_id").alias("refers_to")))
    revisits = (rows.where("kind = 'revisit'").select("record_id", "page", "at", F.col("headers").alias("new"))
                .dropDuplicates(["record_id"]))
    stored = (rows.where(full).select(F.col("record_id").alias("refers_to"), F.col("headers").alias("old"))
              .dropDuplicates(["refers_to"]))
    found = revisits.join(seen, "record_id", "left").join(stored, "refers_to", "left")
    old, new = (F.coalesce(F.col(c), F.create_map().cast("map<string,string>")) for c in ("old", "new"))
    agree = F.coalesce(_same(old, new, "etag"), _same(old, new, "last-modified"), F.lit(False))
    update = F.map_filter(new, lambda k, _: ~k.isin(*KEPT_FROM_RESPONSE))
    merged = F.map_concat(F.map_filter(old, lambda k, _: ~F.array_contains(F.map_keys(update), k)), update)
    outcome = (F.when(F.col("refers_to").isNull(), "no_response").when(agree, "resolved").otherwise("changed"))
    return found.select("record_id", "page", "at", outcome.alias("outcome"), "refers_to",
                        F.when(outcome == "resolved", merged).alias("headers"))
