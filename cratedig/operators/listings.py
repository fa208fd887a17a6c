"""Listings longer than one page, put together by following the link from each page to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.functions import outcomes as oc
from cratedig.functions.json import array, first_name, is_object, parse, read_fields, typed
from cratedig.operators.responses import documents_of

_WALK = "struct<next: string, start: int, seen: array<struct<url: string, start: int>>>"


def _latest(pages: DataFrame, *keys: str) -> DataFrame:
    """The latest page of each key, parsed into ``doc``."""
    best = pages.groupBy(*keys).agg(F.max(F.struct("requested_at", "page_id", "body")).alias("page"))
    return best.select(*keys, "page.requested_at", F.explode(F.array(parse(F.col("page.body")))).alias("doc")).hint("merge")


def _usable(rows: DataFrame, endpoint: str) -> DataFrame:
    return rows.filter((F.col("endpoint") == endpoint) & (F.col("outcome") == oc.OK) & F.col("resource_id").isNotNull())


def further_pages(pages: DataFrame, endpoint: str, keys: list[str]) -> DataFrame:
    """The latest usable page behind each link of a listing: keys, url, next, items. ``pages`` has outcomes and may hold copies."""
    linked = _usable(pages, endpoint).filter(F.col("followed_url").isNotNull()).withColumnRenamed("followed_url", "url")
    doc = F.col("doc")
    return _latest(linked, *keys, "url").select(
        *keys, "url", typed(doc, "$.next", "string").alias("next"), array(doc, "$.items").alias("items"))


def _is_link(link: Column) -> Column:
    return F.coalesce(link != "", F.lit(False))


def follow_links(firsts: DataFrame, links: DataFrame, keys: list[str]) -> DataFrame:
    """Walk each listing from its first page's link: keys, pages (url and position of its first item), the last page's link, complete.

    ``firsts`` has the keys, next and start (the items on the first page), ``links`` has
    the keys, url, next and size.  A missing page or a link already followed ends the walk.
    Only links are gathered per listing, never its items.
    """
    known = links.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("url", F.struct("next", "size")))).alias("links"))
    here = F.col("walk")

    def step(walk: Column, _: Column) -> Column:
        page = F.try_element_at("links", walk["next"])
        again = F.exists(walk["seen"], lambda p: p["url"] == walk["next"])
        moved = F.struct(page["next"].alias("next"), (walk["start"] + page["size"]).alias("start"),
                         F.concat(walk["seen"], F.array(F.struct(walk["next"].alias("url"), walk["start"].alias("start")))).alias("seen"))
        return F.when(_is_link(walk["next"]) & page.isNotNull() & ~again, moved.cast(_WALK)).otherwise(walk)

    begin = F.struct("next", "start", F.array().alias("seen")).cast(_WALK)
    walked = F.aggregate(F.map_keys("links"), begin, step)
    return (firsts.join(known, keys, "left")
            .select(*keys, F.when(F.col("links").isNull(), begin).otherwise(walked).alias("walk"))
            .select(*keys, here["seen"].alias("pages"), here["next"].alias("link"), (~_is_link(here["next"])).alias("complete")))


def _size(items: Column) -> Column:
    return F.when(items.isNull(), 0).otherwise(F.size(items))


def merged_items(firsts: DataFrame, further: DataFrame, keys: list[str]) -> DataFrame:
    """The items of all pages of each listing in order: the columns of ``firsts`` but next and items, position, item, complete.

    ``firsts`` has the keys, next and items of the first pages, ``further`` comes from :func:`further_pages`.
    """
    walks = follow_links(firsts.filter(_is_link(F.col("next"))).select(*keys, "next", _size(F.col("items")).alias("start")),
                         further.select(*keys, "url", "next", _size(F.col("items")).alias("size")), keys)
    whole = firsts.join(walks.drop("link"), keys, "left").withColumn("complete", F.coalesce("complete", F.lit(True)))
    carried = [c for c in whole.columns if c not in ("next", "items", "pages")]
    first = whole.select(*carried, F.posexplode("items").alias("position", "item"))
    later = (whole.select(*carried, F.inline("pages")).join(further.select(*keys, "url", "items"), [*keys, "url"])
             .select(*carried, "start", F.posexplode("items").alias("place", "item"))
             .select(*carried, (F.col("start") + F.col("place")).alias("position"), "item"))
    return first.unionByName(later)


def album_listing_pages(current: DataFrame, pages: DataFrame) -> DataFrame:
    """The tracks of every page of each current album's listing, with the album's attributes."""
    doc = F.col("doc")
    albums = documents_of(current, "albums").select(
        "resource_id", *read_fields(doc, [
            ("album_id", "$.id", "string"), ("album_name", "$.name", "string"), ("release_date", "$.release_date", "string"),
            ("type", "$.type", "string"), ("popularity", "$.popularity", "bigint"), ("next", "$.tracks.next", "string")]),
        first_name(doc, "$.artists").alias("artist_name"), array(doc, "$.tracks.items").alias("items"))
    keys = ["resource_id"]
    return merged_items(albums, further_pages(pages, "albums", keys), keys).select(
        "resource_id", "position", "album_id", "album_name", "release_date", "type", "artist_name",
        typed(F.col("item"), "$.id", "string").alias("track_id"), "popularity", "complete")


def _playlist_starts(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages a playlist's listing may start with in a crawl.

    A short playlist's only page is among the responses, a long one's first page among the listing pages.
    """
    columns = ["resource_id", "crawl_id", "requested_at", "page_id", "body"]
    short = _usable(rows, "playlists").withColumnRenamed("response_id", "page_id").select(*columns)
    return short.unionByName(_usable(pages, "playlists").filter(F.col("followed_url").isNull()).select(*columns))


def playlist_snapshots(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """The rows of :func:`playlist_pages_merged`, with the time its snapshot's first page was requested."""
    keys = ["resource_id", "crawl_id"]
    doc, item = F.col("doc"), F.col("item")
    firsts = _latest(_playlist_starts(rows, pages), *keys).select(
        *keys, "requested_at", typed(doc, "$.next", "string").alias("next"), array(doc, "$.items").alias("items"))
    return (merged_items(firsts, further_pages(pages, "playlists", keys), keys).filter(is_object(item, "$.item"))
            .select(F.col("resource_id").alias("playlist_id"), "crawl_id", "position", typed(item, "$.item.id", "string").alias("track_id"),
                    typed(item, "$.item.album.id", "string").alias("album_id"), "complete", "requested_at"))


def playlist_pages_merged(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """One snapshot of each playlist per crawl, over all its pages; entries without a track keep their position free."""
    return playlist_snapshots(rows, pages).drop("requested_at")


def listing_page_queue(current: DataFrame, rows: DataFrame, pages: DataFrame) -> DataFrame:
    """The link to request next for each listing that breaks off, and how often it has failed.

    Looks at every current album and at the newest snapshot of each playlist.  A listing whose
    last link leads back to one of its own pages has ended, not broken off.
    """
    page = F.col("page")
    newest = (_playlist_starts(rows, pages).groupBy("resource_id")
              .agg(F.max(F.struct("requested_at", "crawl_id", "page_id", "body")).alias("page"))
              .select("resource_id", page["crawl_id"].alias("crawl_id"), F.explode(F.array(parse(page["body"]))).alias("doc")).hint("merge")
              .select("resource_id", "crawl_id", typed(F.col("doc"), "$.next", "string").alias("next")))
    albums = documents_of(current, "albums").select("resource_id", typed(F.col("doc"), "$.tracks.next", "string").alias("next"))
    queues = []
    for endpoint, firsts, keys in (("albums", albums, ["resource_id"]), ("playlists", newest, ["resource_id", "crawl_id"])):
        links = further_pages(pages, endpoint, keys).select(*keys, "url", "next", _size(F.col("items")).alias("size"))
        walks = follow_links(firsts.filter(_is_link(F.col("next"))).withColumn("start", F.lit(0)), links, keys)
        broken = walks.filter(_is_link(F.col("link")) & ~F.exists("pages", lambda p: p["url"] == F.col("link")))
        tried = (pages.filter(F.col("endpoint") == endpoint).groupBy(*keys, F.col("followed_url").alias("link"))
                 .agg(F.count_distinct("page_id").alias("failures")))
        crawl = F.col("crawl_id") if "crawl_id" in keys else F.lit(None).cast("bigint")
        queues.append(broken.join(tried, [*keys, "link"], "left").select(
            F.lit(endpoint).alias("endpoint"), "resource_id", crawl.alias("crawl_id"), F.col("link").alias("next_url"),
            F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))
    return queues[0].unionByName(queues[1])
