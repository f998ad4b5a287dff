"""The Spark feed parser agrees with a plain-Python XML parser on every poll."""

import duckdb
import pytest
from pyspark.sql import functions as F

from newslake.plans import pipeline as jobs
from newslake.sources import feed_parser
from newslake.sources.tables import table_path
from tests import brute
from tests.conftest import scale_dir

FIELDS = ["title", "link", "summary", "published", "author", "id", "unique_id"]


def polls_of(data_dir):
    path = table_path(data_dir, "feed_polls")
    return duckdb.sql(f"SELECT poll_id, source, fetched_at, http_status, body FROM read_parquet('{path}')").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_entries_match_python_parser(spark, scale):
    data_dir = scale_dir(scale)
    want_entries, want_corrupt = brute.parse_polls(polls_of(data_dir))
    got = jobs.parse_feeds(spark, data_dir).collect()
    assert len(got) == len(want_entries)
    by_key = {(e["poll_id"], e["entry_pos"]): e for e in want_entries}
    for row in got:
        want = by_key[(row.poll_id, row.entry_pos)]
        for name in FIELDS:
            assert getattr(row, name) == want[name], (name, row.poll_id, row.entry_pos)
        tags = None if row.tags is None else [t.asDict() for t in row.tags]
        assert tags == want["tags"]
        media = None if row.media_content is None else [dict(m) for m in row.media_content]
        assert media == want["media_content"]
    corrupt = jobs.corrupt_feed_items(spark, data_dir).collect()
    assert sorted(tuple(r) for r in corrupt) == sorted(want_corrupt)


def test_every_item_is_entry_or_corrupt(spark):
    data_dir = scale_dir("sf0.1")
    polls = spark.read.parquet(table_path(data_dir, "feed_polls"))
    items = feed_parser.split_items(polls)
    parsed = feed_parser.parse_items(items)
    assert parsed.count() == items.count()
    assert feed_parser.corrupt_items(parsed).count() > 0
    keys = parsed.groupBy("poll_id", "entry_pos").count().where(F.col("count") > 1)
    assert keys.isEmpty()


def test_made_up_items(spark):
    # Feed items made up for the test: CDATA, bare & and &nbsp;, Atom links and categories.
    rss = (
        '<rss><channel><item><title><![CDATA[A & B]]></title><link>http://x/1</link>'
        "<description>Tom &amp; Jerry &nbsp; & co</description><category domain=\"d\">One</category>"
        '<category>Two</category><media:content url="http://m/1.jpg" medium="image"/></item>'
        "<item><title>Broken<link>http://x/2</link></item>"
        "<item><title>  Edge  </title><description/></item></channel></rss>"
    )
    atom = (
        '<feed><entry><title type="html">At</title><link rel="self" href="h0"/><link href="h1"/>'
        '<author><name>Ann</name></author><category term="t1" scheme="s1" label="l1"/>'
        "<summary>body</summary><id>i1</id><published>2024-01-01T00:00:00Z</published></entry></feed>"
    )
    polls = spark.createDataFrame(
        [(1, "wire", None, 200, bytearray(rss.encode())), (2, "wire", None, 200, bytearray(("\ufeff" + atom).encode())),
         (3, "wire", None, 500, bytearray(b"<html>err</html>")), (1, "wire", None, 200, bytearray(rss.encode()))],
        "poll_id bigint, source string, fetched_at timestamp, http_status int, body binary",
    )
    rows = {(r.poll_id, r.entry_pos): r for r in feed_parser.parse_feeds(polls).collect()}
    assert set(rows) == {(1, 0), (1, 2), (2, 0)}
    first = rows[(1, 0)]
    assert first.title == "A & B"
    assert first.summary == "Tom & Jerry   & co"
    assert [t.asDict() for t in first.tags] == [
        {"term": "One", "scheme": "d", "label": None},
        {"term": "Two", "scheme": None, "label": None},
    ]
    assert [dict(m) for m in first.media_content] == [{"url": "http://m/1.jpg", "medium": "image"}]
    assert rows[(1, 2)].title == "Edge" and rows[(1, 2)].summary == "" and rows[(1, 2)].link is None
    entry = rows[(2, 0)]
    assert (entry.link, entry.author, entry.summary, entry.id) == ("h1", "Ann", "body", "i1")
    assert [t.asDict() for t in entry.tags] == [{"term": "t1", "scheme": "s1", "label": "l1"}]
    corrupt = feed_parser.corrupt_items(feed_parser.parse_items(feed_parser.split_items(polls))).collect()
    assert [(r.poll_id, r.entry_pos) for r in corrupt] == [(1, 1)]
