"""Fetching: retries, error rows and file URLs, with no network."""

import urllib.error

import pytest

from newslake.sources import fetch


class FakeResponse:
    def __init__(self, body):
        self.body, self.status, self.headers = body, 200, {"Content-Type": "application/rss+xml"}

    def read(self):
        return self.body

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def scripted(outcomes):
    """An opener made up for the test that replays ``outcomes`` in order."""
    calls = iter(outcomes)

    def opener(request, timeout):
        outcome = next(calls)
        if outcome == "timeout":
            raise TimeoutError()
        if isinstance(outcome, int):
            raise urllib.error.HTTPError(request.full_url, outcome, "err", {}, None)
        return FakeResponse(outcome)

    return opener


def test_success_on_third_attempt():
    got = fetch.fetch_one("http://x", 1, 3, (0, 0), scripted(["timeout", 500, b"<rss/>"]))
    assert (got["http_status"], got["attempts"], got["error"], got["body"]) == (200, 3, None, b"<rss/>")


def test_three_failures_give_error_rows():
    got = fetch.fetch_one("http://x", 1, 3, (0, 0), scripted(["timeout"] * 3))
    assert (got["http_status"], got["attempts"], got["error"], got["body"]) == (None, 3, "timeout", None)
    got = fetch.fetch_one("http://x", 1, 3, (0, 0), scripted([500, 500, 503]))
    assert (got["http_status"], got["attempts"], got["error"]) == (503, 3, "HTTP error")


def test_registry_fetch_on_executors(spark, tmp_path):
    good = tmp_path / "feed.xml"
    good.write_bytes(b"<rss><channel><item><title>T</title></item></channel></rss>")
    feeds = spark.createDataFrame(
        [("good", good.as_uri()), ("missing", (tmp_path / "nope.xml").as_uri())], "source string, url string"
    )
    rows = {r.source: r for r in fetch.fetch_feeds(feeds, timeout=1, attempts=2, backoff=(0,)).collect()}
    assert rows["good"].body == good.read_bytes() and rows["good"].error is None
    assert rows["missing"].body is None and rows["missing"].attempts == 2 and rows["missing"].error


def test_ingest_once_end_to_end(spark, tmp_path):
    from newslake.functions.sentiment import LexiconScorer
    from newslake.plans import ingest, pipeline

    # Two feeds made up for the test, served from files, and one unreachable feed.
    rss = tmp_path / "rss.xml"
    rss.write_text(
        "<rss><channel><item><title>Rates rise</title><description>good week</description>"
        "<pubDate>Mon, 01 Jan 2024 10:00:00 +0530</pubDate><category>Markets</category></item>"
        "<item><title>Bad & worse</title></item></channel></rss>"
    )
    atom = tmp_path / "atom.xml"
    atom.write_text('<feed><entry><title>Vote count</title><link href="https://x/1"/></entry></feed>')
    feeds = spark.createDataFrame(
        [("wire_a", rss.as_uri(), True), ("wire_b", atom.as_uri(), True), ("gone", (tmp_path / "no.xml").as_uri(), True)],
        "source string, url string, active boolean",
    )
    lake = pipeline.Lake.at(str(tmp_path / "lake"))
    landing = str(tmp_path / "landing")
    scorer = LexiconScorer(("good",), ("bad",))
    counts = {r.layer: r.rows_appended for r in ingest.ingest_once(spark, feeds, lake, landing, scorer).collect()}
    assert counts == {"bronze": 3, "silver": 3, "gold": 3, "serving": 3}
    assert spark.read.parquet(landing).count() == 3
    served = {r.title: r for r in lake.serving.read(spark).collect()}
    assert served["Rates rise"].term1 == "Markets" and served["Rates rise"].sentiment == "positive"
    assert str(served["Rates rise"].pubDate) == "2024-01-01"
    again = {r.layer: r.rows_appended for r in ingest.ingest_once(spark, feeds, lake, landing, scorer).collect()}
    assert again == {"bronze": 0, "silver": 0, "gold": 0, "serving": 0}


def test_scheduled_run_keeps_a_lasting_lake(spark, tmp_path, capsys):
    from newslake.__main__ import main
    from newslake.plans.pipeline import Lake

    # A feed made up for the test.
    feed, lake = tmp_path / "feed.xml", str(tmp_path / "lake")
    item = "<item><title>{}</title></item>"
    spark.createDataFrame([("wire", feed.as_uri(), True)], "source string, url string, active boolean").write.parquet(f"{tmp_path}/feeds")
    command = ["ingest", "--lake", lake, "--feeds", f"{tmp_path}/feeds"]
    with pytest.raises(ValueError):  # no tone model is configured, and word counts must be asked for
        main(command)
    for titles, new in ((["One"], 1), (["One", "Two", "Three"], 2)):
        feed.write_text(f"<rss><channel>{''.join(map(item.format, titles))}</channel></rss>")
        main([*command, "--scorer", "words"])
        assert f"serving: {new} rows appended" in capsys.readouterr().out
    assert sorted(r.title for r in Lake.at(lake).serving.read(spark).collect()) == ["One", "Three", "Two"]
    assert not list((tmp_path / "lake" / "_staging").glob("*"))
