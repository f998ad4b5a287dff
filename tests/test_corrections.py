"""Corrections reach every stored layer, and later runs build on them."""

from collections import Counter

import pytest

from newslake.functions.dates import parse_published
from newslake.plans import corrections
from newslake.plans.pipeline import LAYERS, Lake, conform_bronze, cycle
from newslake.sources.tables import read_table
from newslake.sources.versions import current_layout, switch_layout
from tests.conftest import duck, scale_dir

SOURCE, WORD = "Kavrel_Ledger", "court"


def stored(spark, lake):
    """Ids, sources and titles of each layer."""
    now = lake.current(spark)
    return {layer: getattr(now, layer).read(spark).select("unique_id", "source", "title").collect() for layer in LAYERS}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_withdrawn_stories_leave_and_stay_away(spark, tmp_path, scale):
    data_dir = scale_dir(scale)
    plain, lake = Lake.at(str(tmp_path / "plain"), data_dir), Lake.at(str(tmp_path / "lake"), data_dir)
    before = stored(spark, lake)
    report = {r.layer: r for r in corrections.take_down_stories(spark, data_dir, lake=lake).collect()}
    cycle(spark, read_table(spark, data_dir, "feed_polls"), plain)

    con = duck(data_dir)
    tables = dict(zip(LAYERS, ("bronze_entries", "silver_entries", "gold_entries", "news_data"), strict=True))
    for layer, table in tables.items():
        removed = con.execute(f"SELECT count(*) FROM {table} WHERE source = '{SOURCE}' AND lower(title) LIKE '%{WORD}%'").fetchone()[0]
        row = report[layer]
        assert row.removed == removed > 0
        assert row.rows_left == len(before[layer]) - row.removed + row.appended

    def kept(rows):
        return {r.unique_id for r in rows if r.source != SOURCE or r.title is None or WORD not in r.title.lower()}

    left, without = stored(spark, lake), stored(spark, plain)
    for layer in LAYERS:
        own = {r.unique_id for r in left[layer]}
        assert kept(left[layer]) == own >= kept(without[layer])
        # Where two stories share an id, the other one may come in once the first is gone.
        assert own == kept(without[layer]) or scale == "odd"
    again = corrections.take_down_stories(spark, data_dir, lake=lake).collect()
    assert all((r.removed, r.appended, r.rows_left) == (0, 0, report[r.layer].rows_left) for r in again)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repairs_reach_gold_and_serving_once(spark, tmp_path, scale):
    data_dir = scale_dir(scale)
    lake = Lake.at(str(tmp_path), data_dir)
    before = {layer: getattr(lake, layer).read(spark).collect() for layer in ("gold", "serving")}
    silver = read_table(spark, data_dir, "silver_entries")
    terms = corrections.tag_terms(silver.tags)
    first = {}
    for r in silver.select("unique_id", "link", "load_date_time", parse_published(silver.published).alias("day"), terms.alias("terms")).collect():
        key = (r.unique_id, r.link)
        if key not in first or r.load_date_time < first[key][0].load_date_time:
            first[key] = [r]
        elif r.load_date_time == first[key][0].load_date_time:
            first[key].append(r)
    report = Counter((r.layer, r.unique_id, r.old_pub_date, r.pub_date, r.old_term1, r.term1, r.old_term2, r.term2) for r in corrections.propagate_repairs(spark, data_dir, lake).collect())
    expected = Counter()
    for layer, rows in before.items():
        for r in rows:
            found = {(v.day, v.terms.term1, v.terms.term2) for v in first.get((r.unique_id, r.link), [])}
            if len(found) == 1 and (new := found.pop()) != (r.pub_date, r.term1, r.term2):
                expected[(layer, r.unique_id, r.pub_date, new[0], r.term1, new[1], r.term2, new[2])] += 1
    assert sum(expected.values()) > 10
    assert not expected - report
    after = {layer: getattr(lake.current(spark), layer).read(spark).collect() for layer in before}
    for layer, rows in before.items():
        same = [c for c in rows[0].__fields__ if c not in ("pub_date", "term1", "term2", "pubDate")]
        assert Counter(tuple(r[c] for c in same) for r in rows) == Counter(tuple(r[c] for c in same) for r in after[layer])
    assert corrections.propagate_repairs(spark, data_dir, lake).count() == 0


def test_a_rewrite_that_dies_changes_nothing(spark, tmp_path):
    lake = Lake.at(str(tmp_path), scale_dir("sf0.001"))

    def fails(part):
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError, match="lost"):
        lake.rewrite(spark, {"silver": lambda part: part.limit(0), "gold": fails})
    assert lake.current(spark) == lake
    switch_layout(spark, lake.versions, 1, {})
    with pytest.raises(RuntimeError, match="already switched"):
        switch_layout(spark, lake.versions, 1, {})
    assert current_layout(spark, lake.versions) == (1, {})
