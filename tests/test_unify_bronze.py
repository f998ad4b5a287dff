"""Old and new bronze rows in one schema, with every field a feed sent."""

import ast
import datetime as dt
import json
from collections import Counter

import pytest

from newslake.plans.corrections import unify_bronze
from newslake.plans.pipeline import load_bronze
from newslake.sources.feed_parser import other_fields
from newslake.sources.tables import read_table
from tests.conftest import scale_dir

INDIA = dt.timezone(dt.timedelta(hours=5, minutes=30))
KEPT = ("unique_id", "source", "title", "link", "summary", "published", "author", "id")
OTHERS = ("title_detail_type", "title_detail_value", "links", "summary_detail_type", "guidislink")


def as_list(text):
    """A list's content in one form, other text as it is."""
    for read in (json.loads, ast.literal_eval):
        try:
            if isinstance(found := read(text), list):
                return json.dumps(found, sort_keys=True)
        except (ValueError, SyntaxError, TypeError):
            continue
    return text


def row(r, time, day, extras):
    return (*[r[c] for c in KEPT], as_list(r.tags), as_list(r.media_content), time, day, tuple(sorted(extras.items())))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_rows_in_one_schema(spark, scale):
    stored = read_table(spark, scale_dir(scale), "bronze_entries").replace("nan", None)
    expected = Counter()
    for r in stored.collect():
        local = dt.datetime.strptime(r.load_date_time, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=INDIA)
        extras = {name: r[name] for name in OTHERS if r[name] is not None}
        expected[row(r, local.timestamp(), dt.datetime.strptime(r.load_date, "%d-%m_%Y").date(), extras)] += 1
    for r in load_bronze(spark, scale_dir(scale)).collect():
        expected[row(r, r.load_date_time.timestamp(), r.load_date, {})] += 1
    got = Counter(row(r, r.load_date_time.timestamp(), r.load_date, r.extras) for r in unify_bronze(spark, scale_dir(scale)).collect())
    assert got == expected


def test_further_fields_of_an_item(spark):
    item = """<item a="&gt;"><title>t</title><comments> A &amp; &#66; </comments><!-- <no>x</no> --><x:y at="1">one <![CDATA[<b>&amp;]]></x:y>
      <x:y>two</x:y><nested><inner>i</inner></nested><empty/><dc:creator>c</dc:creator><wrap><![CDATA[</wrap>]]></wrap></item>"""
    df = spark.createDataFrame([(item,), ("<entry><id>1</id></entry>",)], "raw string")
    rows = [r[0] for r in df.select(other_fields(df.raw)).collect()]
    assert rows == [{"comments": "A & B", "x:y": "one <b>&amp;", "empty": "", "wrap": "</wrap>"}, {}]
