"""The corpus pipeline over the sample and over odd rows."""

import pytest

import corpus_pipeline
from newslake.sources.tables import read_table
from tests.conftest import scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_shrink_the_corpus(spark, tmp_path, scale):
    docs = read_table(spark, scale_dir(scale), "documents")
    names, before = docs.columns, docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scale_dir(scale)).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        after = docs.count()
        if name != "packing":
            assert docs.columns == names and before * 0.3 < after <= before, name
            before = after
    assert docs.where("piece = 0").count() == before
    assert docs.select("sequence_id").distinct().count() < before


def test_equal_rows_leave_one(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(1, text, "a")] * 3 + [(2, text + " more", "a"), (3, "another text", "a"), (3, None, "b"), (None, text, "c"), (None, text, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], *rows[4:]], key=str)
