"""Scorers: the pandas UDF path and the column path agree; jobs keep their row counts."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newslake.functions import sentiment as S
from newslake.plans import sentiment as jobs
from tests.conftest import duck, scale_dir


def test_udf_path_equals_column_path(spark):
    udf_scorer = S.ModelScorer("lexicon", (S.STAND_IN_POSITIVE, S.STAND_IN_NEGATIVE, 3.0), batch_size=7)
    col_scorer = S.LexiconScorer(S.STAND_IN_POSITIVE, S.STAND_IN_NEGATIVE)
    data_dir = scale_dir("sf0.01")
    a = jobs.score_sentiment(spark, data_dir, udf_scorer)
    b = jobs.score_sentiment(spark, data_dir, col_scorer)
    diff = a.exceptAll(b).union(b.exceptAll(a))
    assert diff.isEmpty()


def test_udf_handles_null_and_empty_batches(spark):
    scorer = S.ModelScorer("lexicon", (("good",), ("bad",), 3.0))
    # Texts made up for the test.
    df = spark.createDataFrame(pd.DataFrame({"t": ["good day", None, "bad bad good", ""]}))
    rows = df.select(scorer(F.col("t")).alias("s")).select("s.*").collect()
    assert [r.sentiment for r in rows] == ["positive", None, "negative", "neutral"]
    assert rows[1].score is None
    empty = df.where("false").select(scorer(F.col("t")).alias("s"))
    assert empty.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_keep_rows(spark, scale):
    data_dir = scale_dir(scale)
    con = duck(data_dir)
    n_silver = con.execute("SELECT count(*) FROM silver_entries").fetchone()[0]
    assert jobs.score_sentiment(spark, data_dir).count() == n_silver
    n_gold = con.execute("SELECT count(*) FROM gold_entries").fetchone()[0]
    rescored = jobs.rescore_gold(spark, data_dir)
    assert rescored.count() == n_gold
    rows = dict(con.execute("SELECT source, count(*) FROM gold_entries WHERE sentiment IS NOT NULL GROUP BY 1").fetchall())
    agreement = {r.source: r for r in jobs.sentiment_agreement(spark, data_dir).collect()}
    assert {s: r.rows for s, r in agreement.items()} == rows
    assert all(0 <= r.share <= 1 for r in agreement.values())


def test_onnx_adapter_softmax_and_labels():
    import numpy as np
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import Whitespace

    # A vocabulary and a classifier session made up for the test.
    tok = Tokenizer(WordLevel({"[UNK]": 0, "[PAD]": 1, "up": 2, "down": 3}, unk_token="[UNK]"))
    tok.pre_tokenizer = Whitespace()
    tok.enable_padding(pad_id=1, pad_token="[PAD]")

    class Input:
        def __init__(self, name):
            self.name = name

    class Session:
        def get_inputs(self):
            return [Input("input_ids"), Input("attention_mask")]

        def run(self, outputs, feed):
            ids = feed["input_ids"]
            up = (ids == 2).sum(axis=1)
            down = (ids == 3).sum(axis=1)
            return [np.stack([np.zeros(len(ids)), up * 2.0, down * 2.0], axis=1)]

    model = S.OnnxToneModel.__new__(S.OnnxToneModel)
    model.session, model.tokenizer, model.inputs = Session(), tok, {"input_ids", "attention_mask"}
    labels, scores = model.predict(["up up", "down", "flat"])
    assert labels == ["positive", "negative", "neutral"]
    assert scores[2] == pytest.approx(1 / 3)
    assert scores[0] == pytest.approx(np.exp(4) / (2 + np.exp(4)))
