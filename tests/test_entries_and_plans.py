"""Entry shaping, and the shape of the plans Spark runs for the pipeline."""

import json


from newslake.functions.sentiment import LexiconScorer, ModelScorer
from newslake.plans import pipeline
from tests.conftest import scale_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_runs_no_python_and_gold_scores_after_the_anti_join(spark, tmp_path):
    data_dir = scale_dir("sf0.01")
    lake = pipeline.Lake.at(str(tmp_path / "lake"), legacy_dir=data_dir)
    bronze = lake.bronze.read(spark, pipeline.conform_bronze)
    first = pipeline.keep_first(pipeline.new_rows_only(bronze, lake.silver.ids(spark)), "unique_id", ["load_date_time"])
    silver = pipeline.to_silver(first, pipeline.RUN_TS)
    plan = plan_text(silver)
    assert "EvalPython" not in plan and "PythonUDF" not in plan

    rows = lake.silver.read(spark, pipeline.conform_silver)
    new = pipeline.keep_first(pipeline.new_rows_only(rows, lake.gold.ids(spark)), "unique_id", ["load_date_time"])
    scorer = ModelScorer("lexicon", (("good",), ("bad",), 3.0))
    gold = pipeline.to_gold(new, pipeline.RUN_TS, scorer)
    plan = plan_text(gold)
    assert plan.count("ArrowEvalPython") == 1
    # The model runs above (after) the anti join: the join appears below it in the plan text.
    assert plan.index("ArrowEvalPython") < plan.index("LeftAnti")
    lexicon = pipeline.to_gold(new, pipeline.RUN_TS, LexiconScorer(("good",), ("bad",)))
    assert "EvalPython" not in plan_text(lexicon)


def test_dashboard_scan_is_pruned_and_filtered(spark):
    from newslake.plans import dashboards

    plan = plan_text(dashboards.headlines_per_source(spark, scale_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(pubDate), GreaterThanOrEqual(pubDate,2024-02-01)" in plan
    assert "ReadSchema: struct<unique_id:string,source:string,pubDate:date>" in plan


def test_command_line_runs_a_job(spark, tmp_path, capsys):
    from newslake.__main__ import main

    out = str(tmp_path / "result")
    main(["job", "daily_headline_trend", "--data", scale_dir("sf0.01"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_small_batch_probes_history_without_shuffling_it(spark):
    from newslake.operators.incremental import new_rows_only
    from newslake.sources.tables import read_table

    data_dir = scale_dir("sf0.01")
    history = read_table(spark, data_dir, "bronze_entries").select("unique_id")
    # A batch made up for the test: three ids, one of them already held.
    batch = spark.createDataFrame(
        [(history.first().unique_id,), ("new-1",), ("new-2",)], "unique_id string"
    )
    probed = new_rows_only(batch, history, batch_keys=3)
    assert sorted(r.unique_id for r in probed.collect()) == ["new-1", "new-2"]
    plan = plan_text(probed)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan
