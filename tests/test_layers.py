"""Pending rows of a layer."""

from pyspark.sql import functions as F
from newslake.sources.fetch import fetch_one
from newslake.sources.layers import Layer


def test_pending_keeps_rows_without_a_partition_value_and_never_shuffles_rows(spark, tmp_path):
    # Rows made up for the test: days of ids, one of them unknown; the target holds days 1 and 2.
    days = ("2024-01-01", "2024-01-02", "2024-01-03", None)
    rows = [(f"id{d}-{i}", day, f"t{i}") for d, day in enumerate(days, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "unique_id string, load_date string, title string").withColumn(
        "load_date", F.col("load_date").cast("date")
    )
    layer = Layer(str(tmp_path / "bronze"), ("load_date",))
    layer.append(df)
    target = df.where("load_date < '2024-01-03'").select("unique_id")
    pending = layer.pending(spark, target)
    assert sorted(r.unique_id for r in pending.collect()) == [f"id{d}-{i}" for d in (3, 4) for i in range(5)]
    plan = pending._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert layer.pending(spark, df.select("unique_id")) is None


def test_an_address_with_a_blank_is_an_error_row():
    result = fetch_one("http://localhost/a b", 1.0, 1, (0.0,))
    assert result["body"] is None and result["error"].startswith("connection error")


def test_small_batch_is_written_by_several_tasks(spark, tmp_path):
    layer = Layer(str(tmp_path / "days"), ("day",))
    layer.append(spark.range(40).selectExpr("id", "id AS day"), 40)
    files = [path.name for path in (tmp_path / "days").glob("day=*/part-*.parquet")]
    assert len(files) == 40 and len({name[: len("part-00000")] for name in files}) > 1
    assert layer.read(spark).count() == 40
