"""Serving-table sinks and session helpers, without a database."""

import os

from newslake import session as session_module
from newslake.session import checkpoint_root, new_run_folder, ship_package, staged
from newslake.sources.serving import MISSING_TABLE, JdbcServingTable, ParquetServingTable


class RecordingWriter:
    """A writer made up for the test that records what a JDBC append asks for."""

    def __init__(self):
        self.calls = {}

    def mode(self, mode):
        self.calls["mode"] = mode
        return self

    def option(self, key, value):
        self.calls[key] = value
        return self

    def jdbc(self, url, table, properties):
        self.calls.update(url=url, table=table, properties=properties)


class Rows:
    def __init__(self):
        self.write = RecordingWriter()


def test_jdbc_append_creates_an_indexable_id_column():
    rows = Rows()
    JdbcServingTable("jdbc:example://db/news", properties={"user": "u"}).append(rows, 5)
    calls = rows.write.calls
    assert calls["mode"] == "append"
    assert calls["createTableColumnTypes"] == "unique_id VARCHAR(64)"
    assert calls["numPartitions"] == 8 and calls["batchsize"] == 10_000
    assert (calls["url"], calls["table"]) == ("jdbc:example://db/news", "news_data")


def test_only_a_missing_table_counts_as_missing():
    for message in (
        'ERROR: relation "news_data" does not exist',
        "Table 'news.news_data' doesn't exist",
        'Table "NEWS_DATA" not found',
        "Invalid object name 'news_data'.",
    ):
        assert MISSING_TABLE.search(message)
    for message in ("host db.example not found", 'database "news" does not exist', "No suitable driver"):
        assert not MISSING_TABLE.search(message)


def test_parquet_serving_table_partitions_by_day(spark, tmp_path):
    table = ParquetServingTable(str(tmp_path / "serving"))
    assert table.read(spark) is None and table.ids(spark) is None
    rows = spark.createDataFrame(
        [("a", "2024-01-01"), ("b", None)], "unique_id string, pubDate string"
    ).selectExpr("unique_id", "CAST(pubDate AS DATE) AS pubDate")
    table.append(rows, 2)
    folders = {name for name in os.listdir(tmp_path / "serving") if name.startswith("pubDate=")}
    assert folders == {"pubDate=2024-01-01", "pubDate=__HIVE_DEFAULT_PARTITION__"}
    assert sorted(r.unique_id for r in table.ids(spark).collect()) == ["a", "b"]


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = checkpoint_root(spark)
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_package_ships_whatever_the_checkpoint_uri(spark, monkeypatch):
    monkeypatch.setattr(session_module, "_SHIPPED", set())
    monkeypatch.setattr(session_module, "checkpoint_root", lambda _: "hdfs://nowhere/checkpoints")
    ship_package(spark)

    def module_of_task(rows):
        import newslake.functions.identity as identity

        yield from (identity.__name__ for _ in rows)

    assert spark.sparkContext.parallelize([1], 1).mapPartitions(module_of_task).collect() == [
        "newslake.functions.identity"
    ]


def test_staged_rows_are_read_back_with_their_schema(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    back = staged(rows.filter("id < 9"), "staged")
    assert back.schema == rows.schema and sorted(map(tuple, back.collect())) == [(1, "a"), (2, None)]
    assert staged(rows.filter("id > 9"), "staged").count() == 0
