"""Command line: run a scheduled cycle, the news stream, or one job over a data folder.

    python -m newslake ingest --lake URI --feeds URI [--landing URI] [--scorer model|words]
    python -m newslake cycle  --lake URI --polls URI [--run-ts TEXT]
    python -m newslake stream --lake URI --landing URI --checkpoint URI [--every "30 minutes"]
    python -m newslake job NAME --data DIR [--out URI]

``ingest`` is the scheduled run: it fetches every active feed and brings a lasting lake
up to date.  With ``spark.newslake.serving.url`` set, stories are published to that database.

Under ``spark-submit`` the session comes from the submit settings; run
locally it is a ``local[*]`` session.
"""

from __future__ import annotations

import argparse
import importlib
from dataclasses import replace

from pyspark.sql import SparkSession

from newslake.functions.sentiment import chosen_scorer
from newslake.plans import pipeline
from newslake.plans.ingest import ingest_once
from newslake.session import build_session, ship_package
from newslake.sources.serving import configured_serving

JOB_MODULES = ("dashboards", "reports", "approx", "pipeline", "maintenance", "corrections", "stories", "sentiment", "ingest", "streams")


def find_job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"newslake.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def session() -> SparkSession:
    active = SparkSession.getActiveSession()
    return active or build_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="newslake")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="fetch every active feed and land it through all layers")
    ingest.add_argument("--lake", required=True)
    ingest.add_argument("--feeds", required=True, help="Parquet registry of feeds: source, url, active")
    ingest.add_argument("--landing", default=None, help="also append the fetched polls here")
    ingest.add_argument("--scorer", choices=("model", "words"), default="model", help="the configured tone model, or word counts")
    cyc = sub.add_parser("cycle", help="land polls through bronze, silver, gold and serving once")
    cyc.add_argument("--lake", required=True)
    cyc.add_argument("--polls", required=True)
    cyc.add_argument("--run-ts", default=None)
    stream = sub.add_parser("stream", help="run the news stream over a landing folder of polls")
    stream.add_argument("--lake", required=True)
    stream.add_argument("--landing", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--every", default=None, help='processing-time trigger, e.g. "30 minutes"; default: drain and stop')
    job = sub.add_parser("job", help="run one job over a folder of tables and write its result")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--out", default=None, help="write the result as Parquet here; default: show it")
    args = parser.parse_args(argv)

    spark = session()
    ship_package(spark)
    if args.command == "ingest":
        scorer = chosen_scorer(spark, args.scorer)
        lake = pipeline.Lake.at(args.lake, serving=configured_serving(spark))
        run = replace(lake, work=lake.staging("run"))  # so that only this run's batches are dropped
        try:
            for row in ingest_once(spark, spark.read.parquet(args.feeds), run, args.landing, scorer).collect():
                print(f"{row.layer}: {row.rows_appended} rows appended")
        finally:
            run.drop_staging(spark)
    elif args.command == "cycle":
        lake = pipeline.Lake.at(args.lake, serving=configured_serving(spark))
        results = pipeline.cycle(spark, spark.read.parquet(args.polls), lake, run_ts=args.run_ts)
        for r in results:
            print(f"{r.layer}: {r.appended} rows appended")
    elif args.command == "stream":
        from newslake.streaming.news_stream import start_news_stream
        from newslake.streaming.sources import poll_stream

        query = start_news_stream(
            spark,
            poll_stream(spark, args.landing),
            pipeline.Lake.at(args.lake, serving=configured_serving(spark)),
            args.checkpoint,
            available_now=args.every is None,
            processing_time=args.every,
        )
        query.awaitTermination()
    else:
        result = find_job(args.name)(spark, args.data)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
