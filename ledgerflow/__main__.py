"""Command line for scheduled runs, e.g. ``spark-submit --py-files ledgerflow.zip run.py etl ...``.

    python -m ledgerflow etl        DATA WAREHOUSE   clean the landed feed and append it
    python -m ledgerflow load-runs  DATA WAREHOUSE   run every delivered file in order
    python -m ledgerflow segment    DATA WAREHOUSE   score, validate, replace the tables
    python -m ledgerflow refresh    DATA WAREHOUSE   load all files, rescore and report
    python -m ledgerflow query NAME DATA OUT         write one query's rows as Parquet

With ``--publish DATABASE``, etl, segment and refresh let that database's tables read the output that they
replaced (rejected_transactions, customers, rfm_scores, portfolio_summary), so readers need only a table's name.

The session comes from the environment (``spark-submit`` settings or Spark defaults).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _query(name: str):
    from ledgerflow.plans import (
        behaviour, corrections, customers, dashboard, etl, history, line_trail, refresh, segmentation, trials,
    )

    for module in (behaviour, etl, segmentation, refresh, customers, corrections, trials, history, line_trail, dashboard):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith(("run_", "write_", "_")):
            return fn
    raise SystemExit(f"unknown query: {name}")


def _run(spark: SparkSession, args: argparse.Namespace) -> dict:
    from ledgerflow.plans import etl, refresh, segmentation
    from ledgerflow.sources.catalog import REJECTS_FORMAT, publish

    tables, rejects = {}, {}
    if args.command == "etl":
        run = etl.run_etl(spark, args.data, args.warehouse)
        rejects = {"rejected_transactions": run.rejects_path}
        summary = {"inserted": run.inserted, "rejects": run.rejects_path, **run.audit.first().asDict()}
    elif args.command == "load-runs":
        load = etl.run_load_runs(spark, args.data, args.warehouse)
        summary = {"appended": load.appended, "runs": load.runs_path, "rejects": load.rejects_path}
    elif args.command == "segment":
        run = segmentation.run_segmentation(spark, args.data, args.warehouse)
        tables = run.written
        summary = {"written": run.written, "violations": run.violations.count()}
    elif args.command == "refresh":
        run = refresh.run_portfolio_refresh(spark, args.data, args.warehouse)
        tables = {name: run.written[name] for name in ("rfm_scores", "portfolio_summary") if name in run.written}
        summary = {"appended": run.appended, "written": run.written, "violations": run.violations.count()}
    else:
        _query(args.name)(spark, args.data).write.mode("errorifexists").parquet(args.out)
        summary = {"query": args.name, "out": args.out}
    if getattr(args, "publish", None):
        publish(spark, args.publish, tables)
        publish(spark, args.publish, rejects, **REJECTS_FORMAT)
    return summary


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("etl", "load-runs", "segment", "refresh"):
        p = sub.add_parser(command)
        p.add_argument("data")
        p.add_argument("warehouse")
        if command != "load-runs":
            p.add_argument("--publish", metavar="DATABASE")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("data")
    q.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerflow-{args.command}").getOrCreate()
    from ledgerflow.plans.lineage import run_scope

    with run_scope(spark):
        summary = _run(spark, args)
    print(json.dumps(summary, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
