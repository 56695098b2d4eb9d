"""Command line: run warehouse loads and reports with spark-submit or python.

    python -m paddock full-load --raw RAW_DIR --warehouse WAREHOUSE_DIR
    python -m paddock load --raw RAW_DIR --warehouse WAREHOUSE_DIR --table results
    python -m paddock promote --warehouse WAREHOUSE_DIR --table results
    python -m paddock history --warehouse WAREHOUSE_DIR
    python -m paddock report driver_most_races --raw RAW_DIR [--out OUT_DIR]

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever spark-submit or the cluster
configures; ``--local`` starts a local session instead.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from paddock import jobs
from paddock.plans.entities import ENTITIES
from paddock.plans.warehouse import Warehouse


def _reports() -> dict:
    """Every job of ``(spark, folder)`` in :mod:`paddock.jobs`; those named ``csv_…`` read
    CSV extracts, all others Parquet."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if (params[:2] == ["spark", "raw_dir"] or name.startswith("csv_")) and name not in ("raw", "gold", "raw_tables"):
            out[name] = fn
    return out


#: The longest report that is printed; longer ones are written.
PRINTED_ROWS = 1000


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paddock")
    parser.add_argument("--local", action="store_true", help="start a local[*] session")
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-load", help="load every extract, then promote gold tables")
    load = sub.add_parser("load", help="load one extract into silver")
    promote = sub.add_parser("promote", help="promote one silver table to gold")
    history = sub.add_parser("history", help="show the load history")
    report = sub.add_parser("report", help="run a report over raw extracts")
    for p in (full, load):
        p.add_argument("--raw", required=True)
        p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    for p in (full, load, promote, history):
        p.add_argument("--warehouse", required=True)
    load.add_argument("--table", required=True, choices=sorted(ENTITIES))
    promote.add_argument("--table", required=True, choices=sorted(ENTITIES))
    report.add_argument("name", choices=sorted(_reports()))
    report.add_argument("--raw", required=True)
    report.add_argument("--out", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    if args.local:
        from paddock.session import local_session
        spark = local_session()
    else:
        spark = SparkSession.builder.appName("paddock").getOrCreate()

    if args.command == "report":
        df = _reports()[args.name](spark, args.raw)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            rows = df.take(PRINTED_ROWS + 1)
            if len(rows) > PRINTED_ROWS:
                parser.error(f"{args.name} has more than {PRINTED_ROWS} rows; name a folder with --out")
            spark.createDataFrame(rows, df.schema).show(len(rows), truncate=False)
        return 0
    wh = Warehouse(spark, args.warehouse)
    if args.command == "full-load":
        loaded = wh.full_load(args.raw, fmt=args.format)
        loaded.show(loaded.count(), truncate=False)
    elif args.command == "load":
        load_id, added = wh.load_file(args.table, args.raw, args.format)
        print(f"{wh.label('silver', args.table)}: load {load_id} added {added} rows")
    elif args.command == "promote":
        load_id, added = wh.promote(args.table)
        print(f"{wh.label('gold', args.table)}: load {load_id} added {added} rows")
    elif args.command == "history":
        loads = wh.history()
        loads.orderBy("table_name", "load_id").show(loads.count(), truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
