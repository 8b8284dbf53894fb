"""Run one ringlens job on a data folder from the command line.

    python -m ringlens JOB DATA_DIR [--out PATH] [--show N] [--master local[8]]

JOB is the name of a job function in one of the modules of ``ringlens.plans``
or ``ringlens.streaming``, for example ``rank_overdue_contacts`` or
``build_call_graph``.  The result is
printed (``--show`` rows) and, with ``--out``, written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ("ringlens.plans.reports", "ringlens.plans.exports", "ringlens.plans.builds",
           "ringlens.plans.batches", "ringlens.plans.subscribers", "ringlens.plans.circles",
           "ringlens.streaming.report_stream", "ringlens.streaming.alert_stream")


def find_job(name: str):
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module_name:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ringlens", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None,
                        help="run a local session (e.g. local[8]) instead of the configured one")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession
    if args.master:
        from ringlens.session import local_session
        spark = local_session(cores=args.master.removeprefix("local[").rstrip("]"))
    else:
        spark = SparkSession.builder.getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
