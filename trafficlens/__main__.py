"""Run one job over a folder of input tables and write its result as Parquet.

    python -m trafficlens build_hotspots /data/tables /data/out/hotspots
    spark-submit --py-files trafficlens.zip -m trafficlens plan_routes /data/tables /data/out/routes

``--list`` prints the job names. The session is taken from the environment
(``spark-submit`` settings); without one a local session is started.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from trafficlens.plans import cards, jobs
from trafficlens.streaming import feed as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, cards, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "root"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trafficlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder of input tables")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables or not args.output:
        parser.error("give a job name, a folder of tables and an output path (see --list)")
    spark = SparkSession.getActiveSession()
    if spark is None:
        from trafficlens.session import local_session
        spark = local_session()
    registry[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
