"""Run one job from the command line and write or show its result.

    python -m shelfcast model_leaderboard --feeds /data/feeds --show 20
    spark-submit --py-files shelfcast.zip shelfcast/__main__.py replenishment_plan \
        --feeds /data/feeds --out /data/out/recommendations

Jobs are the public functions of the modules in ``shelfcast.plans``; the
result is written as Parquet with ``--out``, or shown with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from shelfcast.session import WORK_DIR_KEY, build_session

JOB_MODULES = (
    "quality",
    "features",
    "replenishment",
    "reporting",
    "insights",
    "modelling",
    "publishing",
    "streaming_jobs",
    "forecast_job",
)


def jobs() -> dict:
    """Job name -> function, from the job modules."""
    found = {}
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(f"shelfcast.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="shelfcast", description="Run one shelfcast job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--feeds", required=True, help="folder holding the feed Parquet files")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--work-dir", help="shared folder for tables the job writes")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.work_dir:
        spark.conf.set(WORK_DIR_KEY, args.work_dir)
    result = available[args.job](spark, args.feeds)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
