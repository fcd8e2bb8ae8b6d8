"""Run one tripmart job from the command line.

    python -m tripmart list
    python -m tripmart run <job> <data_root> <output_path> [--master local[*]]

``run`` computes the job over the data root and writes its result as
Parquet to ``output_path`` (replacing it).  ``spark.checkpoint.dir`` must
name a folder all executors share; ``--checkpoint`` sets it when the
cluster configuration does not.
"""

from __future__ import annotations

import argparse
import inspect

from tripmart.plans import analyses, api, feeds, interval, layout, ml, operations, profiles, revenue, star, star_tests, zones


def available_jobs() -> dict:
    """Every ``*_job(spark, root)`` function of the plan modules, by short name."""
    jobs = {}
    for module in (star, star_tests, interval, revenue, analyses, api, feeds, profiles, zones, layout, ml, operations):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripmart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_root")
    run.add_argument("output_path")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint", default=None)
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return

    from tripmart.session import build_session
    extra = {"spark.checkpoint.dir": args.checkpoint} if args.checkpoint else None
    spark = build_session(master=args.master, extra=extra)
    result = jobs[args.job](spark, args.data_root)
    result.write.mode("overwrite").parquet(args.output_path)


if __name__ == "__main__":
    main()
