"""Command line: run one job over a data folder and write or show its result.

    python -m learnlytics JOB DATA_FOLDER [--out PATH] [--show N] [--work PATH] [--master URL]

JOB is a job name such as ``group_counts``, ``prepare_enrolments`` or
``run_experiment``; ``python -m learnlytics --list`` prints them all. Fits,
streams and the ingest continue from the ``--work`` folder of an earlier run.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = [
    "learnlytics.plans.exploration",
    "learnlytics.plans.features",
    "learnlytics.plans.prepare",
    "learnlytics.plans.evaluation",
    "learnlytics.plans.monitoring",
    "learnlytics.plans.history",
    "learnlytics.plans.networks",
    "learnlytics.plans.ingest",
    "learnlytics.plans.arrivals",
    "learnlytics.plans.training",
    "learnlytics.streaming.jobs",
]


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="learnlytics", description="Run a learnlytics job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--work", help="folder for the job's state; a later run with the same one continues from it")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    from learnlytics.session import build_session

    spark = build_session(args.master)
    job = available[args.job]
    if args.work and "out" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no state to continue from")
    result = job(spark, args.data, **({"out": args.work} if args.work else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
