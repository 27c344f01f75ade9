"""Command line: list the jobs, or run one over a data folder and store its result.

    python -m ampline list
    python -m ampline run usage_totals --data /data/tables --out /data/reports/usage_totals

With spark-submit, ship the package (``--py-files``) and submit this file.
A job is any documented function in ``ampline.plans`` or
``ampline.streaming`` that takes ``(spark, data_dir)`` plus optional keyword
arguments and returns a DataFrame.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = [
    "ampline.plans.usage",
    "ampline.plans.sketches",
    "ampline.plans.csp1",
    "ampline.plans.csp2",
    "ampline.plans.providers",
    "ampline.plans.mappings",
    "ampline.plans.archive",
    "ampline.plans.stations",
    "ampline.plans.statements",
    "ampline.plans.payloads",
    "ampline.streaming.totals",
    "ampline.streaming.relay",
    "ampline.streaming.pipelines",
]


def jobs() -> dict:
    """Every job function by name."""
    found = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module_name or not fn.__doc__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "data_dir"] and "DataFrame" in str(
                inspect.signature(fn).return_annotation
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ampline", description="Charging-usage jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and store its result as Parquet")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="folder to write the result to")
    run.add_argument("--master", default=None, help="Spark master (default: the submitted one, else all local cores)")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m ampline list'", file=sys.stderr)
        return 2

    from ampline.session import build_session

    spark = build_session(args.master, app=f"ampline-{args.job}")
    registry[args.job](spark, args.data).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
