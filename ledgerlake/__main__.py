"""Run one job by name: ``python -m ledgerlake JOB DATA_DIR [--out PATH] [--param NAME=VALUE ...]``.

The job's result is written as Parquet to ``--out`` (a new folder), or its first rows are shown. Parameters are
passed to the job as keyword arguments; integers and ``true``/``false`` are converted, anything else stays text.
"""

from __future__ import annotations

import argparse

from ledgerlake.plans import analytics, backup_cycle, backups, changes, commissions, duplicates, governance, management, reports, upkeep, warehouse
from ledgerlake.session import build_session
from ledgerlake.streaming import activity, jobs, statement_alerts

MODULES = (
    reports, commissions, analytics, changes, backups, backup_cycle, management, duplicates, upkeep, governance, warehouse,
    jobs, statement_alerts, activity,
)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def job_names() -> list[str]:
    """Every job the runner can start: public functions of the job modules taking ``(spark, data_dir, ...)``."""
    import inspect

    names = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                names.append(name)
    return sorted(names)


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    if argv is None:
        import sys

        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print("\n".join(job_names()))
        return
    parser = argparse.ArgumentParser(prog="python -m ledgerlake", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    result = find_job(args.job)(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
