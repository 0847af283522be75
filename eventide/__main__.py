"""Command line: run one job, or a job spec, over a folder of topic tables.

    python -m eventide list
    python -m eventide run JOB TABLES OUT        # writes the job's result as parquet to OUT
    python -m eventide spec SPEC.yaml TABLES OUT # writes each named result to OUT/<name>

The session is the one ``spark-submit`` provides (or a local one).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from eventide.plans import (changelogs, descriptors, enrichment, ingest, jobspec, landing, metrics, ordering,
                            privacy, publish, streams, windowed)

MODULES = (metrics, ingest, enrichment, ordering, windowed, changelogs, descriptors, privacy, publish, landing,
           streams, jobspec)


def jobs() -> dict:
    """Every job function: public, defined in a plans module, taking ``(spark, tables)`` first."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "tables"] and len(required) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventide")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("out")
    spec = sub.add_parser("spec")
    spec.add_argument("spec")
    spec.add_argument("tables")
    spec.add_argument("out")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(sorted(jobs())))
        return 0
    from eventide.session import build_session
    spark = build_session()
    if args.cmd == "run":
        job = jobs().get(args.job)
        if job is None:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        job(spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return 0
    for name, df in jobspec.run_job(spark, args.spec, args.tables).items():
        df.write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}/{name}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
