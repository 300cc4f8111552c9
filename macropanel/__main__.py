"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files macropanel.zip macropanel/__main__.py <job> <tables_dir> <output_dir>
    python -m macropanel --list

``<job>`` is any function of ``macropanel.jobs`` taking ``(spark, tables_dir)``
or one of the streaming jobs; the result replaces ``<output_dir>``. Jobs that have
run parameters take them as options, for example ``--run-time 2026-07-01T06:00:00+00:00``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime, timezone

from macropanel import jobs
from macropanel.streaming import maintenance as stream_maintenance
from macropanel.streaming import payloads as stream_payloads
from macropanel.streaming import readings as stream_readings
from macropanel.streaming import silence as stream_silence


def available_jobs() -> dict:
    found = {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }
    found["readings_stream_latest"] = stream_readings.readings_stream_latest_job
    found["arrival_daily_counts"] = stream_readings.arrival_daily_counts_job
    found["overdue_series_alerts"] = stream_silence.overdue_series_alerts_job
    found["stream_store_compaction"] = stream_maintenance.stream_store_compaction_job
    found["payload_stream_ingest"] = stream_payloads.payload_stream_ingest_job
    return dict(sorted(found.items()))


def moment(text: str) -> datetime:
    """An ISO 8601 time; without an offset it is in UTC."""
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


PARAMETERS = {"source_label": str, "run_time": moment, "as_of": moment, "since": moment, "base_url": str, "partitions": int, "max_attempts": int}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="macropanel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    for name, kind in PARAMETERS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, help="run parameter of the jobs that have it")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.tables_dir or not args.output_dir:
        parser.error("give a known job, a tables folder and an output folder")
    given = {name: getattr(args, name) for name in PARAMETERS if getattr(args, name) is not None}
    if unknown := sorted(given.keys() - inspect.signature(registry[args.job]).parameters.keys()):
        parser.error(f"{args.job} has no parameter {', '.join(unknown)}")
    from macropanel.session import build_session

    spark = build_session(app_name=f"macropanel-{args.job}")
    registry[args.job](spark, args.tables_dir, **given).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
