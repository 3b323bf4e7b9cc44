"""Command line: run one job over a folder of tables and write or show its result.

    python -m adcwatch list
    python -m adcwatch run signal_window_metrics --tables /data/adc --out /data/out/metrics
    spark-submit adcwatch/__main__.py run signal_quality_job --tables /data/adc --target /data/results
    spark-submit adcwatch/__main__.py run scheduled_quality_runs --source lake.adc_samples --source-format table \
        --target /data/results --min-rows 1000
    spark-submit adcwatch/__main__.py stream window_metrics --landing /data/landing --out /data/live \
        --checkpoints /data/checkpoints/live
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from adcwatch.plans import diagnosis, incremental, jobs, learning, metrics, raw, registry, retention, schedule, stored, tables, upkeep, windows

MODULES = (metrics, registry, windows, diagnosis, raw, stored, jobs, tables, incremental, schedule, retention, upkeep, learning)


def available() -> dict:
    """Every job: a public function of a plans module whose first two parameters are the
    session and the tables folder."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def job_options(fn, given: list[str]) -> dict:
    """The job's own parameters from the command line: ``min_rows`` is ``--min-rows``."""
    parser = argparse.ArgumentParser(prog=f"adcwatch run {fn.__name__}")
    for name, parameter in list(inspect.signature(fn).parameters.items())[2:]:
        kind = next((k for k in (int, float) if k.__name__ in str(parameter.annotation) or type(parameter.default) is k), str)
        if isinstance(parameter.default, dt.datetime):
            kind = dt.datetime.fromisoformat
        parser.add_argument(f"--{name.replace('_', '-')}", dest=name, type=kind, default=argparse.SUPPRESS, help=f"default: {parameter.default}")
    return vars(parser.parse_args(given))


STREAMS = ("window_metrics", "anomaly_alerts", "capture_sessions", "raw_ingest", "device_last_seen")


def start_stream(spark, name: str, landing: str, out: str, checkpoints: str, files_per_trigger: int = 100) -> list:
    """Start one streaming job's queries."""
    from adcwatch.streaming import jobs as streaming

    n = files_per_trigger
    if name == "window_metrics":
        return streaming.start_window_metrics(spark, landing, out, checkpoints, n)
    if name == "anomaly_alerts":
        return [streaming.start_anomaly_alerts(spark, out, checkpoints)]
    if name == "capture_sessions":
        return streaming.start_sessions(spark, landing, out, checkpoints, n)
    if name == "raw_ingest":
        return streaming.start_raw_ingest(spark, landing, out, checkpoints, n)
    if name == "device_last_seen":
        return [streaming.start_device_last_seen(spark, landing, out, checkpoints, n)]
    raise ValueError(f"unknown stream {name}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="adcwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job; its own parameters follow as --name value", allow_abbrev=False)
    run.add_argument("job")
    run.add_argument("--tables", default=".", help="folder holding <table>.parquet (default: this one)")
    run.add_argument("--out", help="write the result here as Parquet (default: show it)")
    run.add_argument("--master", help="Spark master, for runs outside spark-submit")
    stream = sub.add_parser("stream", help="run one streaming job")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--landing", help="folder (or glob) where sample files arrive")
    stream.add_argument("--out", required=True, help="folder of the job's output tables")
    stream.add_argument("--checkpoints", required=True, help="shared folder for the queries' progress")
    stream.add_argument("--drain", action="store_true", help="process the files present now, then stop")
    stream.add_argument("--files-per-trigger", type=int, default=100, help="files per micro-batch")
    stream.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args, rest = parser.parse_known_args(argv)
    if rest and args.command != "run":
        parser.error(f"unknown arguments: {' '.join(rest)}")

    if args.command == "stream":
        from adcwatch.session import build_session
        from adcwatch.streaming.jobs import drain

        if args.name != "anomaly_alerts" and not args.landing:
            parser.error("--landing is required")
        queries = start_stream(build_session(master=args.master), args.name, args.landing, args.out, args.checkpoints,
                               args.files_per_trigger)
        if args.drain:
            drain(queries)
        else:
            queries[0].sparkSession.streams.awaitAnyTermination()
        return 0

    registry_of_jobs = available()
    if args.command == "list":
        for name, fn in sorted(registry_of_jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry_of_jobs:
        parser.error(f"unknown job {args.job}")
    from adcwatch.session import build_session

    fn = registry_of_jobs[args.job]
    options = job_options(fn, rest)
    result = fn(build_session(master=args.master), args.tables, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print("At most 50 rows follow; --out writes all.")
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
