"""Run one job over a folder of trade tables.

    python -m tickbook <job> <tables_dir> [--as-of ISO] [--out PATH] [--show N]

The result is written as Parquet to ``--out`` when given, else its first rows
are printed.  ``python -m tickbook --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from tickbook.plans import ingest_jobs, jobs, lake_jobs, storage_jobs, stream_jobs, variant_jobs
from tickbook.session import build_session


def available_jobs() -> dict:
    out = {}
    for module in (jobs, ingest_jobs, lake_jobs, storage_jobs, stream_jobs, variant_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and [p.name for p in params[:2]] == ["spark", "tables_dir"]
                    and all(p.default is not p.empty for p in params[2:])):
                out[name.removesuffix("_job")] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickbook", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("--as-of", dest="as_of", help="instant playing 'now' (ISO 8601, UTC if no zone)")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if not args.tables_dir:
        parser.error("tables_dir is required")
    fn = registry[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    spark = build_session(args.master, app_name=f"tickbook-{args.job}")
    df = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
