"""Command line: build the model, run one job, or keep the model current from landing files.

    python -m lodgeline.cli build --input /data/extract --output /data/model
    python -m lodgeline.cli run cancellation_rate_by_segment --input /data/extract --output /data/out
    python -m lodgeline.cli stream --landing /data/landing --output /data/live --checkpoint /data/ckpt
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from lodgeline.plans import (approx, audits, cleaning, dimensions, identities, metrics, pipeline, profiling,
                             propensity, reservations, staging)
from lodgeline.session import build_session
from lodgeline.sources.sinks import write_table
from lodgeline.sources.tables import read_bookings, read_country_codes
from lodgeline.streaming import model_updates

JOB_MODULES = [approx, audits, cleaning, dimensions, identities, metrics, profiling, propensity, reservations,
               staging]


def batch_jobs() -> dict:
    """Every job of the plans modules: a function of (spark, root) returning a DataFrame."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_root = [p.name for p in params[:2]] == ["spark", "root"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_root and rest_optional and sig.return_annotation in ("DataFrame", DataFrame):
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="lodgeline")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="stage, build, audit and write the whole model")
    b.add_argument("--input", required=True)
    b.add_argument("--output", required=True)
    r = sub.add_parser("run", help="run one job and write its result as Parquet")
    r.add_argument("job", choices=sorted(batch_jobs()))
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)
    s = sub.add_parser("stream", help="append landed extract files to the model (available-now run)")
    s.add_argument("--landing", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--files-per-batch", type=int, default=None)
    args = parser.parse_args(argv)

    spark = build_session("lodgeline")
    if args.command == "build":
        counts = pipeline.run_pipeline(spark, read_bookings(spark, args.input), read_country_codes(spark, args.input),
                                       args.output)
        counts.show(truncate=False)
    elif args.command == "run":
        result = batch_jobs()[args.job](spark, args.input)
        write_table(result, args.output, args.job)
    else:
        model_updates.run_model_updates(spark, args.landing, args.output, args.checkpoint, args.files_per_batch)


if __name__ == "__main__":
    main()
