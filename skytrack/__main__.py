"""Run one job from the command line.

    python -m skytrack ongoing_by_airline /data/landed --as-of 1778414400 --show 20
    python -m skytrack airport_traffic /data/landed --output /data/reports/airport_traffic

``--output`` writes the result as Parquet (replacing that folder); without
it, the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from skytrack import jobs
from skytrack.session import build_session


def _runners() -> dict:
    return {
        name: fn for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    runners = _runners()
    parser = argparse.ArgumentParser(prog="python -m skytrack", description="Run a skytrack job.")
    parser.add_argument("job", choices=sorted(runners))
    parser.add_argument("root", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--as-of", type=int, help="report instant, UTC epoch seconds")
    parser.add_argument("--hub", help="hub airport ICAO code, for hops_from_hub")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for instance local[8]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    runner = runners[args.job]
    kwargs = {}
    if args.as_of is not None:
        if "as_of" not in inspect.signature(runner).parameters:
            parser.error(f"{args.job} takes no --as-of")
        kwargs["as_of"] = args.as_of
    if args.hub is not None:
        if "hub" not in inspect.signature(runner).parameters:
            parser.error(f"{args.job} takes no --hub")
        kwargs["hub"] = args.hub
    result = runner(spark, args.root, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
