"""Run one ledger job from the command line.

    python -m ledgerspark JOB LEDGER_DIR [--out PATH] [--show N] [NAME=VALUE ...]
    spark-submit --py-files ledgerspark.zip ledgerspark/cli.py JOB LEDGER_DIR --out PATH

JOB is a job name such as dashboard, receivables_aging or checkout_batch
(``--list`` prints them all). Without ``--out`` the first rows are shown;
with it the result is written as Parquet to a path that must not exist. NAME=VALUE
sets a parameter of the job, such as as_of=2024-11-30 or customer_id=7.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans import batches, business_day, changes, reads, storage, streams


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every runnable job by name."""
    found = {}
    for module in (reads, changes, batches, business_day, storage, streams):
        for name, fn in vars(module).items():
            if name.startswith("run_") and callable(fn):
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def parameters(job: Callable) -> dict[str, type]:
    """What a job takes besides the session and the ledger folder."""
    rest = list(inspect.signature(job).parameters.values())[2:]
    return {p.name: int if str(p.annotation).startswith("int") else str for p in rest}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerspark", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("ledger_dir", nargs="?")
    parser.add_argument("values", nargs="*", metavar="NAME=VALUE", help="parameters of the job")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_intermixed_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}", *parameters(fn))
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.ledger_dir:
        parser.error("LEDGER_DIR is required")
    takes = parameters(available[args.job])
    given = dict(value.partition("=")[::2] for value in args.values)
    if unknown := given.keys() - takes.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}; it takes {', '.join(takes) or 'nothing'}")
    spark = SparkSession.builder.appName(f"ledgerspark-{args.job}").getOrCreate()
    result = available[args.job](spark, args.ledger_dir, **{name: takes[name](value) for name, value in given.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
