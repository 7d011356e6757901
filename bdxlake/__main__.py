"""Command line: run one job over a source folder and show or store its result.

    python -m bdxlake list
    python -m bdxlake run contract_page /data/bdx [--show 20] [--out /data/results/page]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from bdxlake.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bdxlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("source", help="folder holding the input tables")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="write the result as parquet to this folder")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    spark = SparkSession.builder.appName(f"bdxlake {args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.source)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
