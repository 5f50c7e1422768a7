"""Command line: run one job over a tables folder and show or save its result.

    python -m stormline list
    python -m stormline daily_summary /data/weather --show 20
    python -m stormline daily_summary /data/weather --out /data/out/daily_summary
"""

from __future__ import annotations

import argparse

from stormline.plans.registry import JOBS
from stormline.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stormline")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--replace", action="store_true", help="replace the --out folder if it exists")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name, fn in JOBS.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
