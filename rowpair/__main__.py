"""Command line: run the pairing job on two folders.

    python -m rowpair --type1-folder L --type2-folder R --output-folder O \
        [--errors-folder E] [--seed N] [--shards K] [--keep-unmatched]

It writes O/associatedResult.csv (or K files with --shards), and with an
errors folder also the rejected lines. All options combine. Spark settings (master, memory,
spark.checkpoint.dir) come from the usual places: spark-submit options,
spark-defaults.conf or the environment.
"""

from __future__ import annotations

import argparse
import sys

from rowpair.operators.schema import HeaderError
from rowpair.plans.associate import run_pairing_job
from rowpair.session import build_session


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="rowpair", description="Pair the lines of two CSV folders on a discovered key.")
    p.add_argument("--type1-folder", required=True, help="left folder: every line gets one partner")
    p.add_argument("--type2-folder", required=True, help="right folder: partners are drawn from it")
    p.add_argument("--output-folder", required=True, help="receives associatedResult.csv")
    p.add_argument("--errors-folder", default=None, help="receives the rejected lines as JSON lines")
    p.add_argument("--seed", type=int, default=None, help="fixes the random draw; omit for a fresh one")
    p.add_argument("--shards", type=int, default=None, help="write this many files instead of one")
    p.add_argument("--keep-unmatched", action="store_true", help="write unmatched left lines alone")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    spark = build_session()
    try:
        results, rejects = run_pairing_job(
            spark, args.type1_folder, args.type2_folder, args.output_folder,
            errors_folder=args.errors_folder, seed=args.seed, shards=args.shards, keep_unmatched=args.keep_unmatched,
        )
    except HeaderError as e:
        print(f"rowpair: {e}", file=sys.stderr)
        return 2
    for path in results + rejects:
        print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
