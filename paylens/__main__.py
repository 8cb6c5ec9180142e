"""Command line: ``python -m paylens load <raw_dir> <warehouse_dir>``.

Runs the whole load and exits with status 0 exactly when every quality rule
passed (1 otherwise), printing the per-table report and the gate.
"""

from __future__ import annotations

import argparse
import sys

from paylens.plans import jobs, tree
from paylens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paylens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("load", help="load raw listings into a new published warehouse version")
    run.add_argument("raw_dir")
    run.add_argument("warehouse_dir")
    run.add_argument("--require-pass", action="store_true", help="publish only when every rule passes")
    run.add_argument("--tree", action="store_true", help="raw_dir is a folder tree of *.json files with a state_registry.parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    source = tree.source_from_tree(spark, args.raw_dir, f"{args.raw_dir}/state_registry.parquet") if args.tree else args.raw_dir
    report, verdict = jobs.load_version(spark, source, args.warehouse_dir, require_pass=args.require_pass)
    report.show(truncate=False)
    verdict.show(truncate=False)
    return 0 if verdict.first()["all_passed"] else 1


if __name__ == "__main__":
    sys.exit(main())
