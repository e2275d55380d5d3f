"""Run one corpus plan on a folder of tables: `python -m auditlake.llm PLAN --data DIR`."""

from __future__ import annotations

import argparse

from auditlake.llm import plans
from auditlake.session import build_session

PLANS = (
    plans.context_tree_scores,
    plans.quality_scores,
    plans.toxicity_scores,
    plans.exact_copies,
    plans.near_copies,
    plans.top_neighbours,
    plans.pseudonymized_documents,
    plans.source_mix,
    plans.packed_sequences,
    plans.archived_pages,
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="auditlake.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        command = commands.add_parser(
            plan.__name__, help=plan.__doc__, description=plan.__doc__
        )
        command.set_defaults(plan=plan)
        command.add_argument(
            "--data", required=True, help="a folder of <table>.parquet"
        )
        command.add_argument(
            "--output", help="a new folder for the result; else rows are shown"
        )
        command.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args()
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    result = args.plan(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
