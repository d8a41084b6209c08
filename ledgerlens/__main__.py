"""Run the bank-statement job from the command line.

    python -m ledgerlens RAW_LINES OUT_DIR [--start 2023-08-16] [--end 2024-08-16]

RAW_LINES is the stored raw statement lines (Parquet); OUT_DIR receives the curated
ledger, the cheque/credit/debit datasets, the duplicate report and the account totals.
Submit it with spark-submit to run on a cluster; the session's settings come from there.
"""

from __future__ import annotations

import argparse

from ledgerlens.plans.ledger import DEFAULT_END, DEFAULT_START
from ledgerlens.plans.statement_job import output_row_counts, run_statement_job
from ledgerlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("raw_lines")
    parser.add_argument("out_dir")
    parser.add_argument("--start", default=DEFAULT_START)
    parser.add_argument("--end", default=DEFAULT_END)
    parser.add_argument("--curated-format", choices=["csv", "parquet"], default="csv")
    parser.add_argument("--master", default=None, help="only for local runs, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    paths = run_statement_job(spark, args.raw_lines, args.out_dir, args.start, args.end,
                              args.curated_format)
    for row in output_row_counts(spark, paths, args.curated_format).collect():
        print(f"{row['output']}: {row['rows']} rows")


if __name__ == "__main__":
    main()
