"""Command line: ingest the newest landed copy of each page in a range under one run id."""

from __future__ import annotations

import argparse

from platewatch.operators.ingest import ingest_page_range
from platewatch.session import build_session
from platewatch.sources.tables import read_pages


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--tables", required=True, help="folder holding landed_pages")
    parser.add_argument("--start", type=int, default=1)
    parser.add_argument("--end", type=int, default=1)
    parser.add_argument("--run-id", required=True)
    parser.add_argument("--reports", required=True, help="report table folder")
    parser.add_argument("--quarantine", required=True, help="quarantine table folder")
    parser.add_argument("--yields", required=True, help="folder for the rows found and saved per page")
    args = parser.parse_args(argv)
    spark = build_session()
    pages = read_pages(spark, args.tables)
    rows = ingest_page_range(pages, args.start, args.end, args.run_id, args.reports, args.quarantine,
                             yields_path=args.yields)
    print(f"run {args.run_id}: {rows.count()} rows stored")


if __name__ == "__main__":
    main()
