"""Run a ready-made corpus query, and publish its result as the next version of a folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tripgauge.llm.queries import QUERIES
from tripgauge.session import get_or_create_session
from tripgauge.sources.folders import Folder


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m tripgauge.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--tables", required=True, help="a folder of NAME.parquet tables"
    )
    parser.add_argument("--output", required=True, help="the folder of versions")
    args = parser.parse_args(argv)

    spark = get_or_create_session(f"tripgauge {args.query}")
    with Folder(spark, args.output).publish() as version:
        version.write_table("result", queries_by_name[args.query](spark, args.tables))


if __name__ == "__main__":
    main()
