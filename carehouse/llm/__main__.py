"""Run one corpus job over a folder of Parquet tables: `python -m carehouse.llm JOB DATA_DIR OUTPUT_DIR`."""

import argparse
from collections.abc import Sequence

from carehouse.llm import queries
from carehouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carehouse.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in queries.JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", metavar="DATA_DIR")
        subparser.add_argument(
            "output_dir",
            metavar="OUTPUT_DIR",
            help="a new folder for the result, as Parquet",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
