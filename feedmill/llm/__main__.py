"""Run one text query from the command line and write its result as Parquet."""

import argparse
import inspect

from feedmill.llm import queries
from feedmill.session import build_session


def main(argv: list[str] | None = None) -> None:
    members = inspect.getmembers(queries, inspect.isfunction)
    names = [
        name
        for name, query in members
        if query.__module__ == queries.__name__ and not name.startswith("_")
    ]
    parser = argparse.ArgumentParser(prog="feedmill.llm", description=__doc__)
    parser.add_argument("query", choices=names)
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument(
        "--save", required=True, metavar="PATH", help="a new folder for the result"
    )
    args = parser.parse_args(argv)
    getattr(queries, args.query)(build_session(), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
