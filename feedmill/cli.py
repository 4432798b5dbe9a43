"""Command-line interface to list and run jobs, write the feed catalog and find unused folders."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime
from typing import get_args

from feedmill.functions.times import utc_now
from feedmill.registry import JOBS, STEPS
from feedmill.session import build_session
from feedmill.sources import folders
from feedmill.sources.catalog import catalog_table, read_catalog_files
from feedmill.sources.tables import open_stored


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="feedmill", description="JSON feeds in, keyed warehouse tables out."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=JOBS | STEPS, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--out", help="the folder for the tables that the job keeps"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another parameter of the job",
    )
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )
    run_parser.set_defaults(command=_run)

    catalog_parser = subparsers.add_parser(
        "catalog", help="store the feed catalog that configuration files describe"
    )
    catalog_parser.add_argument("--endpoints", required=True)
    catalog_parser.add_argument("--mappings")
    catalog_parser.add_argument("--out", required=True)
    catalog_parser.set_defaults(command=_catalog)

    unused_parser = subparsers.add_parser(
        "unused", help="print the old versions and purged days that can be removed"
    )
    unused_parser.add_argument("folder")
    unused_parser.set_defaults(command=_unused)

    options = parser.parse_args(argv)
    options.command(options)


def parse_job_arguments(
    job: Callable, out_dir: str | None, overrides: Sequence[str]
) -> dict:
    """Parse ``NAME=VALUE`` overrides into keyword arguments for ``job``.

    A dotted path such as ``service.lanes=2`` overrides one field of a dataclass parameter.
    ``now`` defaults to the current UTC time.
    """
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    kwargs = {"now": utc_now()} if "now" in parameters else {}
    if out_dir and "out_dir" not in parameters:
        raise SystemExit(
            f"{job.__name__} keeps no tables; use --save to write its result"
        )
    if out_dir:
        kwargs["out_dir"] = out_dir
    for override in overrides:
        path, _, text = override.partition("=")
        name, *subpath = path.split(".")
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it has {list(parameters)}"
            )
        parameter = parameters[name]
        try:
            kwargs[name] = _apply_override(
                kwargs.get(name, parameter.default), parameter.annotation, subpath, text
            )
        except ValueError as error:
            raise SystemExit(f"cannot set {path} to {text!r}: {error}") from None
    if missing := [
        name
        for name, p in parameters.items()
        if p.default is p.empty and name not in kwargs
    ]:
        raise SystemExit(
            f"{job.__name__} needs {missing}; give out_dir with --out and the others with --set"
        )
    return kwargs


def _apply_override(
    current: object, annotation: object, path: list[str], text: str
) -> object:
    if path:
        name, *subpath = path
        if not is_dataclass(current) or name not in current.__annotations__:
            raise SystemExit(
                f"there is no setting {name!r} in {type(current).__name__}"
            )
        return replace(
            current,
            **{
                name: _apply_override(
                    getattr(current, name), current.__annotations__[name], subpath, text
                )
            },
        )
    if annotation in (str, str | None):
        return text
    for date_type in (datetime, date):
        if date_type in (annotation, *get_args(annotation)):
            return date_type.fromisoformat(text)
    return json.loads(text)


def _list(options: argparse.Namespace) -> None:
    for name, job in (JOBS | STEPS).items():
        print(f"{name:28}{job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = (JOBS | STEPS)[options.job]
    kwargs = parse_job_arguments(job, options.out, options.set)
    result = job(build_session(), options.data, **kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _catalog(options: argparse.Namespace) -> None:
    spark = build_session()
    feeds = read_catalog_files(spark, options.endpoints, options.mappings)
    open_stored(spark, options.out, "feed_catalog").replace(catalog_table(spark, feeds))


def _unused(options: argparse.Namespace) -> None:
    spark = build_session()
    for name in folders.children(spark, options.folder):
        for path in open_stored(spark, options.folder, name).unused_folders():
            print(path)
