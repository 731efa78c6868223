"""Command-line interface with one subcommand per job."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from waymark.jobs.ingest import ingest_map
from waymark.jobs.routes import inferred_route_job, route_job
from waymark.jobs.text import line_count_job
from waymark.operators.lines import DEFAULT_SUBSTRINGS
from waymark.queries.catalog import all_queries
from waymark.routing.fewest_hops import MAX_HOPS
from waymark.session import session_builder


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand, creating a Spark session if needed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        args.run(spark or session_builder().getOrCreate(), args)


def _run_routes(spark: SparkSession, args: Namespace) -> None:
    job_args = (
        spark,
        args.map,
        args.requests,
        args.adjacency_out,
        args.routes_out,
        args.max_hops,
    )
    if not args.infer_schema:
        route_job(*job_args, all_ties=args.all_ties, parts=args.parts)
    elif args.all_ties or args.parts:
        raise SystemExit("--infer-schema cannot be combined with --all-ties or --parts")
    else:
        inferred_route_job(*job_args)


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    ingest_map(spark, args.map, args.tables, args.strict)


def _run_count_lines(spark: SparkSession, args: Namespace) -> None:
    for substring, n_lines in line_count_job(spark, args.path, args.needles).collect():
        print(f"{substring}\t{n_lines}")


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result = all_queries()[args.name](spark, args.dataset)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="waymark", description="Road-network analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    routes = subparsers.add_parser(
        "routes", help="write a map's adjacency file and the routes of a request file"
    )
    routes.add_argument("map", help="map XML: a file, a folder or a glob")
    routes.add_argument("requests", help="text file with one '<src> <dst>' per line")
    routes.add_argument("adjacency_out", help="adjacency file to write")
    routes.add_argument("routes_out", help="route file to write")
    routes.add_argument(
        "--max-hops",
        type=int,
        default=MAX_HOPS,
        help="longest route to look for (%(default)s)",
    )
    routes.add_argument(
        "--infer-schema",
        action="store_true",
        help="run the variant for XML of unknown shape",
    )
    routes.add_argument(
        "--all-ties",
        action="store_true",
        help="write all tied routes of a request on its line",
    )
    routes.add_argument(
        "--parts",
        action="store_true",
        help="write folders of sorted parts instead of single files",
    )
    routes.set_defaults(run=_run_routes)

    ingest = subparsers.add_parser(
        "ingest", help="load map XML into node, way and quarantine tables"
    )
    ingest.add_argument("map", help="map XML: a file, a folder or a glob")
    ingest.add_argument("tables", help="folder of the tables")
    ingest.add_argument(
        "--strict", action="store_true", help="fail on a damaged element"
    )
    ingest.set_defaults(run=_run_ingest)

    count_lines = subparsers.add_parser(
        "count-lines", help="count the lines that contain each substring"
    )
    count_lines.add_argument("path", help="text file or folder")
    count_lines.add_argument(
        "needles", nargs="*", default=DEFAULT_SUBSTRINGS, help="substrings to look for"
    )
    count_lines.set_defaults(run=_run_count_lines)

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a dataset folder"
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="a name that 'list' prints"
    )
    query.add_argument("dataset", help="folder of Parquet tables")
    query.add_argument(
        "--out",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser
