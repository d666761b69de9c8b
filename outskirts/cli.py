"""Command-line interface. Run ``python -m outskirts <command> ...``, or pass ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from outskirts.params import Frequency
from outskirts.plans import (
    clustering,
    edits,
    files,
    grid,
    items,
    outliers,
    streams,
    vectors,
)
from outskirts.session import create_cluster_session
from outskirts.sources.published import publish
from outskirts.sources.streams import LineSource
from outskirts.streaming.lines import StreamEndedError
from outskirts.workspace import new_scratch_path, scratch_scope


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that read a directory of input tables, keyed by name."""
    return {
        name: job
        for module in (
            files,
            grid,
            outliers,
            vectors,
            clustering,
            items,
            edits,
            streams,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(job).parameters
    }


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, (
            Frequency(*json.loads(value)) if name == "frequency" else json.loads(value)
        )
    except json.JSONDecodeError:
        return name, value


def _run_table_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    options: list[tuple[str, object]],
    output_dir: str,
) -> DataFrame:
    job = get_table_jobs()[name]
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown_options := [
        option for option, _ in options if option not in valid_options
    ]:
        raise ValueError(
            f"{name} has no option {', '.join(unknown_options)}; it takes: {', '.join(valid_options)}"
        )
    output_kwargs = {"output_dir": output_dir} if "output_dir" in valid_options else {}
    return job(spark, data_dir, **output_kwargs | dict(options))


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``job``, called with the session and the parsed args as keywords."""
    parser = argparse.ArgumentParser(prog="outskirts")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., DataFrame], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output-dir",
            help="where to store the result, quarantined rows and job state",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=200,
            metavar="ROWS",
            help="how many result rows to print",
        )
        return subparser

    def add_positional_args(subparser: argparse.ArgumentParser, *names: str) -> None:
        arg_specs = {
            "path": (
                "PATH",
                "a headerless text file with one point per line, or a folder of them",
            ),
            "radius": ("D", "the neighbor distance"),
            "max_neighbors": (
                "M",
                "the most points within D of an outlier, itself included",
            ),
            "limit": ("K", "how many outliers and cells to list"),
            "n_partitions": ("L", "the number of partitions of the parsed points"),
            "k": ("K", "the number of centers"),
            "n_groups": (
                "L",
                "the number of groups that are clustered on their own first",
            ),
        }
        for name in names:
            subparser.add_argument(
                name, metavar=arg_specs[name][0], help=arg_specs[name][1]
            )

    report = add_command(
        "outliers",
        files.outlier_report,
        "report exact outliers and grid bounds at a distance",
    )
    add_positional_args(
        report, "radius", "max_neighbors", "limit", "n_partitions", "path"
    )

    auto_radius = add_command(
        "auto-radius",
        files.auto_radius_outliers,
        "bound the outliers at the k-center radius",
    )
    add_positional_args(auto_radius, "path", "max_neighbors", "k", "n_groups")

    report = add_command(
        "vector-report",
        files.vector_report,
        "report outliers and centers of points in any dimension",
    )
    add_positional_args(report, "path", "radius", "max_neighbors", "k", "n_groups")
    report.add_argument(
        "--n-dims",
        help="the number of coordinates of a point; by default that of most lines",
    )

    load = add_command(
        "load",
        files.load_point_files,
        "parse point files into a table, tracing each line to its file",
    )
    add_positional_args(load, "path")
    load.add_argument(
        "--strict",
        action="store_true",
        help="fail at a bad line instead of quarantining it",
    )

    clean = add_command(
        "clean",
        files.clean_folder,
        "rewrite point files without bad lines and outliers",
    )
    add_positional_args(clean, "radius", "max_neighbors", "path")

    frequent = add_command(
        "frequent-items",
        streams.frequent_lines_report,
        "report the frequent items of a stream",
    )
    frequent.add_argument("n", type=int, help="how many lines to read")
    frequent.add_argument(
        "phi", type=float, help="the share from which an item is frequent"
    )
    frequent.add_argument(
        "epsilon", type=float, help="how far below phi sticky sampling may report"
    )
    frequent.add_argument(
        "delta", type=float, help="the chance that sticky sampling may miss an item"
    )
    frequent.add_argument(
        "--idle-seconds",
        type=float,
        help="how long to wait for more lines before failing",
    )

    ingest = add_command(
        "ingest", streams.ingest_lines, "land the lines of a stream in a stored table"
    )

    logs = add_command(
        "frequent-logs",
        streams.frequent_log_items,
        "report the frequent items after each text log",
    )
    logs.add_argument(
        "phi", type=float, help="the share from which an item is frequent"
    )
    logs.add_argument(
        "folder",
        help="a folder of text files with one item per line, named in order of arrival",
    )

    for subparser in (ingest, logs):
        subparser.add_argument(
            "--follow",
            action="store_true",
            help="keep waiting for new files in the folder",
        )
    for subparser in (frequent, ingest):
        subparser.add_argument("host", nargs="?", help="the host of a line socket")
        subparser.add_argument("port", nargs="?", type=int, help="its port")
        subparser.add_argument(
            "--folder",
            help="a folder of item_batches files to read instead of a socket",
        )
        subparser.add_argument(
            "--text",
            action="store_true",
            help="the folder holds text files with one item per line",
        )
    for subparser in (frequent, ingest, logs):
        subparser.add_argument(
            "--max-files",
            type=int,
            help="files per micro-batch, oldest first; by default all",
        )

    run = add_command("run", _run_table_job, "run a job on a folder of input tables")
    run.add_argument(
        "name",
        choices=sorted(get_table_jobs()),
        metavar="JOB",
        help="one of: %(choices)s",
    )
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="NAME=VALUE",
        help="parameters, such as radius=5",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, write its result and print the first rows."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    n_preview_rows = args.pop("show")
    spark = spark or create_cluster_session()
    output_dir = args.pop("output_dir") or new_scratch_path(spark, "output")
    try:
        if "host" in args:
            args["source"] = LineSource(
                **{field.name: args.pop(field.name) for field in fields(LineSource)}
            )
        with scratch_scope(spark):
            result_df = publish(
                job(spark, output_dir=output_dir, **args), f"{output_dir}/result"
            )
    except (ValueError, FileNotFoundError, FileExistsError, StreamEndedError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
    sort_cols = [
        name
        for name in ("kind", "method", "role", "place", "center_rank")
        if name in result_df.columns
    ]
    result_df.orderBy(*sort_cols, result_df.columns[0]).show(
        n_preview_rows, truncate=40
    )
    print(f"Stored in {output_dir}")
