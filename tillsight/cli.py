"""Command-line interface for running jobs and reading dashboard payloads from published results."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillsight import plans, streaming
from tillsight.plans import publishing
from tillsight.schema import DATA_COLUMNS
from tillsight.session import build_session
from tillsight.storage.scratch import scratch_scope
from tillsight.storage.store import Store

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(module: ModuleType) -> Jobs:
    """Return the module's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return dict(inspect.getmembers(module, _is_job))


def get_jobs() -> Jobs:
    """Return all batch and streaming invoice-line jobs, sorted by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> None:
    """Run a CLI command. ``available`` defaults to the invoice-line jobs."""
    available = available or get_jobs()
    parser = _build_parser(available)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in available.items():
            print(f"{name:<28} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "run":
        job = available[args.job]
        if args.output and "output" not in inspect.signature(job).parameters:
            job = _with_output_writer(job)
        job_options = {"output": args.output, "date_format": args.date_format}
        job_options["headers"] = dict(args.header)
        job_kwargs = {name: value for name, value in job_options.items() if value}
        if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
            parser.error(f"{args.job} takes no {' or '.join(sorted(unsupported))}")
        spark = build_session(args.master)
        with scratch_scope(spark):
            job(spark, args.data_dir, **job_kwargs).show(args.rows, 40)
    else:
        store = Store(build_session(args.master), args.published)
        if args.command == "overview":
            _print_json(publishing.read_overview(store))
        else:
            _print_json(publishing.read_segment_detail(store, [args.name]))


def _build_parser(available: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillsight", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; omit under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")

    run = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run.add_argument("job", choices=available, metavar="job")
    run.add_argument("data_dir", help="folder of input tables or CSV files")
    run.add_argument("--output", help="folder to store the results in")
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    run.add_argument(
        "--date-format", help="how the CSV files write dates, such as 'M/d/yyyy H:mm'"
    )
    run.add_argument(
        "--header",
        type=_header,
        action="append",
        default=[],
        metavar="COLUMN=NAME",
        help="what the CSV files call a column, such as price=UnitPrice; may be repeated",
    )

    overview = subparsers.add_parser(
        "overview", help="print all published reports as JSON"
    )
    overview.add_argument("published", help="output folder of publish_results")

    segment = subparsers.add_parser(
        "segment", help="print one segment's drill-down as JSON"
    )
    segment.add_argument("published", help="output folder of publish_results")
    segment.add_argument("name", help="segment name, such as At-Risk")
    return parser


def _header(option: str) -> tuple[str, str]:
    column, _, header = option.partition("=")
    if column not in DATA_COLUMNS or not header:
        raise argparse.ArgumentTypeError(
            f"needs a name for one of {', '.join(DATA_COLUMNS)}"
        )
    return column, header


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def _with_output_writer(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job that has no ``output`` parameter so its result is written to ``output``."""

    def wrapper(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
        return Store(spark, output).replace(job.__name__, job(spark, data_dir))

    return wrapper


def _print_json(payload: DataFrame) -> None:
    print(
        payload.selectExpr(
            "to_json(struct(*), map('ignoreNullFields', 'false'))"
        ).first()[0]
    )
