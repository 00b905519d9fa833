"""The command line: list the jobs, run one on a data folder, or download a shop."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import DataFrame

from shopmill.models import queries as models
from shopmill.operators.reshape import MissingColumnsError
from shopmill.plans.catalog import queries as catalog
from shopmill.plans.extraction import queries as extraction
from shopmill.plans.extraction.download import extract_from_api
from shopmill.plans.extraction.scans import EMPTY
from shopmill.plans.extraction.snapshots import ENDPOINTS
from shopmill.plans.quality import queries as quality
from shopmill.plans.sales import queries as sales
from shopmill.session import build_session
from shopmill.sources.api_client import PagedApi
from shopmill.sources.snapshot import parquet_snapshot
from shopmill.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (extraction, catalog, quality, sales, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shopmill").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (AnalysisException, MissingColumnsError) as error:
        sys.exit(f"shopmill: {str(error).splitlines()[0]}")
    except PythonException as error:
        sys.exit(f"shopmill: {str(error).strip().splitlines()[-1]}")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:27} {job.__doc__}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    output = arguments.output
    options = (
        {"output_dir": output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(build_session(arguments.master), arguments.data, **options)
    if output:
        result_df = parquet_snapshot(result_df, f"{output}/results", arguments.job)
    result_df.show()


def _download(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    api = PagedApi(
        arguments.address,
        arguments.page_size,
        arguments.login_variable,
        arguments.token_variable,
    )
    shop_runs = [(shop_id, arguments.run) for shop_id in arguments.shops]
    runs_df = spark.createDataFrame(shop_runs, "shop_id bigint, run_no int")
    result = extract_from_api(
        runs_df,
        api,
        arguments.output,
        arguments.endpoints,
        arguments.accept_partial,
        arguments.max_pages,
    )
    result.report().show()
    if n_incomplete := result.scans.filter(result.scans.stop_reason != EMPTY).count():
        sys.exit(f"shopmill: {n_incomplete} of the scans did not reach their end")


def _job_name(name: str) -> str:
    if name not in JOBS:
        raise argparse.ArgumentTypeError(
            f"no job is called {name!r}; try 'shopmill list'"
        )
    return name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopmill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="describe the jobs").set_defaults(
        command=_list_jobs
    )

    run = commands.add_parser(
        "run", help="run one job and show the start of its result"
    )
    run.set_defaults(command=_run_job)
    run.add_argument("job", type=_job_name)
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument(
        "--output", help="folder for the job's tables and, under results/, its result"
    )

    download = commands.add_parser(
        "download", help="download shops and write their raw snapshots"
    )
    download.set_defaults(command=_download)
    download.add_argument(
        "--address", required=True, help="base URL; may contain {shop_id}"
    )
    download.add_argument(
        "--output", required=True, help="folder for the log and the snapshots"
    )
    download.add_argument("--shops", type=int, nargs="+", default=[1], help="shop ids")
    download.add_argument("--run", type=int, default=1, help="number of this reload")
    download.add_argument("--endpoints", nargs="+", default=ENDPOINTS)
    download.add_argument("--page-size", type=int, default=PagedApi.page_size)
    download.add_argument(
        "--max-pages", type=int, help="give up on a scan after so many pages"
    )
    download.add_argument("--login-variable", default=PagedApi.login_variable)
    download.add_argument("--token-variable", default=PagedApi.token_variable)
    download.add_argument(
        "--accept-partial",
        action="store_true",
        help="store the pages before an HTTP error instead of keeping the shop's earlier rows",
    )
    return parser
