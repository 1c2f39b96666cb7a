"""Command-line interface to list jobs, run a job or make ad hoc queries."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from matinee.analysis.requests import ROUTE_ARGUMENTS, get_requesting_users
from matinee.analysis.users import compute_rating_tendencies
from matinee.jobs import all_jobs
from matinee.models.factors import FactorModel
from matinee.models.training import fit_ratings
from matinee.plans.service.answers import build_responses
from matinee.session import build_session
from matinee.sources.dataset import SCHEMAS, Dataset
from matinee.storage.tables import Output
from matinee.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected command. Defaults to `sys.argv`."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matinee", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job and store its result")
    run_parser.add_argument("job", choices=sorted(all_jobs()), metavar="JOB")
    run_parser.add_argument("--input", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--output", required=True, help="folder for tables and checkpoints"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.add_argument(
        "--interval", help="keep a stream running with a batch every '1 minute', say"
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="the most files in a stream's batch"
    )
    run_parser.set_defaults(command=_run)

    ask_parser = subparsers.add_parser(
        "ask", help="print the responses to single questions"
    )
    ask_parser.add_argument("--input", required=True, help="folder of input tables")
    ask_parser.add_argument(
        "--title", action="append", default=[], help="how was it received?"
    )
    ask_parser.add_argument(
        "--genre", action="append", default=[], help="which are its best movies?"
    )
    ask_parser.add_argument(
        "--user-id", action="append", default=[], type=int, help="what to watch next?"
    )
    ask_parser.add_argument(
        "--model", help="a saved model to use instead of training one"
    )
    ask_parser.set_defaults(command=_run_requests)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    job_kwargs = _parse_job_parameters(job, options)
    spark = build_session()
    table = Output(spark, options.output).table(f"results/{options.job}")
    n_rows = table.replace(job(spark, options.input, **job_kwargs)).count()
    print(f"{n_rows} rows in {table.versions.latest().path}")


def _parse_job_parameters(
    job: Callable[..., DataFrame], options: argparse.Namespace
) -> dict:
    """Build the job's keyword arguments, passing string parameters as is and parsing others as JSON."""
    job_params = dict(list(inspect.signature(job).parameters.items())[2:])
    trigger_config = TriggerConfig(options.interval, options.files_per_batch)
    injected_kwargs = {"output_dir": options.output, "pace": trigger_config}
    job_kwargs = {
        name: value for name, value in injected_kwargs.items() if name in job_params
    }
    settable_params = sorted(job_params.keys() - injected_kwargs.keys())
    for setting in options.set:
        name, _, value = setting.partition("=")
        if name not in settable_params:
            raise SystemExit(
                f"{options.job} has no parameter '{name}'; it has {settable_params}."
            )
        is_string = job_params[name].annotation in (str, str | None)
        try:
            job_kwargs[name] = value if is_string else json.loads(value)
        except json.JSONDecodeError:
            raise SystemExit(f"'{value}' is no value for {name}.") from None
    return job_kwargs


def _run_requests(options: argparse.Namespace) -> None:
    queries = [
        {"route": route, argument: value}
        for route, argument in ROUTE_ARGUMENTS.items()
        for value in getattr(options, argument)
    ]
    if not queries:
        raise SystemExit("Give at least one --title, --genre or --user-id.")
    spark = build_session()
    data = Dataset(spark, options.input)
    request_rows = [
        {"request_id": request_id, **query} for request_id, query in enumerate(queries)
    ]
    requests = spark.createDataFrame(request_rows, SCHEMAS["requests"])
    model = FactorModel.load(spark, options.model) if options.model else None
    stats_by_user = {}
    if options.user_id:
        model = model or fit_ratings(data.ratings)
        error_metrics = {"model_errors": model.errors(data.ratings).first().asDict()}
        tendencies = compute_rating_tendencies(
            data.ratings, get_requesting_users(requests)
        )
        stats_by_user = {
            row.user_id: row.asDict() | error_metrics for row in tendencies.collect()
        }
    responses = build_responses(requests, data.movies, data.ratings, data.tags, model)
    for query, row in zip(queries, sorted(responses.collect()), strict=True):
        user_stats = stats_by_user.get(query.get("user_id"), {})
        payload = {
            **query,
            **user_stats,
            "status": row.status,
            "results": json.loads(row.response),
        }
        print(json.dumps(payload, ensure_ascii=False))
