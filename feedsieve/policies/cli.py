"""Run a policy job on a directory of feed tables."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from feedsieve.cli import configure_logging
from feedsieve.policies.catalogue import Job, discover_jobs, get_job_summary
from feedsieve.session import active_or_own_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job, then write its result as Parquet or print the first rows."""
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    result_dir = args.pop("result")
    configure_logging()
    with active_or_own_session() as spark:
        result_df = job(spark, **args)
        if result_dir:
            result_df.write.parquet(result_dir)
        else:
            result_df.show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedsieve-policies", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the feed tables")
        subparser.add_argument(
            "--result", help="store the result as Parquet in this new folder"
        )
        _add_parameters(subparser, job)
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job-specific parameter, inferring its type from the default."""
    for param in list(inspect.signature(job).parameters.values())[2:]:
        is_list = isinstance(param.default, tuple)
        defaults = param.default if is_list else (param.default,)
        arg_type = str if defaults[0] is None else type(defaults[0])
        default_text = (
            "scratch space"
            if param.name == "output_dir"
            else " ".join(map(str, defaults))
        )
        subparser.add_argument(
            f"--{param.name.replace('_', '-')}",
            type=date.fromisoformat if arg_type is date else arg_type,
            nargs="+" if is_list else None,
            default=param.default,
            help=f"default: {default_text}",
        )
