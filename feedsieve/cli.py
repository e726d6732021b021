"""The command line: check a spec and run its dataflows."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from functools import partial

from feedsieve.plans.retry import (
    DEFAULT_DELAY_SECONDS,
    make_resumable_runner,
    run_with_retries,
)
from feedsieve.plans.runner import DataflowError, run_dataflows
from feedsieve.plans.spec import SpecError, load_spec
from feedsieve.registry import BUILT_IN
from feedsieve.session import active_or_own_session
from feedsieve.streaming.dataflow import run_on_new_files

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, or 1 for an invalid spec or a failed dataflow."""
    args = _build_parser().parse_args(argv)
    configure_logging()
    registry = pkgutil.resolve_name(args.registry) if args.registry else BUILT_IN
    try:
        dataflows = load_spec(
            args.config, args.dataflow, root=args.root, registry=registry
        )
    except (SpecError, OSError) as error:
        log.error("Cannot run %s:\n%s", args.config, error)
        return 1
    if args.check:
        log.info(
            "%s is sound: %s", args.config, ", ".join(flow.name for flow in dataflows)
        )
        return 0

    run_options = {"registry": registry, "time_zone": args.time_zone}
    try:
        with active_or_own_session() as spark:
            if checkpoint_dir := args.new_files_only:
                runner = partial(
                    run_on_new_files, spark, dataflows, checkpoint_dir, **run_options
                )
            else:
                runner = make_resumable_runner(
                    partial(run_dataflows, spark, **run_options), dataflows
                )
            run_with_retries(
                runner, retries=args.retries, delay_seconds=args.retry_delay
            )
    except (DataflowError, SpecError) as error:
        log.error("%s", error)
        return 1
    return 0


def configure_logging() -> None:
    """Enable the library's INFO logs, such as per-step record counts."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedsieve").setLevel(logging.INFO)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedsieve", description=__doc__)
    add = parser.add_argument
    add("--config", required=True, metavar="FILE", help="the spec, a local JSON file")
    add(
        "--dataflow",
        metavar="NAME",
        help="run only this dataflow instead of all in order",
    )
    add("--root", metavar="FOLDER", help="take the spec's paths to lie in this folder")
    add(
        "--time-zone",
        metavar="ZONE",
        help="zone of load stamps, such as Europe/Belgrade",
    )
    add(
        "--registry",
        metavar="MODULE:NAME",
        help="a Registry with your own rules and functions",
    )
    add(
        "--new-files-only",
        metavar="FOLDER",
        help="read only the files that no earlier run has read, keeping track in this folder",
    )
    add(
        "--check",
        action="store_true",
        help="only check the spec; starts no Spark session",
    )
    add(
        "--retries",
        type=int,
        default=0,
        metavar="N",
        help="further attempts after a failure",
    )
    add(
        "--retry-delay",
        type=float,
        default=DEFAULT_DELAY_SECONDS,
        metavar="SECONDS",
        help="pause between attempts (default: %(default).0f)",
    )
    return parser
