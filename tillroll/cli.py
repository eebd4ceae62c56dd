"""Command-line interface: `python -m tillroll JOB DATA_DIR`, with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tillroll.operators.segmentation import PRESETS
from tillroll.plans.catalog import discover_jobs
from tillroll.session import build_session

# Help text for job keyword arguments. Each becomes a CLI option of the jobs that accept it.
OPTION_HELP = {
    "batches": "number of batches in which to work off the backlog",
    "bins": "grid cells along each axis",
    "compact": "finish by rewriting the table without its deleted lines",
    "count": "number of rows to keep",
    "every": "keep running, with a micro-batch at this interval, such as '10 minutes'",
    "k": "number of segments",
    "max_k": "largest number of segments to try",
    "model": "path of a saved segment_model to use instead of fitting one",
    "months": "months to rebuild, as yyyy-MM",
    "multiplier": "interquartile ranges from a quartile to its fence",
    "multipliers": "values of the outlier multiplier to compare",
    "output_dir": "folder for the tables that the job stores",
    "preset": f"how the features are prepared: {' or '.join(PRESETS)}",
    "seed": "seed of the random choices",
    "size": "number of customers to draw",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, log its progress to stderr, and save or show its result."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = build_session(f"tillroll {job_name}")
    result = discover_jobs()[job_name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, exposing each job's keyword arguments as options of its subcommand."""
    parser = argparse.ArgumentParser(
        "tillroll", description="Retail analytics and customer segmentation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet to this new path",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print if not saving",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = OPTION_HELP[name]
    if default is None:
        parser.add_argument(flag, help=help_text)
    elif default is False:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            nargs="+",
            type=type(default[0]) if default else str,
            default=default,
            help=help_text,
        )
    else:
        parser.add_argument(
            flag,
            type=type(default),
            default=default,
            help=f"{help_text} (default: %(default)s)",
        )
