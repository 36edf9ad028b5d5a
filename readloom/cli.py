"""Command-line interface: ``python -m readloom <command> ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from readloom.plans.cohort import call_cohort
from readloom.plans.exports import export_nested, merge_bam_files
from readloom.plans.options import (
    CALL_OPTIONS,
    COHORT_OPTIONS,
    PREPARE_OPTIONS,
    REGION_OPTIONS,
    JobOptions,
)
from readloom.plans.outputs import validate_output_paths
from readloom.plans.region_search import find_regions
from readloom.plans.whole_genome import call_variants, prepare_reads
from readloom.queries import discover_queries
from readloom.session import build_session
from readloom.sinks.tables import write_table
from readloom.sources.dataset import Dataset
from readloom.sources.schemas import TABLES

# Maps each subcommand to its job function and supported options.
JOBS = {
    "call": (call_variants, CALL_OPTIONS),
    "prepare": (prepare_reads, PREPARE_OPTIONS),
    "cohort": (call_cohort, COHORT_OPTIONS),
    "regions": (find_regions, REGION_OPTIONS),
    "merge": (merge_bam_files, ("quarantine_path",)),
    "export": (export_nested, ("parquet_codec", "parquet_block_size")),
}

_DATASET_HELP = "folder with one Parquet table per name"
_OPTION_TYPES_BY_NAME = {"bool": bool, "int": int, "float": float, "str": str}


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _add_job_arguments(
    subparser: argparse.ArgumentParser, name: str, option_names: Collection[str]
) -> None:
    if name == "export":
        subparser.add_argument("dataset", help=_DATASET_HELP)
    elif name == "merge":
        subparser.add_argument("reads", help="BAM files")
    else:
        subparser.add_argument(
            "reads", help="SAM or BAM files, or Parquet tables of reads"
        )
        subparser.add_argument(
            "reference", help="FASTA files, or Parquet tables of fragments"
        )
    for option in (
        option for option in fields(JobOptions) if option.name in option_names
    ):
        option_type = _OPTION_TYPES_BY_NAME[option.type.removesuffix(" | None")]
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if option_type is bool
            else {"type": option_type}
        )
        help_text = option.metadata["help"] + (
            "" if option.default is None else f" (default: {option.default})"
        )
        subparser.add_argument(
            f"--{option.name.replace('_', '-')}",
            default=option.default,
            help=help_text,
            **kwargs,
        )


def _add_query_arguments(subparser: argparse.ArgumentParser) -> None:
    queries = discover_queries()
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "queries:\n" + "\n".join(
        f"  {name}: {_get_docstring_summary(query)}" for name, query in queries.items()
    )
    subparser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    subparser.add_argument("dataset", help=_DATASET_HELP)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one subcommand per job, a flag per supported option, and a ``query`` subcommand."""
    parser = argparse.ArgumentParser(
        prog="readloom", description="Short-read variant calling on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, option_names) in JOBS.items():
        _add_job_arguments(
            subparsers.add_parser(
                name, help=_get_docstring_summary(job), allow_abbrev=False
            ),
            name,
            option_names,
        )
    _add_query_arguments(
        subparsers.add_parser(
            "query", help="Run a query on a dataset and store its rows as Parquet."
        )
    )
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "output", help="folder for the result; an existing one is set aside"
        )
        subparser.add_argument(
            "--master", help="Spark master; by default the one that spark-submit sets"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested job or query."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("readloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    options = JobOptions(
        **{name: value for name, value in vars(args).items() if name in CALL_OPTIONS}
    )
    if args.command == "query":
        validate_output_paths(
            spark, [args.output], map(Dataset(spark, args.dataset).path, TABLES)
        )
        write_table(discover_queries()[args.name](spark, args.dataset), args.output)
    elif args.command == "export":
        export_nested(spark, args.dataset, args.output, options.parquet)
    elif args.command == "merge":
        merge_bam_files(spark, args.reads, args.output, options.quarantine_path)
    else:
        job, _ = JOBS[args.command]
        job(spark, args.reads, args.reference, args.output, options)
