"""The command line: one command per job."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from loanloom.learning.classifiers import CLASSIFIERS
from loanloom.learning.scoring import METRICS
from loanloom.learning.search import STRATEGIES, SearchSettings
from loanloom.operators.sampling import SAMPLING_METHODS
from loanloom.plans.end_to_end import run_all_stages
from loanloom.plans.lender import APPLICANT_ID, LABEL_COL
from loanloom.plans.payments import ingest_payment_lines
from loanloom.plans.prediction import score_unlabelled, train_model
from loanloom.plans.selection import (
    SelectionOptions,
    repeat_selection,
    selection_stage,
    tally_stage,
)
from loanloom.plans.stages import (
    check_output,
    feature_stage,
    prepare_training_data,
    sampling_stage,
)
from loanloom.session import create_session_builder
from loanloom.sources.scratch import write_table
from loanloom.sources.stage_folder import StageFolder
from loanloom.sources.tables import LENDER_TABLES
from loanloom.sources.text_files import read_numbered_lines
from loanloom.streaming.payment_files import PaymentFileLoader, read_file_stream

Arguments = argparse.Namespace
BAR_WIDTH = 40


def features(spark: SparkSession, args: Arguments) -> None:
    """Build the feature table from the folder of the seven tables."""
    feature_stage(spark, args.input, args.output, dict(args.table))


def sample(spark: SparkSession, args: Arguments) -> None:
    """Rebalance the classes of a labelled CSV folder."""
    sampling_stage(
        spark, args.input, args.output, args.sampling, args.seed, args.label, args.id
    )


def prepare(spark: SparkSession, args: Arguments) -> None:
    """Build the feature table and rebalance it; run again, it keeps what was finished."""
    stored_as = dict(args.table)
    prepare_training_data(
        spark, args.input, args.output, args.sampling, args.seed, stored_as
    )


def select(spark: SparkSession, args: Arguments) -> None:
    """Search the features of a labelled CSV folder, for each classifier."""
    options = _build_selection_options(args, label=args.label, id_col=args.id)
    if args.repetitions == 1:
        summary = selection_stage(spark, args.input, args.output, options, args.resume)
        summary.show(truncate=False, vertical=True)
    else:
        folders = (args.input, args.output)
        print(
            format_bar_chart(
                repeat_selection(
                    spark, *folders, args.repetitions, options, args.resume
                )
            )
        )


def tally(spark: SparkSession, args: Arguments) -> None:
    """Count how often a text log lists each feature as dropped, and chart the first."""
    print(format_bar_chart(tally_stage(spark, args.input, args.output), args.top))


def run(spark: SparkSession, args: Arguments) -> None:
    """Run every stage, from the seven tables to scores on untouched rows."""
    options = _build_selection_options(args)
    stored_as = dict(args.table)
    result = run_all_stages(
        spark, args.input, args.output, options, stored_as, args.resume
    )
    result.show(truncate=False, vertical=True)


def train(spark: SparkSession, args: Arguments) -> None:
    """Fit a model on a feature folder, and store it."""
    check_output(spark, args.input, args.output)
    table = StageFolder(spark, args.input).read()
    train_model(
        table, args.output, args.classifier, args.sampling, args.drop, args.seed
    )


def score(spark: SparkSession, args: Arguments) -> None:
    """Score the open applications of a feature folder with a stored model."""
    for needed in (args.input, args.model):
        check_output(spark, needed, args.output)
    score_unlabelled(StageFolder(spark, args.input).read(), args.model, args.output)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of payment files into a typed table and a quarantine."""
    _, quarantine = ingest_payment_lines(
        read_numbered_lines(spark, args.input), args.output
    )
    quarantine.groupBy("line_status").count().show()


def watch(spark: SparkSession, args: Arguments) -> None:
    """Load the payment files that have landed in a folder since the last run, each once."""
    loader = PaymentFileLoader(spark, args.output)
    loader.start(read_file_stream(spark, args.input), args.every).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of tables, and show or store its result."""
    if args.output is None:
        args.name(spark, args.input).show(truncate=False)
    else:
        check_output(spark, args.input, args.output)
        write_table(args.name(spark, args.input), args.output)


def format_bar_chart(counts: DataFrame, top: int = 30) -> str:
    """The first rows of a drop tally, as lines of text with a bar each."""
    rows = counts.take(top)
    width = max((len(row.feature) for row in rows), default=0)
    return "\n".join(
        f"{row.feature:<{width}} {row.times_dropped:>8} "
        + "#" * max(1, BAR_WIDTH * row.times_dropped // rows[0].times_dropped)
        for row in rows
    )


def _build_selection_options(args: Arguments, **columns: str) -> SelectionOptions:
    search = SearchSettings(
        **{f.name: getattr(args, f.name) for f in fields(SearchSettings)}
    )
    choices = (args.strategy, args.metric, args.sampling, args.classifiers)
    return SelectionOptions(*choices, search, split_copies=args.split_copies, **columns)


def _stored_table(text: str) -> tuple[str, str]:
    table, _, stored_as = text.partition("=")
    if table not in LENDER_TABLES or not stored_as:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=FILE, with a table of {LENDER_TABLES}"
        )
    return table, stored_as


def _ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"loanloom.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"loanloom.queries has no {name}") from error


def _table_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--table",
        type=_stored_table,
        action="append",
        default=[],
        metavar="TABLE=FILE",
        help="the file or folder of a table that is not stored under its own name",
    )


def _column_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--label", default=LABEL_COL, help="the column of the 0 or 1 outcome"
    )
    command.add_argument(
        "--id", default=APPLICANT_ID, help="the column that identifies a row"
    )


def _sampling_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--sampling", choices=SAMPLING_METHODS, default=SelectionOptions.sampling
    )
    command.add_argument("--seed", type=int, default=SearchSettings.seed)


def _search_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--strategy", choices=STRATEGIES, default=SelectionOptions.strategy
    )
    command.add_argument("--metric", choices=METRICS, default=SelectionOptions.metric)
    command.add_argument(
        "--classifiers", nargs="+", choices=CLASSIFIERS, default=CLASSIFIERS
    )
    command.add_argument(
        "--resume", action="store_true", help="store progress and continue it"
    )
    command.add_argument(
        "--split-copies",
        action="store_true",
        help="let copies of a row fall on different sides",
    )
    for setting in fields(SearchSettings):
        if setting.name != "seed":
            flag = "--" + setting.name.replace("_", "-")
            command.add_argument(flag, type=setting.type, default=setting.default)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. A parsed command's function is its attribute ``job``."""
    parser = argparse.ArgumentParser(prog="loanloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job: Callable, *option_groups: Callable, needs_output: bool = True):
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("--input", required=True, metavar="PATH")
        command.add_argument("--output", required=needs_output, metavar="PATH")
        for add_options in option_groups:
            add_options(command)
        return command

    add(features, _table_options)
    add(sample, _sampling_options, _column_options)
    add(prepare, _table_options, _sampling_options)
    add(select, _sampling_options, _search_options, _column_options).add_argument(
        "--repetitions",
        type=int,
        default=1,
        help="how many consecutive seeds to search with",
    )
    add(tally, needs_output=False).add_argument("--top", type=int, default=30)
    add(run, _table_options, _sampling_options, _search_options)
    training = add(train, _sampling_options)
    training.add_argument("--classifier", choices=CLASSIFIERS, default="logistic")
    training.add_argument("--drop", nargs="+", default=(), metavar="FEATURE")
    add(score).add_argument("--model", required=True, metavar="PATH")
    add(ingest)
    add(watch).add_argument(
        "--every", help="keep running, with a batch every '5 minutes', say"
    )
    add(query, needs_output=False).add_argument(
        "name",
        type=_ready_made_query,
        help="module and function, as in profiling.null_profile",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Check the arguments, and only then start Spark and the job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    args.job(create_session_builder().getOrCreate(), args)
