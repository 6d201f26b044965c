"""End-to-end pipeline, evaluated on a holdout set excluded from training and feature selection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loanloom.learning.scoring import Holdout
from loanloom.learning.traces import OUTCOME_SCHEMA, outcome_row
from loanloom.operators.sampling import filter_labelled, rebalance
from loanloom.plans.selection import (
    TEST_SCORE_SCHEMA,
    SelectionOptions,
    final_candidates,
    read_model_input,
    search_all,
    tally_stage,
    write_logs,
)
from loanloom.plans.stages import check_output, feature_stage
from loanloom.sources.reports import create_report_df
from loanloom.sources.scratch import scratch_scope, write_table
from loanloom.sources.stage_folder import StageFolder
from loanloom.threads import run_in_parallel

# Fractions of rows for training, validation (feature selection) and final evaluation.
SPLIT_WEIGHTS = (0.6, 0.2, 0.2)

RESULT_SCHEMA = (
    "classifier string, n_features int, train_rows bigint, validation_rows bigint,"
    f" holdout_positives bigint, holdout_negatives bigint, {OUTCOME_SCHEMA}, {TEST_SCORE_SCHEMA}"
)


@scratch_scope()
def run_all_stages(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    options: SelectionOptions = SelectionOptions(),
    stored_as: Mapping[str, str] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Process the seven tables in ``source_dir`` and return a ``RESULT_SCHEMA`` row per classifier.

    The data is split before rebalancing, so copies of training rows never leak into evaluation.
    Feature selection biases validation scores upward, so the confusion matrix is computed on a
    separate test set.

    Writes ``features``, ``sampled``, ``trace``, ``drop_log``, ``tally`` and ``result`` under
    ``output_dir``. With ``resume``, completed features and search steps are reused.
    """
    check_output(spark, source_dir, f"{output_dir}/sampled")
    features = feature_stage(
        spark, source_dir, f"{output_dir}/features", stored_as, resume
    )
    labelled_df = filter_labelled(read_model_input(spark, features.path), options.label)
    seed, run_name = options.seed, options.run_name
    train_df, validation_df, test_df = options.split(labelled_df, SPLIT_WEIGHTS)
    sampled_df = rebalance(
        train_df, options.label, options.sampling, seed, [options.id_col]
    )
    StageFolder(spark, f"{output_dir}/sampled").write(sampled_df)

    train_examples = options.examples(train_df, options.sampling)
    validation_holdout = Holdout(train_examples, options.examples(validation_df), seed)
    with validation_holdout, options.examples(test_df) as test_examples:
        searches = search_all(
            validation_holdout,
            options,
            f"{output_dir}/progress/{run_name}" if resume else None,
        )
        dataset_stats = {
            "n_features": len(validation_holdout.features),
            "train_rows": train_examples.counts.total,
            "validation_rows": validation_holdout.test.counts.total,
            "holdout_positives": test_examples.counts.positives,
            "holdout_negatives": test_examples.counts.negatives,
        }
        models = run_in_parallel(
            spark, validation_holdout.fit, final_candidates(searches, options)
        )
        result_rows = [
            {"classifier": name}
            | dataset_stats
            | outcome_row(steps)
            | test_examples.evaluate(model).asDict()
            for (name, steps), model in zip(searches.items(), models)
        ]

    write_logs(spark, searches, output_dir, run_name)
    tally_stage(spark, f"{output_dir}/drop_log", f"{output_dir}/tally")
    return write_table(
        create_report_df(spark, result_rows, RESULT_SCHEMA),
        f"{output_dir}/result/run={run_name}",
    )
