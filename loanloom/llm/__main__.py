"""Run a built-in corpus query on a directory of tables and write to a new Parquet directory."""

import argparse
from collections.abc import Sequence

from loanloom.llm import queries
from loanloom.session import create_session_builder

QUERIES = (
    queries.secret_report,
    queries.packing_plan,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.contamination_report,
    queries.repeated_passages,
    queries.predicted_languages,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.document_fingerprints,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="loanloom.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    queries_by_name[args.query](
        create_session_builder().getOrCreate(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
