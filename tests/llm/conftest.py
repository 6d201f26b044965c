import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.made_up_texts import DOCUMENT_SCHEMA, make_edge_case_rows

# The operators' output and intermediate column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "score predicted secrets leaks n_words n_hit contaminated fingerprint kept_text removed"
    " lang_pred component_id owner keys key row word count toxic digest text_key start ids a.b"
).split()


@pytest.fixture(scope="session")
def odd_docs(table) -> DataFrame:
    df = table(DOCUMENT_SCHEMA, make_edge_case_rows()).repartition(3, "text")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


@pytest.fixture(scope="session")
def no_docs(table) -> DataFrame:
    return table(DOCUMENT_SCHEMA, [])
