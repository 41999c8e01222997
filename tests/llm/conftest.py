import pytest
from pyspark.sql import functions as F

from tablework.llm.queries import DOCUMENTS_SCHEMA
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, edge_case_documents


@pytest.fixture
def documents(frame):
    """Return a factory that builds a multi-partition DataFrame from texts, with `doc_id` starting at 0."""
    return lambda texts: frame(
        "doc_id bigint, text string", enumerate(texts)
    ).repartition(3)


@pytest.fixture
def odd_docs(frame):
    """Return the edge-case documents with extra columns whose names collide with the operators' internal columns."""
    return (
        frame(DOCUMENTS_SCHEMA, edge_case_documents())
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
        .repartition(3)
    )


@pytest.fixture
def no_docs(frame):
    return frame(DOCUMENTS_SCHEMA)
