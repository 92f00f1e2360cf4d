"""Document fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENT_SCHEMA

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key_id key_tag node bucket digest leaf keep_id kept n_words counts group size start end target taken origin "
    "spans value block training piece length offset carried_0 copy odd.name"
).split()


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for partitioned document DataFrames, with extra columns that must not affect any operator."""

    def create_documents_df(rows, n_partitions=3):
        extra_cols = [F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS]
        return (
            frame(DOCUMENT_SCHEMA, rows)
            .repartition(n_partitions)
            .select("*", *extra_cols)
        )

    return create_documents_df


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Make every broadcast size check fail so that joins run as they would on a large corpus."""
    monkeypatch.setattr("tablemill.execution.BROADCAST_BYTES", -1)
