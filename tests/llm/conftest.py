import pytest

from aislewise.llm.queries import read_table


@pytest.fixture(scope="session")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, folder) -> list:
    """Collect the generated documents, ordered by `doc_id`."""
    return read_table(spark, folder, "documents").orderBy("doc_id").collect()
