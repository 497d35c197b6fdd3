import pytest

from tests.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES, write_tables


@pytest.fixture(scope="session")
def corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_tables(
        data_dir, documents=DOCUMENTS, pages=PAGES, benchmark=BENCHMARK, labels=LABELS
    )


@pytest.fixture
def docs(spark, corpus):
    return spark.read.parquet(f"{corpus}/documents.parquet")
