import pytest

from tests.llm.corpora import make_edge_case_documents


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    make_edge_case_documents(spark).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)
