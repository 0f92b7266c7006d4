import pytest

from tests.llm.corpora import write_edge_case_corpus
from tests.support import sql_setting


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(params=["small_dir", "corpus_dir"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the join strategies used on a large corpus."""
    monkeypatch.setattr("kerbline.llm.tables.BROADCAST_BYTES", 0)
    with sql_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
