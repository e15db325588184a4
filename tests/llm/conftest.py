import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from fleetstream.session import build_session
    session = build_session("corpus-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with columns that clash with result names."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, None, "made-up", 7, "x", 0.5) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, score string, length double")
    return build
