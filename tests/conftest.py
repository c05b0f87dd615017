from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from cardwright.session import build_session
from cardwright.sources.scratch import CHECKPOINT_SETTING
from tests.awkward_tables import make_edge_case_tables
from tests.support import sample_dir, write_inputs


@pytest.fixture(scope="session")
def root_session(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def spark(root_session) -> SparkSession:
    """Create a new session per test to isolate temporary views and settings."""
    return root_session.newSession()


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stopped_at(monkeypatch) -> Callable[..., AbstractContextManager]:
    """Inject a failure just after a Parquet write to a path containing the given text, and assert the job fails."""

    @contextmanager
    def inject_failure(path_fragment: str, occurrence: int = 1) -> Iterator[None]:
        original_write = DataFrameWriter.parquet
        matched_paths = []

        def write_then_fail(writer, path, *args, **kwargs):
            original_write(writer, path, *args, **kwargs)
            if path_fragment in path:
                matched_paths.append(path)
                if len(matched_paths) == occurrence:
                    raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(DataFrameWriter, "parquet", write_then_fail)
            yield

    return inject_failure
