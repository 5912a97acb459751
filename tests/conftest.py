import os
from collections.abc import Callable

import pytest

from riskweir.operators import skew
from riskweir.session import build_session
from riskweir.sources import files
from riskweir.sources.lake import Lake
from tests.awkward import generate_edge_case_feeds
from tests.builders import write_feeds

# The inputs are tiny, so the optimising JIT compiler would cost more time than it saves.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("riskweir-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    with pytest.MonkeyPatch.context() as patch:
        # Lower the skew threshold so that small inputs have both hot and regular keys, as large ones do.
        patch.setattr(skew, "BUSY_KEY_ROWS", 30)
        yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path / "lake"))


@pytest.fixture
def begin_new_run(monkeypatch) -> Callable[[], None]:
    """Return a callable that simulates a new application run: tables opened afterwards own no existing files."""
    return lambda: monkeypatch.setattr(files, "_made_by_run", {})
