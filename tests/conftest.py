import os
from pathlib import Path

import pytest

from staffgauge.session import build_session
from tests.odd_feeds import generate_edge_case_exports
from tests.small_chain import SAMPLE_EXPORTS
from tests.support import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # This zone skips midnight when DST starts, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that the test writes through Spark."""
    df_class, plans = type(spark.range(0)), []

    def capture_write(df, get_writer=df_class.write.fget):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    return plans


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("odd"), generate_edge_case_exports(seed=1)
    )


@pytest.fixture(scope="session")
def chain_dir(spark, tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("chain"), SAMPLE_EXPORTS)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["odd", "sample"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
