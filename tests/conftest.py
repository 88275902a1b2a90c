import pytest

from palmares.session import build_session, temporary_settings
from tests import odd_data, small_meet
from tests.support import CLUSTER_SETTINGS, get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    with temporary_settings(spark, CLUSTER_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_data.tables(), [])
    )


@pytest.fixture(scope="session")
def meet_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("meet"), small_meet.build_sheet_rows())


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "output")
