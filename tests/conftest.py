import os

import pytest

from cellarwork.session import build_local_session
from tests import sample_tables


@pytest.fixture(scope="session")
def spark():
    session = build_local_session("cellarwork-tests", cores=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Path to the sample tables, at the smallest scale factor sufficient to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a few dozen handwritten reviews covering data quality edge cases."""
    return sample_tables.write(
        tmp_path_factory.mktemp("odd"), sample_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory):
    """Path to reviews with only the ID populated."""
    return sample_tables.write(
        tmp_path_factory.mktemp("blank"), sample_tables.make_blank_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return sample_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
