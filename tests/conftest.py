import os
import tempfile

import pytest

from surgeline.config import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="surgeline-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="surgeline-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def scratch(spark):
    from surgeline.config import work_area
    return work_area(spark, "test")
