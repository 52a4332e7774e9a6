import os
import tempfile

import pytest

from tillpop.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="tillpop-tests", shuffle_partitions=8,
                            extra_conf={"spark.sql.streaming.stateStore.providerClass":
                                        "org.apache.spark.sql.execution.streaming.state."
                                        "HDFSBackedStateStoreProvider"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tillpop-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tillpop-test-")


# A small till log, made up for the tests.  It holds a repeat purchase, one
# customer buying in two countries, a full return, a lower-case country, a
# product never bought (zero and negative quantities) and a country named 'all'.
GOLDEN_LOG = [
    "1,10,mug,2,2024-01-01,3.50,1,Italy",
    "2,10,mug,1,2024-01-02,3.50,1,Italy",
    "3,10,mug,4,2024-01-02,3.50,2,Italy",
    "4,10,mug,1,2024-01-03,3.50,3,France",
    "5,10,mug,1,2024-01-03,3.50,1,France",
    "6,9,pen,5,2024-01-04,1.00,1,Italy",
    "7,9,pen,-5,2024-01-05,1.00,1,Italy",
    "8,9,pen,2,2024-01-05,1.00,4,United Kingdom",
    "9,B2,lamp,1,2024-01-06,9.90,2,Italy",
    "10,B2,lamp,3,2024-01-06,9.90,3,France",
    "11,a1,clip,100,2024-01-07,0.10,5,italy",
    "12,Z9,vase,0,2024-01-07,7.00,2,Italy",
    "13,Z9,vase,-1,2024-01-08,7.00,3,France",
    "14,100,tray,1,2024-01-08,4.00,6,all",
]


@pytest.fixture()
def golden_lines(spark):
    return spark.createDataFrame([(line,) for line in GOLDEN_LOG], "value STRING")
