import os
import tempfile

import pyarrow.parquet as pq
import pytest

from storeline.session import build_session


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="storeline-tests-")
    session = build_session(
        "local[4]", app_name="storeline-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": scratch, "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()
