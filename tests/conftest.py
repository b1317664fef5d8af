import os

import pytest

from dialsense.session import build_session


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("work")
    session = build_session("local[*]", app_name="dialsense-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(work)})
    yield session
    session.stop()

