import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from skyledger.settings import Workspace

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    # Python workers must be able to import the package and the tests' network stubs.
    repo_root = str(Path(__file__).parent.parent)
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = build_session(
        # Use all cores and retry failed tasks once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def workspace(tmp_path) -> Workspace:
    return Workspace.under(str(tmp_path))
