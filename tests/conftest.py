import os
from pathlib import Path

import pytest

from plumbline.housing import RUN_SETTINGS
from plumbline.operators import lookup, ordering, splitting
from plumbline.plans.run import Run
from plumbline.runtime import create_local_session, get_checkpoint_dir
from tests import odd_data


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=4, memory="6g", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    odd_data.write_tables(tables_dir, odd_data.tables())
    return str(tables_dir)


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def run(spark, tmp_path) -> Run:
    return Run(spark, str(tmp_path / "run"), RUN_SETTINGS)


@pytest.fixture
def own_session(spark, tmp_path):
    """Create a separate session with scratch directories under `tmp_path / "shared"`.

    Checkpoints still go to the same directory as those of the other tests.
    """
    get_checkpoint_dir(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
    return session


@pytest.fixture
def bare_workers(spark, monkeypatch):
    """Simulate a cluster without the package installed by keeping the working directory off the workers' `sys.path`."""
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONSAFEPATH", "1")


@pytest.fixture(params=["small data", "large data"])
def either_size(request, monkeypatch):
    """Run a test twice: with the default thresholds, then with low ones that force the large-data code paths."""
    if request.param == "large data":
        monkeypatch.setattr(ordering, "TASK_ROWS", 50)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(splitting, "FINAL_BUCKET_ROWS", 0)
        monkeypatch.setattr(splitting, "COPIES_PER_RUN", 7)
