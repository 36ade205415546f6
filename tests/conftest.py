import inspect
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.datasets import generate_edge_case_tables, write_export
from watchstats import build_session

pytest.register_assert_rewrite("tests.support")

_TEST_REPORT_KEY = pytest.StashKey()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run the selected cases of a `concurrent` test in a thread pool and report each separately.

    Small Spark jobs spend most of their time waiting, so this saves minutes. Each case gets its
    own Spark session and `tmp_path`; all other fixtures are shared.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if _TEST_REPORT_KEY not in pyfuncitem.stash:
        test_fn = pyfuncitem.function
        fixtures = pyfuncitem.funcargs
        with ThreadPoolExecutor(max_workers=6) as pool:
            for case in (
                item for item in pyfuncitem.session.items if item.function is test_fn
            ):
                params = {
                    **fixtures,
                    **case.callspec.params,
                    "spark": fixtures["spark"].newSession(),
                }
                if "tmp_path" in fixtures:
                    params["tmp_path"] = Path(
                        tempfile.mkdtemp(dir=fixtures["tmp_path"])
                    )
                kwargs = {
                    name: params[name] for name in inspect.signature(test_fn).parameters
                }
                case.stash[_TEST_REPORT_KEY] = pool.submit(test_fn, **kwargs)
    pyfuncitem.stash[_TEST_REPORT_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a large UTC offset so that jobs that depend on the session time zone fail.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "2g",
            # The suite runs thousands of tiny jobs, so favor fast JIT compilation over peak speed.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn300m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """Path to the smallest shared dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Path to a shared dataset large enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Path to a tiny export with many ties, duplicates, nulls, orphan rows and invalid values."""
    return write_export(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to an export in which every table and feed is empty."""
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def datasets(small, medium, odd, empty):
    """Dataset paths keyed by name, for tests that run on multiple datasets."""
    large = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return {
        "small": small,
        "medium": medium,
        "large": large,
        "odd": odd,
        "empty": empty,
    }
