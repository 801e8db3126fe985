"""Shared fixtures."""

import itertools
import os
import uuid
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import ExitStack, contextmanager, suppress
from pathlib import Path

import pytest

from leafmill.runtime.session import build_session
from leafmill.sources.versions import Versions
from leafmill.sources.warehouse import Warehouse
from tests.building import arrow_table, disable_broadcast


@pytest.fixture(scope="session")
def shuffle_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("local")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, shuffle_folder):
    """Provide a local session that retries failed tasks once, to mimic cluster retries."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.local.dir": str(shuffle_folder),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a fractional-hour UTC offset to expose time zone dependencies.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a dataset name or DDL schema, and tuples or partial dicts."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows))


@pytest.fixture
def reopen(spark, tmp_path):
    """Open the test's warehouse directory under a new schema to simulate a fresh session."""
    return lambda: Warehouse(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse")
    )


@pytest.fixture
def warehouse(reopen) -> Warehouse:
    return reopen()


@pytest.fixture
def as_if_large(monkeypatch):
    disable_broadcast(monkeypatch)


@pytest.fixture
def settings(spark):
    """Set session config values for one test and unset them afterwards."""
    with ExitStack() as stack:

        def apply_settings(values: dict[str, str]) -> None:
            for key, value in values.items():
                stack.callback(spark.conf.unset, key)
                spark.conf.set(key, value)

        yield apply_settings


@pytest.fixture
def shuffled_bytes(spark, shuffle_folder):
    """Run a callable and return the number of shuffle bytes it wrote."""

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in shuffle_folder.glob("blockmgr-*/*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    def measure(action) -> int:
        baseline, observed = get_file_sizes(), {}
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(action)
            # Poll because Spark may delete shuffle files before the action finishes.
            while not wait([future], timeout=0.02).done:
                observed |= get_file_sizes()
        future.result()
        return sum(
            size
            for path, size in (observed | get_file_sizes()).items()
            if path not in baseline
        )

    return measure


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Simulate a crash on a table's n-th write, after the files are written but before commit."""

    def inject_failure(table: str, nth: int = 1) -> None:
        original_new = Versions.new
        write_counter = itertools.count(1)

        @contextmanager
        def failing_new(self, *args):
            with original_new(self, *args) as folder:
                yield folder
                if self.path.endswith(f"/{table}") and next(write_counter) == nth:
                    raise RuntimeError("stopped by the test")

        monkeypatch.setattr(Versions, "new", failing_new)

    return inject_failure
