"""Shared fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tillroll.session import build_session
from tillroll.storage.folders import COMMIT_MARKER, TableFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tillroll-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@contextmanager
def pretend_tables_are_large(
    spark: SparkSession, enabled: bool = True
) -> Iterator[None]:
    """Force the large-table code paths: disable broadcast joins and lower the hot key threshold to 20 rows."""
    with pytest.MonkeyPatch.context() as patch:
        if enabled:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            patch.setattr("tillroll.operators.joins.HOT_KEY_ROWS", 20)
            patch.setattr("tillroll.operators.joins.HOT_KEY_SHARE", 0)
            patch.setattr("tillroll.operators.joins.KEY_SAMPLE_FRACTION", 0.5)
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def large_tables(spark: SparkSession) -> Iterator[None]:
    with pretend_tables_are_large(spark):
        yield


class WriteWatcher:
    """Records the names of completed table writes, and can inject a failure during a write."""

    def __init__(self):
        self.finished: list[str] = []
        self.doomed: str | None = None

    @contextmanager
    def stop_at(self, table_name: str) -> Iterator[None]:
        """Expect the block to fail while writing `table_name`, leaving data files but no commit marker."""
        self.doomed = table_name
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
        self.doomed = None


@pytest.fixture
def writes(monkeypatch: pytest.MonkeyPatch) -> WriteWatcher:
    watcher = WriteWatcher()
    original_write = TableFolder.write

    def patched_write(folder: TableFolder, name: str, *args, **kwargs):
        result = original_write(folder, name, *args, **kwargs)
        if watcher.doomed and f"/{watcher.doomed}/" in f"{folder.path(name)}/":
            Path(folder.path(name), COMMIT_MARKER).unlink()
            raise InterruptedError("stopped on purpose")
        watcher.finished.append(name)
        return result

    monkeypatch.setattr(TableFolder, "write", patched_write)
    return watcher
