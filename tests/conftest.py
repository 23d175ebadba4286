from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.compare import to_sorted_rows
from tests.rows import generate_edge_case_tables, append_source_files
from tillwise.operators.joins import BROADCAST_SETTING
from tillwise.session import build_session
from tillwise.sources.store import PendingSnapshot, TableStore

# The tests run thousands of tiny queries, so the optimizing JIT compiler's overhead outweighs its benefit.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:+UseParallelGC",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.ui.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable broadcast joins to exercise the code paths for large data."""
    configure({BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    append_source_files(data_dir, **generate_edge_case_tables())
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def result(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Run a job on a data directory containing only the given tables and return its sorted rows."""

    def run_job(job: Callable, *args, **tables: list[tuple]) -> list[tuple]:
        append_source_files(tmp_path, **tables)
        return to_sorted_rows(job(spark, str(tmp_path), *args))

    return run_job


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, list[DataFrame]]:
    """Capture the DataFrame passed to each table store write, keyed by table name."""
    plans, original_write = {}, PendingSnapshot._write

    def record_write(
        snapshot: PendingSnapshot, name: str, df: DataFrame, *args
    ) -> DataFrame:
        plans.setdefault(name, []).append(df)
        return original_write(snapshot, name, df, *args)

    monkeypatch.setattr(PendingSnapshot, "_write", record_write)
    return plans


@pytest.fixture
def shuffles(capsys) -> Callable[[DataFrame], list[set[str]]]:
    """Return a function that lists the input columns of each shuffle in a DataFrame's physical plan."""

    def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
        df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return get_shuffle_columns
