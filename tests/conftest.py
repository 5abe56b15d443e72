"""Shared fixtures. Set TEST_DATA_DIR to the directory containing the sample feeds."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import feeds
from tillhouse.model.warehouse import Warehouse
from tillhouse.operators.ordered import GROUP_ROWS_SETTING
from tillhouse.runtime.inline import inline_table
from tillhouse.runtime.session import build_session

# The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A half-hour offset with DST exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 1
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_feed(samples, tmp_path_factory) -> str:
    """Write a copy of the smallest sample feed with corrupted rows and hot keys added."""
    return feeds.write_edge_case_feed(
        samples / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: inline_table(spark, rows, schema)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def slicing(configure):
    """Lower the row limit so `group_ordered` treats even small groups as too large for one task."""
    configure({GROUP_ROWS_SETTING: "16"})


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written during a test."""
    explain = spark.sparkContext._jvm.PythonSQLUtils.explainString
    init = DataFrameWriter.__init__
    plans = []

    def capture_plan(writer, df):
        plans.append(explain(df._jdf.queryExecution(), "formatted"))
        init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture
def scans(spark, monkeypatch, configure) -> list[str]:
    """Capture the Parquet scan nodes of each DataFrame written or collected during a test."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    explain = spark.sparkContext._jvm.PythonSQLUtils.explainString
    scan_nodes = []
    df_class = type(spark.range(0))
    collect = df_class.collect
    init = DataFrameWriter.__init__

    def capture_scans(df):
        plan_nodes = explain(df._jdf.queryExecution(), "formatted").split("\n\n")
        scan_nodes.extend(node for node in plan_nodes if "\nLocation: " in node)
        return df

    monkeypatch.setattr(df_class, "collect", lambda df: collect(capture_scans(df)))
    monkeypatch.setattr(
        DataFrameWriter, "__init__", lambda self, df: init(self, capture_scans(df))
    )
    return scan_nodes
