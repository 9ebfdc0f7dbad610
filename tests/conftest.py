"""Shared pytest fixtures."""

import os
import textwrap
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter

from tallymill.session import build_session, overridden
from tallymill.sources.literals import lookup_table

pytest.register_assert_rewrite("tests.support")

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a non-UTC time zone to catch zone-dependent results."""
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "3g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the test data root, which has one subdirectory per scale factor."""
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(root_dir)


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Return the directory of the default dataset used to compare query results."""
    return data_root / "sf0.01"


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def any_data_dir(data_root, request):
    """Parametrize over the default dataset and, if available, an edge-case variant.

    The variant has extra nulls, duplicate rows and duplicate keys.
    """
    if request.param == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("there is no folder of odd rows")
    return data_root / request.param


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from a schema and rows; single-column rows can be passed as scalars."""

    def create_df(schema, *rows):
        return lookup_table(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture
def csv_file(tmp_path):
    """Dedent text, write it to a temporary file and return the path."""

    def write(text, name="export.csv"):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(textwrap.dedent(text).lstrip("\n"), encoding="utf-8")
        return str(path)

    return write


@pytest.fixture
def as_if_large(spark):
    """Disable auto broadcast joins and partition coalescing to exercise large-input code paths."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, overrides):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet, including intermediates."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_ansi_mode(spark, request):
    """Run a test with ANSI mode on and off."""
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield
