import os
from pathlib import Path

import pytest

pytest.register_assert_rewrite("tests.compare")

from courtcast.operators.skew import MAX_TASK_ROWS_SETTING
from courtcast.queries.features import training_features
from courtcast.session import build_session, checkpointed
from courtcast.sources.namespace import Namespace
from courtcast.sources.schemas import SCHEMAS
from courtcast.sources.tables import records_to_dataframe
from tests.odd_rows import write_tables_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Path to the smallest dataset, with edge-case rows added to each table."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def model_rows(spark, data_root):
    """Training features with enough games to fit a model."""
    return checkpointed(training_features(spark, str(data_root / "sf0.01")))


@pytest.fixture(scope="session")
def table(spark):
    """Build a base table from tuples in schema order. Omitted trailing columns are null."""

    def build_table(name, rows):
        return records_to_dataframe(
            spark, (dict(zip(SCHEMAS[name], row)) for row in rows), SCHEMAS[name]
        )

    return build_table


@pytest.fixture
def namespace(spark, tmp_path) -> Namespace:
    return Namespace(spark, str(tmp_path / "namespace"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def hot_above(configure):
    """Lower the hot-key threshold to a given row count, scaled by the operator's row weight."""
    return lambda rows, weight=1: configure(MAX_TASK_ROWS_SETTING, round(rows * weight))
