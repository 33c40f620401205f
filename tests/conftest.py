import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyflow import Folder, build_session
from tallyflow.sources.tables import SCHEMAS
from tests.awkward_rows import EDGE_CASE_ROWS

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with DST and a half-hour offset to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tallyflow-tests", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir, tmp_path_factory) -> str:
    """The smallest sample tables, each with its edge-case rows added."""
    folder = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        sample = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        rows = [
            dict(zip(sample.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS[name]
        ]
        edge_cases = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(data_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def large_tables(data_dir) -> str:
    """Sample tables large enough to test approximate algorithms and models."""
    return str(data_dir / "sf0.1")


@pytest.fixture
def work(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)
