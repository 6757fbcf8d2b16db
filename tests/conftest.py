"""Shared fixtures for the Spark session and the sample table folders."""

import contextlib
import os
from pathlib import Path

import numpy as np
import pytest

from sievefold.dataset import Dataset
from sievefold.models import blocks
from sievefold.session import build_session, create_local_dataframe
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.ui.showConsoleProgress": "false",
    }
    # Start outside the repository so that workers cannot import the package, as on a cluster without it installed.
    with contextlib.chdir(work_dir):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def damaged_tables() -> str:
    """A copy of the sample tables with nulls, duplicate rows and duplicate keys. Skips the test if unavailable."""
    if not Path(folder := get_sample_folder("odd")).exists():
        pytest.skip("TEST_DATA_DIR has no folder 'odd'")
    return folder


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, small_tables) -> str:
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder, like=small_tables)
    return str(folder)


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request) -> str:
    """Run a test on both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def planted(spark) -> Dataset:
    """Synthetic data: `signal` is a strong predictor, `hint` and `kind` are weak, and the rest are uninformative."""
    rng = np.random.default_rng(3)
    rows = []
    for row_id in range(900):
        signal, hint, noise = rng.normal(size=3).tolist()
        kind = rng.choice(["a", "b", "B", None])
        label = int(2.5 * signal + 0.9 * hint + (kind == "b") - 1.5 > rng.logistic())
        hint = [None, float("nan"), hint][min(row_id % 10, 2)]
        rows.append(
            (
                row_id,
                None if row_id % 100 == 0 else label,
                signal,
                hint,
                noise,
                5,
                None,
                kind,
            )
        )
    schema = "id bigint, label int, signal double, hint double, `no.ise` double, flat int, empty double, kind string"
    return Dataset.describe(create_local_dataframe(spark, rows, schema), "id", "label")


@pytest.fixture
def many_partitions(monkeypatch):
    """Partition even small training sets across all cores."""
    monkeypatch.setattr(blocks, "TASK_VALUES", 1)
