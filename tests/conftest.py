"""Shared fixtures: one local Spark session and the landing tables used by tests.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` tables (and the small
``odd`` copy with nulls, repeats and repeated keys) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        raise RuntimeError("TEST_DATA_DIR must name the folder that holds the landing tables")
    return folder


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clinicflow-tests-")
    os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("clinicflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="clinicflow-out-")


def landing_rows(folder: str) -> tuple[list[dict], list[dict]]:
    lines = pq.read_table(os.path.join(folder, "fhir_ndjson_lines.parquet")).to_pylist()
    files = pq.read_table(os.path.join(folder, "fhir_json_files.parquet")).to_pylist()
    return lines, files


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def dataset(request):
    folder = os.path.join(data_dir(), request.param)
    lines, files = landing_rows(folder)
    return folder, lines, files
