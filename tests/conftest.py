"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cellcohort-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cellcohort-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="cellcohort-test-")


SHEET_DDL = (
    "sheet string, line_no int, received_at timestamp, project string, subject string, condition string, "
    "age int, sex string, treatment string, response string, sample string, sample_type string, "
    "time_from_treatment_start int, b_cell bigint, cd8_t_cell bigint, cd4_t_cell bigint, nk_cell bigint, "
    "monocyte bigint, notes string"
)
