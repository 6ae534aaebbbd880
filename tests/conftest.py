"""Shared fixtures: one local Spark session for the whole run, with its own scratch folders."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from hirescope.session import build_session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="hirescope-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "hirescope-tests",
        master="local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd():
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture
def count_tasks(spark):
    """Runs a function with 40 shuffle partitions, all of them kept, and counts Spark's tasks for it."""
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}

    def count(run) -> tuple[list, int]:
        old = {k: spark.conf.get(k) for k in settings}
        group, tracker = uuid.uuid4().hex, spark.sparkContext.statusTracker()
        spark.sparkContext.setJobGroup(group, "")
        try:
            for k, v in settings.items():
                spark.conf.set(k, v)
            got = run()
        finally:
            for k, v in old.items():
                spark.conf.set(k, v)
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
        return got, sum(info.numTasks for s in stages if (info := tracker.getStageInfo(s)))

    return count
