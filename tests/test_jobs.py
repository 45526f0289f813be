"""Runnable jobs: the bounded student jobs and a dashboard on a real processing clock."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile

import pytest

from sitepulse import jobs
from sitepulse.streaming import dashboard


@pytest.mark.parametrize("kind", ["aged-15-to-20", "running-count", "partition-by-age",
                                  "running-reduce", "running-sum", "self-union"])
def test_student_table_jobs(spark, sf0001, kind):
    assert jobs.student_table_job(spark, sf0001, kind).count() > 0


def test_land_orders_rerun_writes_each_record_once(spark, odd):
    from sitepulse.plans import sales
    root = tempfile.mkdtemp(prefix="landing-")
    lines, rejects = os.path.join(root, "lines"), os.path.join(root, "quarantine")
    for _ in range(2):
        sales.land_orders(spark, odd, lines, rejects)
    landed = spark.read.parquet(lines)
    assert landed.count() == landed.select("msg_partition", "msg_offset").distinct().count()
    assert landed.count() == sales.order_feed_landing(spark, odd).count()
    assert spark.read.parquet(rejects).count() == sales.order_quarantine(spark, odd).count()


def test_written_partitions_hold_one_age_each(spark, sf0001):
    from sitepulse.operators import students
    from sitepulse.sources.tables import read_students
    path = os.path.join(tempfile.mkdtemp(prefix="by-age-"), "students")
    rows = read_students(spark, sf0001)
    students.write_partitioned_by_age(rows, path)
    back = spark.read.parquet(path)
    assert back.count() == rows.count()
    folders = {d for d in os.listdir(path) if d.startswith("age=")}
    assert len(folders) == rows.select("age").distinct().count()
