"""Paths that only matter at scale, exercised on small data with small parameters."""

from __future__ import annotations

import datetime as dt

from sitepulse.operators import  students
from sitepulse.plans import students_sql
from sitepulse.sources.tables import read_students
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for


def test_running_totals_across_many_blocks(spark, odd):
    rows = read_students(spark, odd)
    con = duck_for(odd)
    for block in (1, 7, 64):
        assert_same_rows(spark_rows(students.running_count_per_age(rows, block_size=block)),
                         duck_rows(con, students_sql.RUNNING_COUNT_PER_AGE))
        assert_same_rows(spark_rows(students.running_age_sum_per_band(rows, block_size=block)),
                         duck_rows(con, students_sql.RUNNING_AGE_SUM_PER_BAND))
