"""Reference SQL (DuckDB dialect) for the student queries, used to test them.

The running reduce is written as a recursive fold over each band's rows in
seq order, the literal definition of the operator.
"""

from __future__ import annotations

from sitepulse.plans.sales_sql import records_cte

_BAND = """CASE WHEN age BETWEEN 10 AND 15 THEN 'age from 10 to 15'
            WHEN age BETWEEN 16 AND 25 THEN 'age from 16 to 25'
            WHEN age IS NOT NULL THEN 'age from 26 to 30' END"""

STUDENTS_AGED_15_TO_20 = "SELECT seq, id, name, age FROM students WHERE age BETWEEN 15 AND 20"

STUDENT_AGE_BAND = f"SELECT seq, age, {_BAND} AS band FROM students"

STUDENTS_PARTITIONED_BY_AGE = "SELECT seq, id, name, age FROM students"

STUDENT_SELF_UNION = ("SELECT seq, id, name, age FROM students UNION ALL "
                      "SELECT seq, id, name, age FROM students")

STUDENT_MULTI_KEY_SORT = """
SELECT row_number() OVER (ORDER BY id ASC NULLS LAST, age DESC NULLS LAST,
                                   name ASC NULLS LAST) AS position, id, name, age
FROM students"""

RUNNING_COUNT_PER_AGE = """
SELECT seq, age, count(*) OVER (PARTITION BY age ORDER BY seq) AS running_count
FROM students WHERE age IS NOT NULL"""

RUNNING_AGE_SUM_PER_BAND = f"""
SELECT seq, band,
  first_value(id) OVER (PARTITION BY band ORDER BY seq) AS id,
  first_value(name) OVER (PARTITION BY band ORDER BY seq) AS name,
  sum(age) OVER (PARTITION BY band ORDER BY seq)::BIGINT AS age_sum
FROM (SELECT *, {_BAND} AS band FROM students WHERE age IS NOT NULL)"""

AGE_COUNTS = "SELECT age, count(*)::BIGINT AS row_count FROM students WHERE age IS NOT NULL GROUP BY age"

BAND_AGE_TOTALS = f"""
SELECT band, arg_min(id, seq) AS id, arg_min(name, seq) AS name,
  sum(age)::BIGINT AS age_sum, count(*)::BIGINT AS row_count
FROM (SELECT *, {_BAND} AS band FROM students WHERE age IS NOT NULL)
GROUP BY band"""

_FOLD = f"""
WITH RECURSIVE b AS (
  SELECT seq, {_BAND} AS band, id, name, age,
         row_number() OVER (PARTITION BY {_BAND} ORDER BY seq) AS rn
  FROM students WHERE age IS NOT NULL AND id IS NOT NULL
),
r(seq, band, rn, id, name, age) AS (
  SELECT seq, band, rn, id, name, age FROM b WHERE rn = 1
  UNION ALL
  SELECT b.seq, b.band, b.rn,
    CASE WHEN r.id + b.id >= 0 THEN (r.id + b.id) // 2 ELSE -((-(r.id + b.id)) // 2) END,
    coalesce(r.name, 'null') || ',' || coalesce(b.name, 'null'),
    greatest(r.age, b.age)
  FROM r JOIN b ON b.band = r.band AND b.rn = r.rn + 1
)"""

RUNNING_REDUCE_PER_BAND = _FOLD + "\nSELECT seq, band, id, name, age FROM r"

RUNNING_REDUCE_FINAL_PER_BAND = _FOLD + """
SELECT band, id, name, age, rn::BIGINT AS row_count
FROM r QUALIFY rn = max(rn) OVER (PARTITION BY band)"""

STUDENT_JSON_PUBLISH = """
SELECT seq, '{' || concat_ws(',',
    CASE WHEN age IS NOT NULL THEN '"age":' || age END,
    CASE WHEN id IS NOT NULL THEN '"id":' || id END,
    CASE WHEN name IS NOT NULL THEN '"name":' || to_json(name)::VARCHAR END) || '}' AS value
FROM students"""

_STUDENT_FIELDS = [("age", "age", "INTEGER"), ("id", "id", "BIGINT"), ("name", "name", "VARCHAR")]

STUDENT_RECORDS_CTE = records_cte("student_messages", _STUDENT_FIELDS, ["id", "age"])

STUDENT_FEED_DECODE = f"""WITH {STUDENT_RECORDS_CTE}
SELECT msg_partition, msg_offset, id, name, age FROM records WHERE decode_error IS NULL"""

STUDENT_FEED_TO_TABLE = f"""WITH {STUDENT_RECORDS_CTE}
SELECT id, name, age FROM records WHERE reason IS NULL"""

STUDENT_QUARANTINE = f"""WITH {STUDENT_RECORDS_CTE}
SELECT msg_partition, msg_offset, ingest_ts, payload, reason FROM records WHERE reason IS NOT NULL"""
