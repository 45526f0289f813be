"""Text queries against their reference SQL, plus small hand-made cases."""

from __future__ import annotations

import pytest

from sitepulse.operators import words
from sitepulse.plans import text, text_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_for

CASES = {
    "line_tokens": (text.line_tokens, text_sql.LINE_TOKENS),
    "windowed_word_count": (text.windowed_word_count, text_sql.WINDOWED_WORD_COUNT),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    query, sql = CASES[name]
    assert_same_rows(spark_rows(query(spark, base)), duck_rows(duck_for(base), sql))


def test_single_space_split_edge_cases(spark):
    rows = [(1, "a  b "), (2, " a"), (3, ""), (4, "  "), (5, "a\tb\t"), (6, "X, y!  ")]
    df = spark.createDataFrame(rows, "line_id bigint, line_text string")
    got = sorted((r.line_id, r.position, r.token) for r in words.line_tokens(df).collect())
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 1, ""), (2, 2, "a"), (3, 1, ""),
                   (5, 1, "a\tb\t"), (6, 1, "X,"), (6, 2, "y!")]
