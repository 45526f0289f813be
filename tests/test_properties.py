"""Property tests against brute-force models written in plain Python."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from sitepulse.operators import site_metrics
from sitepulse.plans import sales
from tests.compare import assert_same_rows, spark_rows


def java_split_on_space(line: str) -> list[str]:
    """Java's String.split(" "): empty input gives one empty token; trailing empties go."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab \té", max_size=12), min_size=1, max_size=25))
def test_tokens_match_java_split(spark, lines):
    from sitepulse.operators import words
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line_text string")
    got = {}
    for r in words.line_tokens(df).collect():
        got.setdefault(r.line_id, []).append((r.position, r.token))
    for i, line in enumerate(lines):
        tokens = [t for _, t in sorted(got.get(i, []))]
        assert tokens == java_split_on_space(line), repr(line)


def test_merge_of_any_grain_equals_direct_aggregation(spark, odd):
    lines = sales.metric_lines(spark, odd)
    direct = spark_rows(site_metrics.site_daily_metrics(lines))
    for grain in ("15 minutes", "1 hour", "6 hours", "1 day"):
        merged = site_metrics.merge_partials(site_metrics.hourly_partials(lines, part=grain))
        assert_same_rows(spark_rows(merged), direct)
