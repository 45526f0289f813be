"""A continuous change feed over a dashboard's refreshed results.

The dashboard writes each refresh's results (one row per site and day that
changed, numbered by ``refresh_id``). This job reads them as a stream and
keeps, per site and day, the line count it last emitted. A result is
published as a compact JSON change record only when its count differs, so
repeated or replayed refreshes never produce a second record for the same
count. The state is one number per site and day.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sitepulse.operators.publish import change_record_value

# Runs in Python workers; shipped by value so workers need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGE_SCHEMA = "site_id bigint, window_start timestamp, sub_order_count bigint, payload string"


def _emit_changes(key, pdfs: Iterator[pd.DataFrame], state: GroupState):
    rows = pd.concat(list(pdfs), ignore_index=True).sort_values(
        ["refresh_id", "sub_order_count"], kind="stable")
    last = state.get[0] if state.exists else None
    out = []
    for count, payload in zip(rows["sub_order_count"], rows["payload"]):
        count = int(count)
        if last is None or count != last:
            out.append((key[0], key[1], count, payload))
            last = count
    state.update((last,))
    if out:
        yield pd.DataFrame(out, columns=["site_id", "window_start", "sub_order_count", "payload"])


def change_feed_stream(results: DataFrame) -> DataFrame:
    """Change records from a stream of refreshed site results (with ``refresh_id``)."""
    rows = results.select("site_id", "window_start", "refresh_id", "sub_order_count",
                          change_record_value().alias("payload"))
    return rows.groupBy("site_id", "window_start").applyInPandasWithState(
        _emit_changes, CHANGE_SCHEMA, "last_count bigint", "append", GroupStateTimeout.NoTimeout)
