"""Column mappings and clients of live connections, without servers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from sitepulse.sinks.kv import RedisStore


def file_client(folder: str):
    """A stand-in for the Redis client that keeps its entries as files and compares versions as the script does."""

    class Client:
        def __init__(self, **_):
            pass

        def register_script(self, _):
            def put(keys, args, client):
                path = os.path.join(folder, keys[0])
                if not os.path.exists(path) or json.load(open(path))[1] < args[1]:
                    with open(path, "w") as file:
                        json.dump(args, file)
            return put

        def pipeline(self, transaction):
            return self

        def execute(self):
            pass

    return Client


def test_an_older_day_never_replaces_a_newer_one(spark, tmp_path):
    store = RedisStore("host", connect=file_client(str(tmp_path)))
    for batch, (day, value) in enumerate([(2, "second"), (1, "first"), (2, "second again"), (1, "late")]):
        entry = spark.range(1).select(F.lit("site").alias("key"), F.lit(value).alias("value"),
                                      F.lit(dt.datetime(2024, 1, day)).alias("version"))
        store.put(entry, batch)
    assert json.load(open(tmp_path / "site"))[0] == "second again"
