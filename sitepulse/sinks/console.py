"""Print every row of a DataFrame from the tasks that hold them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def print_rows(rows: DataFrame, write: Callable[[str], object] = print) -> None:
    """Write one line ``column=value, ...`` for each row, without a limit and without collecting them.

    ``write`` runs on the executors; by default lines go to their standard output.
    """
    columns = rows.columns

    def show(part) -> None:
        for row in part:
            write(", ".join(f"{name}={value}" for name, value in zip(columns, row, strict=True)))

    rows.foreachPartition(show)
