"""Keeping the caller's columns out of the way of an operator's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def numbered_columns(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns renamed by their place, and the new name of each.

    An operator that works on the renamed columns can name its own as it likes, whatever extra
    columns the caller's table has; ``toDF`` gives them their names back.
    """
    names = {c: f"_column_{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names
