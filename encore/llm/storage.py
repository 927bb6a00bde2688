"""Intermediate tables of multi-step operators, kept where every executor can read them."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from encore.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps then start from files that survive the loss of any executor, and a step that is
    used twice is computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_own_names(*results: str) -> Callable:
    """Let an operator on a table use column names that begin with an underscore, whatever columns the table has.

    The table's own columns of that kind are renamed for the operator and get their names back afterwards. Those
    named like one of the operator's ``results`` give way to it.
    """

    def around(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **named) -> DataFrame:
            docs = docs.drop(*results)
            asked = {a for a in (*args, *named.values()) if isinstance(a, str)}
            aside = {}
            for name in docs.columns:
                if name.startswith("_") and name not in asked:
                    new = f"own{name}"
                    while new in docs.columns:
                        new = f"own_{new}"
                    aside[name] = new
            found = operator(docs.withColumnsRenamed(aside), *args, **named)
            return found.withColumnsRenamed({new: name for name, new in aside.items()})

        return run

    return around
