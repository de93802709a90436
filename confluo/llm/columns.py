"""Helper columns of operators that carry all columns of their input."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def helper_columns(*helpers: str) -> Callable:
    """Lets an operator add columns with these names although its input may have columns so called.

    Such columns have another name while the operator works and come out unchanged.
    """
    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            away = {c: f"{c} of the input" for c in docs.columns if c.lower() in helpers}
            options = {k: away.get(v, v) if k in ("text", "host") else v for k, v in options.items()}
            out = operator(docs.withColumnsRenamed(away), *args, **options)
            return out.withColumnsRenamed({new: old for old, new in away.items()})

        return run

    return wrap
