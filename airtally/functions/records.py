"""Row-wise expressions over multiple columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, explode, isnull, lit, struct, to_json


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(operator.or_, (isnull(column) for column in columns))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum integer or boolean columns row-wise, treating nulls as 0."""
    return reduce(
        operator.add, (coalesce(column.cast("bigint"), lit(0)) for column in columns)
    )


def to_json_object(columns: Iterable[str]) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def prevent_pushdown(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator to block predicate pushdown.

    Spark inlines a column's expression into every predicate that references it, so an expensive expression is
    evaluated several times per row. Predicates on a generator's output cannot be pushed below it.
    """
    return explode(array(column))
