"""Projections as column expressions: one document in, an array of table rows out.

A projection written this way can be used alone (``project`` inlines the
rows of one table) or together with every other table of a load in a single
generator, so one pass over parsed documents produces all tables at once.
Row structs carry a table's columns except ``updated_at``, which is the
document's load time and is added when the rows are inlined.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.schemas import TABLES

LINEAGE = ("path", "line_no", "load_id")

RowsOf = Callable[[Column], Column]


def empty() -> Column:
    return F.array()


def only_if(condition: Column, rows: Column) -> Column:
    """``rows`` when ``condition`` holds, otherwise no rows (never NULL)."""
    return F.when(F.coalesce(condition, F.lit(False)), rows).otherwise(empty())


def each(array: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn`` of every element; a NULL array has no elements."""
    return F.transform(F.coalesce(array, empty()), fn)


def flat_each(array: Column, fn: Callable[[Column], Column]) -> Column:
    """Concatenation of the row arrays ``fn`` gives for every element."""
    return F.flatten(each(array, lambda x: F.coalesce(fn(x), empty())))


def accepted(rows: Column, table: str) -> Column:
    """The rows that hold every required value of ``table`` (``updated_at`` aside)."""
    required = [c for c in TABLES[table].required if c != "updated_at"]
    return F.filter(rows, lambda r: reduce(lambda a, b: a & b, [r[c].isNotNull() for c in required]))


def project(docs: DataFrame, table: str, rows: Column) -> DataFrame:
    """One row per accepted element of ``rows``: lineage plus the table's columns."""
    exploded = docs.select(*LINEAGE, "updated_at", F.inline(accepted(rows, table)))
    return exploded.select(*LINEAGE, *TABLES[table].columns)


def errors(rows: Column, error_type: str, source: str) -> Column:
    """Error rows (order_number, error_type, source) for every element of ``rows``."""
    return F.transform(
        rows,
        lambda r: F.struct(r["order_number"].alias("order_number"), F.lit(error_type).alias("error_type"), F.lit(source).alias("source")),
    )
