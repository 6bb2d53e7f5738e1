"""Conforming projected rows to their table.

Every column gets its table type (a lossless cast or NULL); a row is rejected
when a required column is NULL or a cast would lose a non-NULL value.  Rows
keep any lineage columns (``path``, ``line_no``, ``load_id``) they arrive with.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.schemas import TABLES, Table

LINEAGE = ("path", "line_no", "load_id", "feed")


def _table(table: str | Table) -> Table:
    return TABLES[table] if isinstance(table, str) else table


def _typed(rows: DataFrame, table: Table) -> tuple[list[Column], Column]:
    """Cast expressions for the table's columns, and a reason-for-rejection column."""
    have = {f.name: f.dataType for f in rows.schema.fields}
    casts, reasons = [], []
    for field in table.schema.fields:
        src = F.col(field.name)
        if field.name not in have:
            value = F.lit(None).cast(field.dataType)
        elif have[field.name] == field.dataType:
            value = src
        else:
            value = src.try_cast(field.dataType)
            reasons.append(F.when(src.isNotNull() & value.isNull(), F.lit(f"{field.name}: not a {field.dataType.simpleString()}")))
        if field.name in table.required:
            reasons.append(F.when(value.isNull(), F.lit(f"{field.name}: required")))
        casts.append(value.alias(field.name))
    reason = F.coalesce(*reasons) if reasons else F.lit(None).cast("string")
    return casts, reason


def conform_split(rows: DataFrame, table: str | Table) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with a ``reason``) for ``table``."""
    t = _table(table)
    casts, reason = _typed(rows, t)
    lineage = [c for c in LINEAGE if c in rows.columns]
    checked = rows.select(*lineage, *casts, reason.alias("_reason"))
    valid = checked.where(F.col("_reason").isNull()).drop("_reason")
    rejected = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, rejected


def conform(rows: DataFrame, table: str | Table) -> DataFrame:
    """Only the rows of ``rows`` that conform to ``table``, typed as the table."""
    valid, _ = conform_split(rows, table)
    return valid


def missing_reason(row: Column, table: str | Table, written: dict[str, Column] | None = None) -> Column:
    """The required columns that are NULL in a row struct, as 'name missing' joined by ', '; NULL if there are none.

    A column in ``written`` is 'invalid' instead if the document has a text for
    it that the table's type can't hold.
    """
    reasons = []
    for c in _table(table).required:
        if c != "updated_at":
            text = (written or {}).get(c, F.lit(None))
            reasons.append(F.when(row[c].isNull(), F.when(text.isNull(), F.lit(f"{c} missing")).otherwise(F.lit(f"{c} invalid"))))
    return F.nullif(F.array_join(F.array(*reasons), ", "), F.lit(""))


def table_columns(rows: DataFrame, table: str | Table) -> DataFrame:
    """Just the table's columns, in table order."""
    return rows.select(*_table(table).columns)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
