"""Shared helpers for corpus operators: row keys and annotation joins.

A documents table has the columns ``doc_id`` and ``text``. Both are nullable and neither has to be
unique: a *document* is a distinct pair of the two, and rows that match on both are duplicates.
Other columns pass through unchanged, unless an operator overwrites them by adding a column of the
same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillsight.functions.expressions import aliased_exprs
from tillsight.operators.joins import lookup


def row_key(id_expr: str, content_expr: str) -> str:
    """Return a SQL expression for a compact id and content-hash key, sorting by id, nulls last."""
    return (
        f"named_struct('anonymous', {id_expr} IS NULL, 'id', bigint({id_expr}), "
        f"'digest', xxhash64({content_expr}))"
    )


DOCUMENT_KEY = row_key("doc_id", "text")


def join_annotations(
    rows: DataFrame, key: str, annotations: DataFrame, **columns: str
) -> DataFrame:
    """Left join ``annotations`` to ``rows`` and add ``columns`` computed from the joined values.

    The ``key`` expression is matched against the ``key`` column of ``annotations``, which should be
    materialized. Annotation columns are null for unmatched rows.
    """
    passthrough = [name for name in rows.columns if name.lower() not in columns]
    keyed_df = rows.select(
        expr(key).alias("key"),
        *(_quoted_column(name).alias(f"_{i}") for i, name in enumerate(passthrough)),
    )
    return lookup(keyed_df, annotations, ["key"], "left", spread_by=()).select(
        *(col(f"_{i}").alias(name) for i, name in enumerate(passthrough)),
        *aliased_exprs(**columns),
    )


def alias_passthrough_columns(documents: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` so that operators do not overwrite them."""
    return documents.toDF(*_safe_names(documents))


def restore_columns(rows: DataFrame, original: DataFrame) -> DataFrame:
    """Undo ``alias_passthrough_columns(original)``, keeping only the columns of ``original``."""
    return rows.select(*_safe_names(original)).toDF(*original.columns)


def _safe_names(documents: DataFrame) -> list[str]:
    return [
        name if name.lower() in ("doc_id", "text") else f"aside_{i}"
        for i, name in enumerate(documents.columns)
    ]


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
