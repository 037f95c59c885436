"""Distributed running totals that avoid processing a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, lit

from tillsight.functions.expressions import aliased_exprs
from tillsight.functions.frames import union_by_name
from tillsight.storage.scratch import materialize


def running_totals(
    df: DataFrame,
    order_by: Column | str,
    group_cols: Sequence[str] = (),
    **measures: str,
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each measure, grouped by ``group_cols``.

    The running total includes the current row, so a measure of ``1L`` gives row numbers.
    ``order_by`` must have no ties within a group; aggregate ties first.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned.
    Each partition starts with an offset row holding the total of all preceding partitions, and is
    then summed independently.
    """
    partitioned = df.repartitionByRange(*group_cols, order_by)
    # Materialize because the range boundaries would otherwise differ between evaluations.
    rows = materialize(
        partitioned.select("*", *aliased_exprs(_slice="spark_partition_id()"))
    )
    rows = rows.select(
        "*", *aliased_exprs(**{f"_{name}": sql for name, sql in measures.items()})
    )

    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        rows.groupBy(*group_cols, "_slice")
        .agg(*aliased_exprs(**{f"_sum_{name}": f"sum(_{name})" for name in measures}))
        .select(
            *group_cols,
            "_slice",
            lit(True).alias("_opening"),
            *(
                F.sum(f"_sum_{name}").over(preceding_window).alias(f"_{name}")
                for name in measures
            ),
            *(
                F.sum(f"_sum_{name}").over(full_window).alias(f"_all_{name}")
                for name in measures
            ),
        )
    )

    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(desc_nulls_last("_opening"), order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = union_by_name(rows, offsets).select(
        *df.columns,
        "_opening",
        *(
            F.sum(f"_{name}").over(running_window).alias(f"running_{name}")
            for name in measures
        ),
        *(
            F.max(f"_all_{name}").over(running_window).alias(f"total_{name}")
            for name in measures
        ),
    )
    return totals.filter("_opening IS NULL").drop("_opening")
