"""Summarise any number of points as a bounded number of cells, without sampling.

Cells adapt to the data rather than using a fixed grid: those with the largest size times spread are
split until the cell budget is reached, which resolves both dense regions and distant outliers. If
the points fit the budget, each gets its own cell. Each task summarises a slice of bounded size, and
the summaries are then merged in a tree reduction until one remains per group.
"""

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillsight.functions import geometry
from tillsight.schema import Z_COLUMNS
from tillsight.session import num_tasks_for_rows

# Initial cell budget. Callers measure the residual error and increase the budget if needed.
FIRST_BUDGET = 4096
_SLICES_PER_MERGE = 16


def summarize(
    points: DataFrame, budget: int, largest_group: int, count: int | None = None
) -> DataFrame:
    """Return each ``group``'s cells with their ``size``, mean z-scores and summed ``variance``.

    ``points`` needs ``customer_id``, the z-scores, ``group``, the group's row count ``group_size``
    and its ``share`` of the budget. The result does not depend on the input partitioning.
    ``count`` is the total row count, which sets the number of tasks; pass it to save a scan.
    """
    count = points.count() if count is None else count
    rows_per_slice = _SLICES_PER_MERGE * budget
    cells = points.selectExpr(
        "group",
        f"pmod(xxhash64(customer_id), bigint(ceil(group_size / {rows_per_slice}))) AS slice",
        f"bigint(ceil(share * {budget})) AS budget",
        "1D AS size",
        *Z_COLUMNS,
        "0D AS variance",
    )
    schema = cells.schema

    def reduce_slice(pdf: pd.DataFrame) -> pd.DataFrame:
        reduced = geometry.Cells.of(pdf, Z_COLUMNS).reduced(pdf["budget"].iat[0])
        means = dict(zip(Z_COLUMNS, reduced.means.T))
        keys = pdf.head(len(reduced.sizes))
        return keys.assign(size=reduced.sizes, variance=reduced.variances, **means)

    num_slices = math.ceil(largest_group / rows_per_slice)
    while True:
        # A task sorts all of its slices before it summarises the first.
        partitioned = cells.repartition(
            num_tasks_for_rows(points.sparkSession, count), "group", "slice"
        )
        cells = partitioned.groupBy("group", "slice").applyInPandas(
            reduce_slice, schema
        )
        if num_slices <= 1:
            return cells.drop("slice", "budget")
        cells = cells.withColumn("slice", expr(f"slice DIV {_SLICES_PER_MERGE}"))
        num_slices = math.ceil(num_slices / _SLICES_PER_MERGE)
        count //= _SLICES_PER_MERGE
