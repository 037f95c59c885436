"""Exact and approximate quantiles for large tables.

Spark's exact ``percentile`` collects every distinct value of a group in one task. The exact
functions here avoid that. They interpolate linearly at position ``p * (n - 1)`` of the ``n`` sorted
non-null values, which must be finite.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillsight.functions.expressions import double, comma_separated, aliased_exprs
from tillsight.operators.joins import lookup
from tillsight.storage.scratch import materialize

QUARTILES = (0.25, 0.5, 0.75)

_BINS_PER_LOG_UNIT = 32
_BINS_PER_SPLIT = 2048


@dataclass(frozen=True)
class Quantiles:
    """A column's non-null count and its quantiles, keyed by probability."""

    count: int
    at: dict[float, float | None]


@dataclass(frozen=True)
class _Bin:
    """A histogram bin of values from ``low`` to ``high``, with their ``positions`` when sorted."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    positions: range = range(0)

    def value_at(self, position: int) -> float | None:
        """Return the value at a position in the bin, or None if the bounds do not determine it."""
        if self.low == self.high or position == self.positions[0]:
            return self.low
        return self.high if position == self.positions[-1] else None

    def part_number(self) -> str:
        """Return SQL for a row's sub-bin index, which is null for rows outside this bin."""
        value = f"double({self.column})"
        if math.isinf(self.low):
            return _log_bin(value)
        low, high = double(self.low), double(self.high)
        sub_bin = f"floor(({value} - {low}) / ({high} - {low}) * {_BINS_PER_SPLIT})"
        return f"IF({value} >= {low} AND {value} <= {high}, {sub_bin}, NULL)"


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, Quantiles]:
    """Compute exact quantiles per column by interpolating between adjacent order statistics."""

    def adjacent_positions(count: int) -> list[int]:
        return [
            fn(p * (count - 1)) for p in probabilities for fn in (math.floor, math.ceil)
        ]

    counts, values = compute_order_statistics(df, columns, adjacent_positions)

    def interpolate(column: str, probability: float) -> float | None:
        if not counts[column]:
            return None
        position = probability * (counts[column] - 1)
        lower = values[column, math.floor(position)]
        upper = values[column, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        column: Quantiles(
            counts[column], {p: interpolate(column, p) for p in probabilities}
        )
        for column in columns
    }


def compute_order_statistics(
    df: DataFrame, columns: Sequence[str], positions_fn: Callable[[int], Iterable[int]]
) -> tuple[dict[str, int], dict[tuple[str, int], float]]:
    """Return each column's non-null count and its sorted values at ``positions_fn(count)``.

    Uses iterative histogram refinement instead of sorting. The first pass counts values in
    logarithmic bins. Each later pass splits only the bins that contain a target position. Amounts
    in cents take two or three passes regardless of row count, and only bin counts are shuffled.
    ``df`` is scanned on every pass, so it should be a stored table or a cheap view of one.
    """
    bins = _split_bins(df, [_Bin(column) for column in columns])
    counts = dict.fromkeys(columns, 0)
    for bin_ in bins:
        counts[bin_.column] += len(bin_.positions)
    targets = {
        (column, position)
        for column in columns
        for position in positions_fn(counts[column])
    }

    values: dict[tuple[str, int], float | None] = {}
    while bins:
        target_bins = {
            (column, position): bin_
            for bin_ in bins
            for column, position in targets
            if column == bin_.column and position in bin_.positions
        }
        values |= {key: bin_.value_at(key[1]) for key, bin_ in target_bins.items()}
        unresolved_bins = {
            bin_ for key, bin_ in target_bins.items() if values[key] is None
        }
        bins = _split_bins(
            df, sorted(unresolved_bins, key=lambda bin_: (bin_.column, bin_.low))
        )
    return counts, values


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    rank_error: float = 0.0005,
) -> dict[str, Quantiles]:
    """Estimate quantiles in one pass with fixed-size sketches, within ``rank_error * n`` ranks."""
    percentages = f"array({comma_separated(map(double, probabilities))})"
    accuracy = math.ceil(1 / rank_error)
    summaries = df.selectExpr(
        *(
            f"struct(count({column}), percentile_approx(double({column}), {percentages}, {accuracy}))"
            for column in columns
        )
    ).first()
    return {
        column: Quantiles(
            count, dict(zip(probabilities, values or [None] * len(probabilities)))
        )
        for column, (count, values) in zip(columns, summaries)
    }


def quantiles_by_group(
    df: DataFrame, group_cols: Sequence[str], specs: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Compute exact quantiles for any number of groups of any size, one row per group.

    ``specs`` maps each output column to an input column and a probability. ``group_size`` is the
    largest non-null count among those input columns within the group.

    The first pass finds the logarithmic bins that contain a target position, and the second ranks
    the distinct values in only those bins. For counts and amounts in cents, neither the bins per
    group nor the distinct values per bin grow with the row count.
    """
    columns = sorted({column for column, _ in specs.values()})
    positions = {
        name: f"IF(measure = {columns.index(column)}, {double(probability)} * (size - 1), NULL)"
        for name, (column, probability) in specs.items()
    }
    # Structs compare null fields as equal, so a struct join key preserves null groups.
    values = (
        df.selectExpr(
            f"struct({comma_separated(group_cols)}) AS key",
            f"posexplode(array({comma_separated(f'double({c})' for c in columns)})) AS (measure, value)",
        )
        .filter("value IS NOT NULL")
        .selectExpr("*", f"{_log_bin('value')} AS bin")
    )

    partition_sql = "PARTITION BY key, measure"
    contains_target = " OR ".join(
        f"ceil({position}) >= first AND floor({position}) < first + count"
        for position in positions.values()
    )
    bins = (
        values.groupBy("key", "measure", "bin")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_sql} ORDER BY bin) - count AS first",
            f"sum(count) OVER ({partition_sql}) AS size",
        )
        .filter(contains_target)
        .drop("count")
    )
    ranked = (
        lookup(values, materialize(bins), ["key", "measure", "bin"])
        .groupBy(*bins.columns, "value")
        .count()
        .selectExpr(
            "*",
            f"first + sum(count) OVER ({partition_sql}, bin ORDER BY value) AS reached",
        )
    )

    def quantile_sql(position: str) -> str:
        lower = f"min(IF(reached > floor({position}), value, NULL))"
        upper = f"min(IF(reached > ceil({position}), value, NULL))"
        return f"{lower} + ({upper} - {lower}) * (max({position}) % 1)"

    aggs = {"group_size": "max(size)"} | {
        name: quantile_sql(pos) for name, pos in positions.items()
    }
    return ranked.groupBy("key").agg(*aliased_exprs(**aggs)).select("key.*", *aggs)


def _log_bin(value: str) -> str:
    return f"floor(signum({value}) * log1p(abs({value})) * {_BINS_PER_LOG_UNIT})"


def _split_bins(df: DataFrame, bins: Sequence[_Bin]) -> list[_Bin]:
    """Split every bin into sub-bins in a single pass."""
    if not bins:
        return []
    stack_args = comma_separated(
        f"{index}, double({parent.column}), {parent.part_number()}"
        for index, parent in enumerate(bins)
    )
    histogram = (
        df.selectExpr(f"stack({len(bins)}, {stack_args}) AS (whole, value, part)")
        .filter("part IS NOT NULL")
        .groupBy("whole", "part")
        .agg(*aliased_exprs(size="count(*)", low="min(value)", high="max(value)"))
    )
    next_position = [parent.positions.start for parent in bins]
    sub_bins = []
    for index, _, size, low, high in sorted(histogram.collect()):
        start = next_position[index]
        sub_bins.append(_Bin(bins[index].column, low, high, range(start, start + size)))
        next_position[index] += size
    return sub_bins
