"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.frames import create_small_df

# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key node content root links value words start position size file old items_ c s n "
    "_key _salt _0 aside_2 label_rows features a.b"
).split()


def texts(
    spark: SparkSession, rows: Iterable[Sequence], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (ID, text) rows."""
    return create_small_df(spark, rows, f"{id_column} long, text string").coalesce(3)


def prose(seed: int, words: int = 60) -> str:
    """Generate random text that shares no long n-grams with text from other seeds."""
    rng = random.Random(seed)
    syllables = "ka lo mi ter un sha ve dor ip el no ru".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null and empty values, very long text, a duplicate row and duplicate ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, prose(4)),
        (None, None),
        (5, prose(5, 60_000)),
        (6, prose(6)),
        (6, prose(6)),
        (7, prose(7)),
        (7, prose(8)),
        (-(2**63), "😀 naïve 中文 \x00 text"),
    ]


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with conflicting names, plus a map column that cannot be hashed or compared."""
    column_exprs = (
        f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
    )
    return df.selectExpr("*", *column_exprs, "map(1, 2) AS tags")


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    distinct_rows = (
        result.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES))
        .distinct()
        .collect()
    )
    assert [set(row) for row in distinct_rows] == [
        {"mine"}
    ] and "tags" in result.columns


def reference_components(ids: Sequence[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each ID to its degree and the smallest ID in its connected component."""
    neighbours = {node: set() for node in ids}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return {node: (len(neighbours[node]), roots[node]) for node in ids}
