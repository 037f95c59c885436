"""Helpers for running the SQL definitions and comparing results."""

import io
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillsight.definitions import definition
from tillsight.storage.store import Store


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition against the tables in ``data_dir``."""
    return run_sql(data_dir, definition(name))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark configs that the test session otherwise leaves at their defaults."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def stopping_after(method: str, table: str) -> Iterator[None]:
    """Interrupt a run after it writes a table's files but before it commits them."""
    original_write = getattr(Store, method)

    def write_then_interrupt(store, name, *args, **kwargs):
        result = original_write(store, name, *args, **kwargs)
        if name == table:
            raise KeyboardInterrupt
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, method, write_then_interrupt)
        yield


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, selecting only ``columns`` if given."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order; doubles may differ by 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _normalize_type(pa.struct(actual.schema)) == _normalize_type(
        pa.struct(expected.schema)
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in expected.column_names:
        if not actual[name].equals(expected[name]):
            for row_index, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _is_close(*pair), [
                    table.slice(row_index, 1).to_pylist()
                    for table in (actual, expected)
                ]


def _normalize_type(data_type: pa.DataType):
    """Strip nullability and list element names, which differ between Spark and DuckDB."""
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return ["list", _normalize_type(data_type.value_type)]
    return str(data_type)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-nested columns, with floats last so rounding error can only affect ties."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(got, want) -> bool:
    if got == want:
        return True
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-11, abs_tol=1e-9)
    if isinstance(got, dict) and isinstance(want, dict):
        return all(_is_close(got[key], want[key]) for key in want)
    if isinstance(got, list) and isinstance(want, list):
        return len(got) == len(want) and all(map(_is_close, got, want))
    return False
