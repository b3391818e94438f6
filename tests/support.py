"""Helpers for building small test warehouses and comparing results."""

import importlib
import inspect
import pkgutil
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from aislewise import queries
from aislewise.sources import commits
from aislewise.sources.schemas import TABLE_SCHEMAS

TODAY = date(2024, 3, 20)

# Default values for columns that a test does not set. The name and contact details are synthetic.
COLUMN_DEFAULTS = {
    "ticket_id": 1,
    "store_id": 1,
    "item_id": 1,
    "member_id": 1,
    "event_id": 1,
    "subclass_id": 1,
    "class_id": 1,
    "district_id": 1,
    "line_no": 2,
    "store_code": 101,
    "business_unit": 2,
    "section_code": 1,
    "status_code": 4,
    "offer_type": 10,
    "score": 5,
    "units": 1,
    "net_amount": 100,
    "gross_amount": 122,
    "unit_cost": 60,
    "sale_day": "2024-02-25",
    "move_day": "2024-02-25",
    "stock_day": "2024-03-19",
    "start_date": "2024-02-22",
    "end_date": "2024-02-28",
    "launch_date": "2024-02-22",
    "baseline_at": "2024-02-25",
    "loaded_at": "2024-03-19 23:00",
    "sku": "001",
    "stat_code": "01",
    "brand_name": "Acme",
    "subclass_name": "Rice",
    "event_name": "Rice week",
    "movement_type": "RP",
    "campaign": "Flyer 12",
    "profile": "LAPSED",
    "first_name": "Ana",
    "phone": "0001",
    "email": "ana@example.test",
    "has_chat": True,
    "opted_out": False,
    "is_active": True,
}


def _cast_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    if pa.types.is_list(data_type):
        return [_cast_value(element, data_type.value_type) for element in value]
    if pa.types.is_struct(data_type):
        return {
            field.name: _cast_value(value.get(field.name), field.type)
            for field in data_type
        }
    return value


def write_table(path: Path, table: str, records: Iterable[dict]) -> None:
    """Write rows of a warehouse table as one Parquet file."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    typed_rows = []
    for row in records:
        assert set(row) <= set(
            schema.names
        ), f"{table} has no column {set(row) - set(schema.names)}"
        typed_rows.append(
            {
                field.name: _cast_value(
                    (COLUMN_DEFAULTS | row).get(field.name), field.type
                )
                for field in schema
            }
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_warehouse(folder: Path, **tables: list[dict]) -> str:
    """Write all warehouse tables, defaulting to one store, one article, one member and otherwise empty tables."""
    tables = {"stores": [{}], "articles": [{}], "members": [{}]} | tables
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _plain(value):
    if isinstance(value, float):
        return "NaN" if value != value else float(f"{value:.11g}")
    if isinstance(value, list):
        return tuple(value)
    return value.isoformat() if isinstance(value, date) else value


def to_multiset(records: Iterable[Iterable]) -> Counter:
    """Count rows for unordered comparison. Doubles are rounded to 11 significant digits; decimals stay exact."""
    return Counter(tuple(map(_plain, row)) for row in records)


def rows(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column, with dates as ISO strings."""
    df = df.select(*columns) if columns else df
    records = [tuple(map(_plain, row)) for row in df.collect()]
    records.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in records] if len(df.columns) == 1 else records


def run_sql(folder: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL against a warehouse folder using in-process DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_builtin_queries() -> dict[str, tuple[Callable, str | None]]:
    """Map each built-in query name to its function and reference SQL, if any."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                queries_by_name[name] = function, getattr(
                    module, f"{name.upper()}_SQL", None
                )
    return queries_by_name


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(folder: str | Path, skip: int = 0, just_after: bool = False):
    """Allow `skip` commits to `folder`, then inject and expect a crash just before or just after the next one."""
    original_create_file = commits.create_file
    allowed_commits = iter(range(skip))

    def create_file_with_crash(spark, file, text):
        should_crash = (
            file.startswith(f"{folder}/_commits")
            and next(allowed_commits, None) is None
        )
        if just_after or not should_crash:
            original_create_file(spark, file, text)
        if should_crash:
            raise SimulatedCrash("stopped at a commit")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped at a commit"
    ):
        patch.setattr(commits, "create_file", create_file_with_crash)
        yield
