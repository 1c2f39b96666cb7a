"""Test helpers for writing small input tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matinee.sources.dataset import SCHEMAS
from matinee.storage.files import OwnedFolder

USABLE_RATINGS_SQL = (
    "(FROM ratings WHERE user_id NOTNULL AND movie_id NOTNULL AND isfinite(rating))"
)
GENRE_NAMES_SQL = """(
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre NOT IN ('', '(none)'))"""

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings, in code points."""
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    return spark.createDataFrame(_create_arrow_table(ddl, rows))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Append one Parquet file to each given table, and create any other missing tables empty."""
    for name, ddl in SCHEMAS.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
            pq.write_table(_create_arrow_table(ddl, tables.get(name, [])), part_file)
    return str(data_dir)


def fail_after_writes(monkeypatch, n_writes):
    """Simulate a job crash right after the n-th table version is committed."""
    add_file = OwnedFolder.add_file
    completed_writes = []

    def add_and_fail(folder, name, text):
        add_file(folder, name, text)
        completed_writes.append(folder)
        if len(completed_writes) == n_writes:
            raise OSError("made-up stop")

    monkeypatch.setattr(OwnedFolder, "add_file", add_and_fail)


def record_calls(monkeypatch, target, name):
    """Spy on a callable and return a list that collects each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle in its plan."""
    df.collect()
    row_counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return row_counts


def run_sql(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and any extra Arrow tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS.keys() - extra_tables.keys():
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def fetch_sql_row(data_dir: str, query: str, **extra_tables: pa.Table) -> tuple:
    """Run a query that must produce exactly one row, and return that row."""
    (row,) = collect_sorted_rows(run_sql(data_dir, query, **extra_tables))
    return row


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples. Floats only break ties, to limit the effect of rounding errors."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)

    def sort_key(row: tuple) -> tuple[str, str]:
        exact_values = [
            value for value in row if not isinstance(value, float | datetime)
        ]
        timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
        return repr((exact_values, timestamps)), repr(
            [value for value in row if isinstance(value, float)]
        )

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame matches the query's column names, types and rows."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert_same_rows(actual, expected)


def _create_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [field.split() for field in ddl.split(", ")]
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _type_names(table: pa.Table) -> list[str]:
    dtypes = table.schema.types
    return [
        f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
        for dtype in dtypes
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
