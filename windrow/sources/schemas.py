"""Input table schemas and schema validation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from windrow.errors import SchemaError


@dataclass(frozen=True)
class TableSchema:
    """A table's name and its required columns, with Spark SQL type names."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for ``spark.read.schema``."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def plus(self, **columns: str) -> "TableSchema":
        """Return a copy of the schema with required columns added or their types overridden."""
        return TableSchema(self.name, {**self.columns, **columns})

    def check(self, table: DataFrame) -> DataFrame:
        """Validate required columns and types, and return ``table``. Extra columns are allowed."""
        actual_types = dict(table.dtypes)
        errors = [
            f"{column} must be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self.columns.items()
            if actual_types.get(column) != expected_type
        ]
        if errors:
            raise SchemaError(f"table {self.name}: {'; '.join(errors)}")
        return table


_CELL_COLUMNS = {
    "row_key": "binary",
    "family": "string",
    "qualifier": "binary",
    "value": "binary",
}

CELLS = TableSchema("cells", _CELL_COLUMNS)
TIMED_CELLS = CELLS.plus(written_at="timestamp")
UID_CELLS = TableSchema("uid_cells", _CELL_COLUMNS)
WIDE_ROWS = TableSchema(
    "wide_rows", {"row_key": "binary", "cell_map": "map<binary,binary>"}
)
HEX_LINES = TableSchema("hex_lines", {"line": "string"})
CELL_EDITS = TableSchema(
    "cell_edits", {"edit_id": "bigint", "op": "string", **TIMED_CELLS.columns}
)
POINTS = TableSchema(
    "points",
    {
        "metric": "string",
        "tags": "map<string,string>",
        "ts": "timestamp",
        "value": "double",
    },
)
REQUESTS = TableSchema(
    "requests",
    {
        "request_id": "bigint",
        "metric": "string",
        "tag_spec": "string",
        "start_spec": "string",
        "end_spec": "string",
    },
)
PANEL_REQUESTS = REQUESTS.plus(panel_id="bigint")
