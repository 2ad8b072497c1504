"""Shared argument validation helpers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType


def require_positive(**arguments: int) -> None:
    """Raise ValueError if any keyword argument is less than 1."""
    for name, value in arguments.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def require_edges(edges: DataFrame) -> None:
    """Raise ValueError unless the schema has integer `src` and `dst` columns."""
    column_types = {field.name: field.dataType for field in edges.schema}
    for column in ("src", "dst"):
        if not isinstance(column_types.get(column), IntegralType):
            raise ValueError(f"An edge table needs an integer column '{column}'")
