"""Parse edge-list lines: two comma-separated signed 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# A field is an optional sign followed by ASCII digits, with optional surrounding ASCII whitespace.
_FIELD = r"\s*+[+-]?[0-9]++\s*+"
_EDGE_LINE = rf"\A{_FIELD},{_FIELD}\z"
_BLANK_LINE = r"\A\s*+\z"
_TWO_FIELDS = r"\A[^,]*+,[^,]*+\z"


def is_edge_line(line: str) -> Column:
    """Check whether the line is two comma-separated integers of any size."""
    return col(line).rlike(_EDGE_LINE)


def field(line: str, index: int) -> Column:
    """Parse the first (1) or last (-1) integer of a well-formed line; null on 64-bit overflow."""
    return expr(f"try_cast(substring_index({line}, ',', {index}) AS bigint)")


def malformed_reason(line: str) -> Column:
    """Return the reason code for a line that does not match the edge format."""
    text = col(line)
    return (
        when(text.rlike(_BLANK_LINE), "blank")
        .when(text.rlike(_TWO_FIELDS), "not_integer")
        .otherwise("field_count")
    )
