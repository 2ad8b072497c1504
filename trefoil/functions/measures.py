"""Arithmetic on counts, and seeded randomness that does not depend on row order."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Counts of vertex triples and quadruples overflow 64 bits on large graphs.
WIDE_DECIMAL = "decimal(38, 0)"


def choose_two(count: str, result_type: str = "bigint") -> Column:
    """Compute `count` choose 2 without intermediate overflow."""
    return expr(f"cast(({count}) div 2 AS {result_type}) * (({count}) - 1 | 1)")


def choose_three(count: str) -> Column:
    """Compute `count` choose 3 as a `WIDE_DECIMAL`."""
    factors = []
    for offset in range(3):
        term = f"(({count}) - {offset})"
        halve_sql = f" div if({term} % 2 = 0, 2, 1)" if offset < 2 else ""
        factors.append(
            f"cast({term} div if({term} % 3 = 0, 3, 1){halve_sql} AS {WIDE_DECIMAL})"
        )
    return expr(" * ".join(factors))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator` as a double, or 0 if the denominator is 0."""
    return expr(f"coalesce(try_divide(double({numerator}), {denominator}), 0D)")


def clustering(triangles: str = "triangles", degree: str = "degree") -> Column:
    """Compute the local clustering coefficient, which is 0 for vertices with degree below 2."""
    return safe_divide(f"2 * {triangles}", f"{degree} * ({degree} - 1D)")


def sort_three(first: str, second: str, third: str) -> tuple[Column, Column, Column]:
    """Return the three values in ascending order."""
    return (
        expr(f"least({first}, {second}, {third})"),
        expr(
            f"greatest(least({first}, {second}), least(greatest({first}, {second}), {third}))"
        ),
        expr(f"greatest({first}, {second}, {third})"),
    )


def seeded_hash(seed: int, *columns: str) -> Column:
    """Return a 64-bit hash of the columns. Different seeds give uncorrelated hashes."""
    return expr(f"xxhash64({seed}L, {', '.join(columns)})")


def seeded_uniform(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a value in [0, 1) that is deterministic across task retries."""
    return expr(
        f"shiftrightunsigned(xxhash64({seed}L, {', '.join(columns)}), 11) / {2**53}D"
    )
