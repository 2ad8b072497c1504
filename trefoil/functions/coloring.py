"""Vertex colorings sampled from the universal hash family ((a*x + b) mod p) mod C."""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import exists, expr, lit, pmod

from trefoil.arguments import require_positive

# The hash modulus p. Larger primes are allowed as long as a*x + b fits in 64 bits.
DEFAULT_PRIME = 8191
MAX_PRIME = 2**31 - 1


@dataclass(frozen=True)
class Coloring:
    """A hash function mapping vertices to `colors` colors; `trial` identifies the repetition."""

    colors: int
    a: int
    b: int
    prime: int = DEFAULT_PRIME
    trial: int = 0

    def __post_init__(self) -> None:
        require_positive(colors=self.colors)
        _require_prime(self.prime)
        if not (1 <= self.a < self.prime and 0 <= self.b < self.prime):
            raise ValueError(
                f"a must lie in 1..{self.prime - 1} and b in 0..{self.prime - 1}"
            )

    def color(self, vertex: str) -> Column:
        """Return the vertex color in 0..colors-1, even for negative or very large ids."""
        return expr(_color_sql(vertex, self.a, self.b, self.prime, self.colors))


def draw_colorings(
    colors: int, repetitions: int, seed: int | None = None, prime: int = DEFAULT_PRIME
) -> list[Coloring]:
    """Sample independent, uniform colorings for trials 0..repetitions-1."""
    require_positive(colors=colors, repetitions=repetitions)
    _require_prime(prime)
    rng = random.Random(seed)
    return [
        Coloring(colors, rng.randrange(1, prime), rng.randrange(prime), prime, trial)
        for trial in range(repetitions)
    ]


def row_color_sql(vertex: str, prime: int) -> str:
    """Return SQL for the vertex color, using the row's `a`, `b` and `colors` columns."""
    return _color_sql(vertex, "a", "b", prime, "colors")


def is_monochromatic(vertices: Sequence[str], prime: int = DEFAULT_PRIME) -> Column:
    """Check whether the vertices share a color, using the row's `a`, `b` and `colors` columns."""
    first, *others = (
        _color_sql(vertex, "a", "b", prime, "colors") for vertex in vertices
    )
    return expr(" AND ".join(f"{first} = {other}" for other in others))


def is_monochromatic_in_any(
    vertices: Sequence[Column | str], colorings: Column | str, prime: int
) -> Column:
    """Check whether the vertices share a color for any `(a, b, colors)` in array `colorings`."""

    def has_same_color(coloring: Column) -> Column:
        residues = (pmod(vertex, lit(prime)) for vertex in vertices)
        first, *others = (
            (coloring.a * x + coloring.b) % prime % coloring.colors for x in residues
        )
        return reduce(and_, (first == other for other in others))

    return exists(colorings, has_same_color)


@cache
def _require_prime(prime: int) -> None:
    if not 2 <= prime <= MAX_PRIME or any(
        prime % n == 0 for n in range(2, math.isqrt(prime) + 1)
    ):
        raise ValueError(f"prime must be a prime number up to {MAX_PRIME}, not {prime}")


def _color_sql(
    vertex: str, a: int | str, b: int | str, prime: int, colors: int | str
) -> str:
    # Apply pmod to the id first to avoid 64-bit overflow and keep the remainder non-negative.
    return f"int(({a} * pmod({vertex}, {prime}L) + {b}) % {prime}L) % {colors}"
