"""Graph operators implemented as DataFrame transformations.

Unless documented otherwise, `edges` is a raw edge list with integer columns `src` and `dst`.
It is treated as an undirected graph: duplicate and reversed rows count as one edge, and self-loops
and rows with a null endpoint are ignored. `by` lists grouping columns that split it into
independent graphs. Their names must be plain SQL identifiers, and null is a valid grouping value.
"""
