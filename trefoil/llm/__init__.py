"""Operators that turn a raw corpus into training data for language models.

All operators follow these conventions; see their docstrings for operator-specific behavior:

- Words are delimited by ASCII whitespace. A null text has no words.
- Texts are never truncated. Empty input produces empty output.
- The output has one row per input row, including duplicates, unless the operator filters or
  mixes data.
- The output starts with the input columns listed in `keep`. Other columns are ignored regardless
  of name, and an output column replaces a passthrough column of the same name.

Nothing outside this subpackage imports it.
"""
