"""Operators that prepare a text corpus for language model training. See this package's README.md for the list.

Unless documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Reports return one row per input row, including duplicate rows and null ids. Empty input produces an empty report.
- Reports return only their own columns and filters return exactly the input columns, so additional input columns
  may have any name.
"""
