"""Operators that turn raw text into training data for language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, each operator:

- Returns one row per input row, so duplicates are preserved and empty input gives empty output.
- Keeps all input columns, overwriting any that share a name with an output column.
- Processes texts of any length without truncation, and treats null text as an empty string.
- Passes through nulls in columns that it does not read.
"""
