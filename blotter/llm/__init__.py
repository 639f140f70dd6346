"""Preparing text for language-model training: scoring, filtering,
de-duplicating, formatting and tokenising document collections.

Each module holds one operator that takes and returns DataFrames;
`queries` applies them to the `documents` and `conversations` tables.
"""
