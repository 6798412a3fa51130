"""Prepare text for language model training: extract, filter, deduplicate, format and pack.

Nothing else in the library depends on this package. Its operators take DataFrames and read only
their documented columns, so extra columns never collide with internal ones. The ``drop_*`` and
``redact_*`` operators return the same columns as their input and can be chained. ``queries`` runs
each operator against a directory of Parquet tables.
"""
