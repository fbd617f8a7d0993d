"""Prepare text for training language models: extract, filter, deduplicate, tokenize and shard.

Each operator takes and returns DataFrames and reads only its documented columns, so extra columns
can hold any data and never cause name collisions. Empty input produces an empty result with the
usual schema. ``jobs`` applies the operators to tables in a directory. Nothing else in barcast
depends on this package.
"""
