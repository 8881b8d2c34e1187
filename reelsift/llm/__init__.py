"""Operators that turn raw web data into training data for language models.

Each operator is a DataFrame transformation in its own module. ``queries`` applies them to the
tables in a data directory, and ``python -m reelsift.llm`` runs those queries as jobs.
"""
