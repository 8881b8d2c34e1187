"""Operators for recommending movies from ratings and catalogue text."""
