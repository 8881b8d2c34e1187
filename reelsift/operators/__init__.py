"""General-purpose DataFrame operators, with application-specific ones in subpackages."""
