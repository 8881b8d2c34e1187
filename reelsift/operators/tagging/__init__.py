"""Operators for predicting the tags of forum questions from their text."""
