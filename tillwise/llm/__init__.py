"""Operators that turn a raw text corpus into training data for a language model.

Inputs must have ``doc_id`` and ``text`` columns. Operators that return their input rows pass other columns through,
overwriting any that share a name with an output column. Empty input produces an empty result.
"""
