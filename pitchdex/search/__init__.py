"""Batch search over an index. Queries are DataFrame rows, evaluated together by shared joins."""
