"""Brute-force reference queries in plain Python that share no code with the library.

Each function named after a query takes a `Tables` and returns the expected rows as tuples.
"""
