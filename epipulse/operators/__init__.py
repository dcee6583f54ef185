"""Relational building blocks; each is a DataFrame -> DataFrame function."""
