"""Reusable relational building blocks composed from DataFrame operations."""
