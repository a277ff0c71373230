"""Incremental maintenance of published tables, without full rebuilds."""
