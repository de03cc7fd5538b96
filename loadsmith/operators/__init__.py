"""Relational building blocks: joins, merges, nested-data reshaping and table maintenance."""
