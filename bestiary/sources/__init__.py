"""Readers for declared tables, incoming CSV files and SQL warehouses."""
