"""Quoting helpers for generated Spark SQL."""

import json
from collections.abc import Iterable


def sql_name(*parts: str) -> str:
    """Quote a multipart identifier whose parts may contain spaces, dots or backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_identifiers(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted identifiers."""
    return ", ".join(map(sql_name, names))


def sql_string_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array(values: Iterable[object], element_type: str = "string") -> str:
    """Return SQL for a constant array, encoded as one JSON literal so it scales to thousands of elements."""
    return f"from_json({sql_string_literal(json.dumps(list(values), default=str))}, 'array<{element_type}>')"
