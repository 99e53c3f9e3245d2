"""Parsing and normalization of the catalogue's free-text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bestiary.schemas import TYPES

# Characters to trim from the items of a list-like string such as ['Inky Mane', "Fen Keeper's Oath"].
_LIST_PUNCTUATION = " []'\""


def known_type(column: str) -> Column:
    """Trim and lowercase an elemental type name, returning null for unknown types."""
    name = F.lower(F.trim(column))
    return F.when(name.isin(*TYPES), name)


def parse_list_items(column: str) -> Column:
    """Parse a list-like string into distinct, lowercase items, sorted by code point."""
    items = F.transform(
        F.split(column, ","),
        lambda item: F.lower(F.btrim(item, F.lit(_LIST_PUNCTUATION))),
    )
    return F.sort_array(F.array_distinct(F.array_remove(items, "")))
