"""Column expressions for items, which are compared as strings but usually represent integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from outskirts.functions.parsing import matches_fully


def numeric_sort_keys(item_col: str = "item") -> list[Column]:
    """Return keys that sort integers of up to 18 digits numerically, then other items. Ties use byte order."""
    numeric_value = F.when(
        matches_fully(item_col, "[+-]?[0-9]{1,18}"), F.col(item_col).try_cast("bigint")
    )
    return [numeric_value.asc_nulls_last(), F.asc(item_col)]


def classify_item_format(item_col: str = "item") -> Column:
    """Classify an item as ``missing``, a ``canonical`` integer, an integer ``variant`` such as ``07``, or ``other``."""
    return (
        F.when(F.isnull(item_col), "missing")
        .when(matches_fully(item_col, "0|-?[1-9][0-9]*+"), "canonical")
        .when(matches_fully(item_col, r"[ \t]*+[+-]?[0-9]++[ \t]*+"), "variant")
        .otherwise("other")
    )
