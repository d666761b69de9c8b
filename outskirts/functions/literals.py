"""Helpers that turn small Python lists into Column expressions and rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_values(values: Iterable) -> Column:
    """Explode literals to one row per value. Used to run a job for several parameter values in one pass."""
    return F.explode(F.lit(list(values)))


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Compute one row per mapping of column names to SQL aggregates, in a single pass, even if ``df`` is empty."""
    structs = (
        "struct(" + ", ".join(f"{expr} AS {name}" for name, expr in spec.items()) + ")"
        for spec in row_specs
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS rows").select(
        F.inline("rows")
    )


def int_array_lookup(values: Sequence[int], index: Column) -> Column:
    """Return ``values[index]``. The list is passed as one string literal that is constant-folded into an array."""
    lookup_array = F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    return F.get(lookup_array, index.cast("int"))
