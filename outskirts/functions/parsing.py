"""Column expressions for parsing point lines and user-entered arguments.

A cast alone would accept ``NaN``, ``2.5d`` and hexadecimal, so text is validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from outskirts.functions.geometry import MAX_COORDINATE
from outskirts.params import DECIMAL_PATTERN, INTEGER_PATTERN

# A field is an ASCII decimal with optional sign and exponent, optionally padded with spaces, tabs and CR.
# The quantifiers are possessive so that long malformed lines fail in linear time.
_PADDING_PATTERN = r"[ \t\r]*+"
_NUMERIC_FIELD_PATTERN = rf"{_PADDING_PATTERN}[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+{_PADDING_PATTERN}"

MAX_ARGUMENT_LENGTH = 9


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check that all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def parse_pair(line_col: str) -> Column:
    """Parse a line of exactly two numbers into ``struct(x, y)``. Return null for any other line."""
    x = F.substring_index(line_col, ",", 1).try_cast("double")
    y = F.substring_index(line_col, ",", -1).try_cast("double")
    return F.when(
        matches_fully(line_col, f"{_NUMERIC_FIELD_PATTERN},{_NUMERIC_FIELD_PATTERN}"),
        F.struct(x.alias("x"), y.alias("y")),
    )


def parse_fields(line_col: str) -> Column:
    """Parse a comma-separated line into an array of doubles, with null for each non-numeric field."""
    return F.transform(
        F.split(line_col, ","),
        lambda field: F.when(
            matches_fully(field, _NUMERIC_FIELD_PATTERN), field.try_cast("double")
        ),
    )


def classify_line(line_col: str, n_dims: int | None = None) -> Column:
    """Return the first matching status: ``blank``, ``not_numeric``, ``out_of_range``, ``wrong_arity`` or ``ok``.

    If ``n_dims`` is None, the field count is not checked.
    """
    fields = F.split(line_col, ",")
    status = (
        F.when(F.isnull(line_col) | matches_fully(line_col, _PADDING_PATTERN), "blank")
        .when(
            ~F.forall(
                fields, lambda field: matches_fully(field, _NUMERIC_FIELD_PATTERN)
            ),
            "not_numeric",
        )
        .when(
            F.exists(
                fields, lambda field: F.abs(field.try_cast("double")) > MAX_COORDINATE
            ),
            "out_of_range",
        )
    )
    if n_dims is not None:
        status = status.when(F.size(fields) != n_dims, "wrong_arity")
    return status.otherwise("ok")


def parse_positive_decimal(text_col: str) -> Column:
    """Parse an argument as a positive decimal in plain notation. Return null if it is invalid."""
    return _parse_positive_number(text_col, DECIMAL_PATTERN, "double")


def parse_positive_integer(text_col: str) -> Column:
    """Parse an argument as a positive integer. Return null if it is invalid."""
    return _parse_positive_number(text_col, INTEGER_PATTERN, "bigint")


def _parse_positive_number(text_col: str, pattern: str, data_type: str) -> Column:
    value = F.col(text_col).try_cast(data_type)
    return F.when(
        (F.length(text_col) <= MAX_ARGUMENT_LENGTH)
        & matches_fully(text_col, pattern)
        & (value > 0),
        value,
    )
