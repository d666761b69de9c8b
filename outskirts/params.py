"""Parsing and validation of job parameters, given as numbers or command-line strings."""

import math
import re
from dataclasses import dataclass

# Arguments are ASCII digits, with at most one '.' in a decimal: no sign, exponent or whitespace.
INTEGER_PATTERN = "[0-9]+"
DECIMAL_PATTERN = "(?:[0-9]+[.]?[0-9]*|[.][0-9]+)"

DEFAULT_SEED = 42


def parse_positive_int(name: str, value: int | str) -> int:
    """Return ``value`` as an int, or raise ``ValueError`` if it is not a positive integer."""
    if not re.fullmatch(INTEGER_PATTERN, str(value)) or int(value) == 0:
        raise ValueError(f"{name} must be a positive integer, got {value!r}")
    return int(value)


def parse_positive_decimal(name: str, value: float | str) -> float:
    """Return ``value`` as a float, or raise ``ValueError`` if it is not a positive, finite plain decimal."""
    is_well_formed = (
        re.fullmatch(DECIMAL_PATTERN, value)
        if isinstance(value, str)
        else value is not None
    )
    if not is_well_formed or not 0 < float(value) < math.inf:
        raise ValueError(f"{name} must be a positive plain decimal, got {value!r}")
    return float(value)


def validate_fraction(name: str, value: float) -> float:
    """Return ``value`` as a float, or raise ``ValueError`` if it is outside (0, 1]."""
    if not 0 < value <= 1:
        raise ValueError(f"{name} must be above 0 and at most 1, got {value!r}")
    return float(value)


@dataclass(frozen=True)
class Frequency:
    """Support threshold and error bounds for frequent item estimation.

    An item is frequent if its relative frequency is at least ``phi``. An estimate may also report
    items down to ``phi - epsilon``, and may miss a frequent item with probability ``delta``.
    """

    phi: float
    epsilon: float
    delta: float

    def __post_init__(self) -> None:
        if not 0 < self.epsilon < self.phi <= 1:
            raise ValueError(
                f"need 0 < epsilon < phi <= 1, got epsilon={self.epsilon}, phi={self.phi}"
            )
        if not 0 < self.delta < 1:
            raise ValueError(f"need 0 < delta < 1, got delta={self.delta}")

    @property
    def reservoir_size(self) -> int:
        """The smallest sample size at which a frequent item is expected to appear at least once."""
        return math.ceil(1 / self.phi)

    @property
    def lowest_reported_share(self) -> float:
        """The minimum estimated frequency at which an item must be reported, allowing for undercounting."""
        return self.phi - self.epsilon

    def admission_rate(self, n: int) -> float:
        """Return the probability that sticky sampling starts tracking an item at each of ``n`` total occurrences."""
        return min(1.0, -math.log(self.delta * self.phi) / (self.epsilon * max(n, 1)))
