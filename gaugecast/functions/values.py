"""Expressions over sample values."""

BYTES_PER_MIB = 1048576
INFINITY = "double('Infinity')"


def is_finite(value: str) -> str:
    """Return true unless the value is NaN or infinite, and null for null input. Spark orders NaN above infinity."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    return f"IF({is_finite(value)}, {value}, NULL)"


def all_finite(values: str) -> str:
    """Return true if the array is non-null and contains only finite numbers, otherwise false.

    ``array_contains`` returns null when it finds no match in an array with nulls, so no per-element lambda is needed.
    """
    return f"nvl(NOT array_contains({values}, -{INFINITY}) AND nvl(array_max({values}), 0D) < {INFINITY}, false)"


def array_sum(values: str) -> str:
    return f"aggregate({values}, 0D, (so_far, item) -> so_far + item)"


def bytes_to_mib(value: str) -> str:
    return f"({value} / {BYTES_PER_MIB}D)"


def nan_to_null(value: str) -> str:
    return f"nanvl({value}, NULL)"


def zero_if_missing(value: str) -> str:
    """Replace null and NaN with 0, leaving infinities unchanged."""
    return f"coalesce(nanvl({value}, 0D), 0D)"


def ieee_divide(numerator: str, denominator: str) -> str:
    """Divide, returning signed infinity for x / 0 and NaN for 0 / 0, where Spark would raise an error."""
    return f"IF({denominator} = 0, ({numerator}) * {INFINITY}, ({numerator}) / ({denominator}))"


def parse_sample(text: str) -> str:
    """Parse a sample value from a dump: a number, '+Inf' or '-Inf'. Return null for anything else, including 'NaN'."""
    return f"""CASE WHEN substring({text}, -1) BETWEEN '0' AND '9' THEN try_cast({text} AS double)
                    WHEN {text} = '+Inf' THEN {INFINITY}
                    WHEN {text} = '-Inf' THEN -{INFINITY} END"""


def scaling_span(min_value: str, max_value: str) -> str:
    """Return the denominator for min-max scaling, or 1 for a constant series."""
    return f"IF({max_value} = {min_value}, 1D, {max_value} - {min_value})"
