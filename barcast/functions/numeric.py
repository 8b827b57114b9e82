"""Numeric helpers that build Spark SQL expression strings.

Large expressions are built as strings because Spark parses one string far faster than it assembles
the same expression from hundreds of ``Column`` calls.
"""

from collections.abc import Iterable


def double(value: float) -> str:
    """Return a SQL literal that round-trips to exactly this double."""
    return f"double('{float(value)!r}')"


def is_finite(value: str) -> str:
    """Test whether the value is finite: false for NaN and infinities, null for null."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def all_finite(values: Iterable[str]) -> str:
    """Test whether every value is non-null and finite. The result is never null."""
    return f"coalesce({' AND '.join(map(is_finite, values))}, false)"


def clamp(value: str, bounds: tuple[float, float] | None) -> str:
    """Clamp the value to ``bounds``, if given. Nulls are preserved."""
    if bounds is None:
        return value
    low, high = map(double, bounds)
    return f"IF({value} < {low}, {low}, IF({value} > {high}, {high}, {value}))"


def total(terms: Iterable[str]) -> str:
    """Sum the terms. The result is null if any term is null."""
    return f"({' + '.join(terms)})"


def optimizer_barrier(value: str) -> str:
    """Wrap the value in a single-row explode to stop the optimizer from inlining it.

    Spark inlines upstream expressions into filters and join keys, which duplicates them. It does
    not inline through an explode.
    """
    return f"explode(array({value}))"
