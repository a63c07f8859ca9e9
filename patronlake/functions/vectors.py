"""SQL builders for scoring rows with a fitted model, inlining its parameters as literals.

A score can have hundreds of terms. A SQL string needs one JVM call instead of one per term.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def double_literal(value: float) -> str:
    """Return a full-precision SQL literal for a finite double."""
    return f"{float(value)!r}D"


def linear_combination(
    columns: Sequence[str], weights: Iterable[float], intercept: float = 0.0
) -> str:
    """Return SQL for ``intercept`` plus the weighted sum of ``columns``."""
    terms = (
        f"{double_literal(w)} * {name}"
        for name, w in zip(columns, weights, strict=True)
    )
    return f"({' + '.join([double_literal(intercept), *terms])})"


def deviations(columns: Sequence[str], point: Iterable[float]) -> list[str]:
    """Return SQL for each column minus the corresponding coordinate of ``point``."""
    return [
        f"({name} - {double_literal(coord)})"
        for name, coord in zip(columns, point, strict=True)
    ]


def sum_of_squares(terms: Iterable[str]) -> str:
    """Return SQL for the squared L2 norm of a vector."""
    return f"({' + '.join(f'pow({term}, 2)' for term in terms)})"
