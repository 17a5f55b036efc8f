"""Iteration limit for loops that run until convergence."""

from __future__ import annotations

from collections.abc import Iterator


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within its iteration limit."""


def passes(description: str, limit: int = 1000) -> Iterator[int]:
    """Yield iteration numbers, raising ``ConvergenceError`` if the caller exhausts ``limit``."""
    yield from range(limit)
    raise ConvergenceError(f"{description} has not settled after {limit} passes")
