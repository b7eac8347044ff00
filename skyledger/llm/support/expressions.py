"""Helpers for building Spark SQL expressions over array columns."""

from __future__ import annotations


def let(body: str, **bindings: str) -> str:
    """Evaluate each binding once and make it available by name to later bindings and to ``body``.

    An earlier projection is not enough: Spark may inline it into a lambda, where it is evaluated once per element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_expr: str, combine: str = "{} + {}") -> str:
    """Build an inclusive prefix scan of an array (a cumulative sum by default) that takes O(log n) passes."""
    step = combine.format("_number", "_partial[_index - shiftleft(1, _level)]")
    levels = "sequence(0, INT(log2(greatest(size(_numbers), 1))))"
    scan_pass = f"transform(_partial, (_number, _index) -> IF(_index < shiftleft(1, _level), _number, {step}))"
    return let(
        f"aggregate({levels}, _numbers, (_partial, _level) -> {scan_pass})",
        _numbers=array_expr,
    )


def prefix_max(array_expr: str) -> str:
    """Build an expression for the inclusive running maximum of an array."""
    return prefix_scan(array_expr, "greatest({}, {})")
