"""Vector expressions over ``array<float>`` / ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or E-notation number as written by Java/Spark float formatting or by hand.
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def dot(a: Column | str, b: Column | str) -> Column:
    """Inner product in double, summed left to right: ((a0*b0 + a1*b1) + a2*b2) + ...

    Each float product is exact in double, so the result depends only on the summation order,
    which is fixed here. NULL when either side is NULL; arrays of unequal length give NULL.
    """
    products = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, p: acc + p)


def norm(a: Column | str) -> Column:
    """Euclidean norm in double."""
    squares = F.transform(_c(a), lambda x: x.cast("double") * x.cast("double"))
    return F.sqrt(F.aggregate(squares, F.lit(0.0).cast("double"), lambda acc, p: acc + p))


def is_finite_vector(a: Column | str) -> Column:
    """True when no element is NaN or infinite (NULL for a NULL array)."""
    return F.forall(
        _c(a),
        lambda x: ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))),
    )


def vector_text(a: Column | str) -> Column:
    """'[e0, e1, ...]' with each float in its shortest round-trip form, e.g. '[0.1, 1.0E-5, 0.0]'."""
    return _c(a).cast("string")


def vector_text_pattern(rank: int) -> str:
    """Regex for a bracketed list of exactly ``rank`` numbers, spaces allowed around them."""
    if rank < 1:
        raise ValueError("rank must be positive")
    return rf"^\[\s*{_NUMBER}(?:\s*,\s*{_NUMBER}){{{rank - 1}}}\s*\]$"


def parse_vector_text(text: Column | str) -> Column:
    """Decode '[a, b, ...]' (already validated) into array<float>, each the nearest float."""
    inner = F.regexp_replace(F.trim(_c(text)), r"^\[|\]$", "")
    return F.transform(F.split(inner, ","), lambda s: F.trim(s).cast("float"))
