"""Column expressions that stay inside the JVM (no Python UDFs)."""

from encore.functions.hashing import hash64, uniform
from encore.functions.vectors import (
    dot,
    is_finite_vector,
    norm,
    parse_vector_text,
    vector_text,
    vector_text_pattern,
)

__all__ = [
    "dot",
    "hash64",
    "is_finite_vector",
    "norm",
    "parse_vector_text",
    "uniform",
    "vector_text",
    "vector_text_pattern",
]
