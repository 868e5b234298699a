"""Column expressions shared by the readers, writers and operators."""

from edgewise.functions.parse import (
    adjacency_tokens,
    decimal_double,
    edge_fields,
    edge_reject_reason,
    signed_long,
)

__all__ = [
    "adjacency_tokens",
    "decimal_double",
    "edge_fields",
    "edge_reject_reason",
    "signed_long",
]
