"""Parsing expressions for comma-separated text lines.

Everything here is a built-in Spark expression, so parsing runs inside whole-stage
code generation on the executors. ANSI casts would raise on the first bad field, so
numbers are validated with a pattern and converted with ``try_cast``; strict readers
then decide whether a null means "fail" or "keep the row".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding trimmed around edge-list fields: space, tab and carriage return.
EDGE_FIELD_PADDING = " \t\r"
# Padding trimmed around adjacency and matrix tokens: space and tab (and a stray CR).
TOKEN_PADDING = " \t\r"
# An optional sign followed by ASCII digits; the range check is done by try_cast.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# A plain, signed or exponent-form decimal number such as 3, -0.5, +7.25, 1.6e+01 or .5.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_long(field: Column | str, padding: str = TOKEN_PADDING) -> Column:
    """``field`` as BIGINT when, after trimming ``padding``, it is an optional sign and
    ASCII digits within the signed 64-bit range; null for anything else, null included."""
    t = F.btrim(_col(field), F.lit(padding))
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("bigint"))


def decimal_double(field: Column | str, padding: str = TOKEN_PADDING) -> Column:
    """``field`` as the double nearest its decimal text (plain, signed or exponent form);
    null when it is not such a number. ``-0.0`` stays negative zero."""
    t = F.btrim(_col(field), F.lit(padding))
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def edge_fields(line: Column | str) -> tuple[Column, Column, Column]:
    """Split an edge line at commas: returns (field count, src, dst).

    ``src`` and ``dst`` are the first two fields parsed with :func:`signed_long` after
    trimming spaces, tabs and carriage returns; a missing or bad field gives null.
    Further fields are ignored."""
    fields = F.split(_col(line), ",", -1)
    return (
        F.size(fields),
        signed_long(F.get(fields, 0), EDGE_FIELD_PADDING),
        signed_long(F.get(fields, 1), EDGE_FIELD_PADDING),
    )


def edge_reject_reason(n_fields: Column, src: Column, dst: Column) -> Column:
    """Why a strict edge read rejects a line, or null when the line is a valid edge:
    ``missing_field`` (fewer than two fields), else ``bad_src``, else ``bad_dst``."""
    return (
        F.when(n_fields < 2, F.lit("missing_field"))
        .when(src.isNull(), F.lit("bad_src"))
        .when(dst.isNull(), F.lit("bad_dst"))
    )


def adjacency_tokens(line: Column | str) -> Column:
    """Split an adjacency line ``id,n1,n2,...`` into trimmed string tokens.

    Trailing empty fields are dropped first, so ``4,3,`` and a lone ``9,`` parse like
    ``4,3`` and ``9``. An empty field elsewhere stays and later fails validation."""
    body = F.regexp_replace(_col(line), ",+$", "")
    return F.transform(F.split(body, ",", -1), lambda t: F.btrim(t, F.lit(TOKEN_PADDING)))


def all_tokens_are_longs(tokens: Column) -> Column:
    """True when every token is an optional sign and digits within the 64-bit range."""
    return F.forall(tokens, lambda t: t.rlike(SIGNED_DIGITS) & t.try_cast("bigint").isNotNull())


def tokens_to_longs(tokens: Column) -> Column:
    """Convert validated string tokens to ``ARRAY<BIGINT>``."""
    return F.transform(tokens, lambda t: t.try_cast("bigint"))


def fail_unless(ok: Column, message: Column) -> Column:
    """A filter predicate that is true when ``ok`` holds and raises ``message`` otherwise.

    Used as ``df.where(fail_unless(valid, msg))``. A filter survives column pruning,
    so rows are validated even when a later step never reads the checked column."""
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))
