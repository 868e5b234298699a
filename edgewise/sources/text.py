"""Text formats of the batch jobs: edge lists, adjacency lists and coordinate matrices.

Readers come in two forms: ``parse_*`` takes a DataFrame with a ``line`` column (for
lines already in a table, with their file name and line number), and ``read_*`` reads
text files from a path. Strict readers fail the Spark job on the first bad line, naming
it; the check is a filter, so it runs even when later steps never read a column.

Writers render rows as headerless text lines, sort them where the format requires it
(range partitioning plus a sort, so part files are in key order), and write one folder.
Spark's default save mode refuses an existing output folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.format import java_double_text, with_shortest_double_text
from edgewise.functions.parse import (
    adjacency_tokens,
    all_tokens_are_longs,
    decimal_double,
    edge_fields,
    edge_reject_reason,
    fail_unless,
    signed_long,
    tokens_to_longs,
)


def _location(lines: DataFrame) -> list[Column]:
    """The file name and line number of ``lines``, when it has them, for error messages."""
    return [F.col(c).alias(f"__loc_{c}") for c in ("file_name", "line_no") if c in lines.columns]


def _where(df: DataFrame, line_col: str) -> Column:
    """Text naming a line in error messages: file and line number when known."""
    parts = []
    if "__loc_file_name" in df.columns:
        parts += [F.col("__loc_file_name")]
    if "__loc_line_no" in df.columns:
        parts += [F.lit(":"), F.col("__loc_line_no").cast("string")]
    quoted = F.concat(F.lit("'"), F.col(line_col), F.lit("'"))
    return F.concat(*parts, F.lit(" "), quoted) if parts else quoted


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


# ---------------------------------------------------------------------------- edges


def parse_edges(lines: DataFrame, strict: bool = True, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Edge lines ``src,dst[,...]`` to typed edges ``(src BIGINT, dst BIGINT)``.

    A field is valid when, after trimming spaces, tabs and carriage returns, it is an
    optional sign and ASCII digits within the signed 64-bit range; extra fields are
    ignored. Strict: any line with a bad or missing first or second field fails the job
    with a message naming it. Lenient: a bad or missing field becomes null and the row
    stays, so every input line gives exactly one row. ``keep`` carries other columns."""
    n, src, dst = edge_fields(F.col(line_col))
    parsed = lines.select(
        *keep, *(_location(lines) if strict else []), n.alias("__n"), src.alias("src"), dst.alias("dst"),
        F.col(line_col).alias("__line"),
    )
    if strict:
        reason = edge_reject_reason(F.col("__n"), F.col("src"), F.col("dst"))
        message = F.concat(F.lit("invalid edge line ("), reason, F.lit("): "), _where(parsed, "__line"))
        parsed = parsed.where(fail_unless(reason.isNull(), message))
    return parsed.select(*keep, "src", "dst")


def read_edges(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read edge text files at ``path``; see :func:`parse_edges`."""
    return parse_edges(_lines(spark, path), strict=strict)


def edge_line_quarantine(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines a strict edge read rejects, with all their columns and a ``reason``:
    ``missing_field``, ``bad_src`` or ``bad_dst``. Rejected plus valid rows equal the
    input rows."""
    n, src, dst = edge_fields(F.col(line_col))
    reason = edge_reject_reason(n, src, dst)
    return lines.withColumn("reason", reason).where(F.col("reason").isNotNull())


# ------------------------------------------------------------------------ adjacency


def parse_adjacency(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Adjacency lines ``id,n1,n2,...`` to ``(id BIGINT, neighbors ARRAY<BIGINT>)``.

    Trailing empty fields are dropped and tokens trimmed; a lone id gives an empty list.
    Neighbors keep line order and repeats. One row per line: repeated lines for an id
    stay separate. A token that is not a 64-bit integer fails the job, naming the line."""
    tokens = adjacency_tokens(F.col(line_col))
    staged = lines.select(*keep, *_location(lines), tokens.alias("__tokens"), F.col(line_col).alias("__line"))
    message = F.concat(F.lit("invalid adjacency line: "), _where(staged, "__line"))
    checked = staged.where(fail_unless(all_tokens_are_longs(F.col("__tokens")), message))
    longs = tokens_to_longs(F.col("__tokens"))
    return checked.select(
        *keep,
        F.get(longs, 0).alias("id"),
        F.slice(longs, 2, F.greatest(F.size(longs) - 1, F.lit(0))).alias("neighbors"),
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read adjacency text files at ``path``; see :func:`parse_adjacency`."""
    return parse_adjacency(_lines(spark, path))


def adjacency_lines_to_text(adjacency: DataFrame) -> DataFrame:
    """Render ``(id, neighbors)`` rows as ``line`` text ``id,n1,n2,...`` (a lone id when
    the list is empty), readable by :func:`parse_adjacency`."""
    ids = F.col("id").cast("string")
    joined = F.array_join(F.transform("neighbors", lambda n: n.cast("string")), ",")
    line = F.when(F.size("neighbors") > 0, F.concat(ids, F.lit(","), joined)).otherwise(ids)
    return adjacency.select(line.alias("line"))


# --------------------------------------------------------------------------- matrix


def parse_matrix(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Matrix lines ``i,j,value[,...]`` to ``(i BIGINT, j BIGINT, value DOUBLE)``.

    Fields are trimmed; ``i`` and ``j`` are 64-bit integers and ``value`` the double
    nearest its decimal text (``-0.0`` stays negative zero). Extra fields are ignored.
    A line with fewer than three fields or a bad one fails the job, naming it."""
    fields = F.split(F.col(line_col), ",", -1)
    staged = lines.select(
        *keep,
        *_location(lines),
        F.size(fields).alias("__n"),
        signed_long(F.get(fields, 0)).alias("i"),
        signed_long(F.get(fields, 1)).alias("j"),
        decimal_double(F.get(fields, 2)).alias("value"),
        F.col(line_col).alias("__line"),
    )
    ok = (F.col("__n") >= 3) & F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("value").isNotNull()
    message = F.concat(F.lit("invalid matrix line: "), _where(staged, "__line"))
    return staged.where(fail_unless(ok, message)).select(*keep, "i", "j", "value")


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read ``i,j,value`` text files at ``path``; see :func:`parse_matrix`."""
    return parse_matrix(_lines(spark, path))


def parse_matrix_whitespace(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines ``i j<TAB>value`` (fields split on runs of white space) to typed cells, as
    written by the partial-product stage. A malformed line fails the job."""
    fields = F.split(F.btrim(F.col(line_col), F.lit(" \t\r")), r"\s+", -1)
    staged = lines.select(
        *_location(lines),
        F.size(fields).alias("__n"),
        signed_long(F.get(fields, 0)).alias("i"),
        signed_long(F.get(fields, 1)).alias("j"),
        decimal_double(F.get(fields, 2)).alias("value"),
        F.col(line_col).alias("__line"),
    )
    ok = (F.col("__n") == 3) & F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("value").isNotNull()
    message = F.concat(F.lit("invalid matrix line: "), _where(staged, "__line"))
    return staged.where(fail_unless(ok, message)).select("i", "j", "value")


def read_matrix_whitespace(spark: SparkSession, path: str) -> DataFrame:
    """Read ``i j<TAB>value`` text files at ``path``; see :func:`parse_matrix_whitespace`."""
    return parse_matrix_whitespace(_lines(spark, path))


# -------------------------------------------------------------------------- writers

COUNT_STYLES = ("tab", "comma", "paren")
MATRIX_STYLES = ("space_tab", "tuple")


def count_lines(df: DataFrame, style: str, key: str, value: str) -> Column:
    """Text of a two-column count row: ``k<TAB>v``, ``k,v`` or ``(k,v)``."""
    k, v = F.col(key).cast("string"), F.col(value).cast("string")
    if style == "tab":
        return F.concat(k, F.lit("\t"), v)
    if style == "comma":
        return F.concat(k, F.lit(","), v)
    if style == "paren":
        return F.concat(F.lit("("), k, F.lit(","), v, F.lit(")"))
    raise ValueError(f"unknown count style {style!r}; expected one of {COUNT_STYLES}")


def write_counts(df: DataFrame, path: str, style: str, key: str, value: str, mode: str = "errorifexists") -> None:
    """Write a two-column result as headerless text lines sorted by ``key``."""
    # Sorted first, so that numbers and not text are moved.
    out = df.select(key, value).orderBy(key)
    out.select(count_lines(out, style, key, value).alias("line")).write.mode(mode).text(path)


def matrix_lines(df: DataFrame, style: str, value_text: str = "shortest") -> DataFrame:
    """Add column ``line`` to cells ``(i, j, value)``: ``i j<TAB>v`` (style ``space_tab``)
    or ``((i,j),v)`` (style ``tuple``). ``value_text='shortest'`` prints the fewest digits
    that read back to the double; ``'exact'`` prints the JVM's text, which reads back
    exactly and is cheaper (used for intermediates)."""
    if value_text == "shortest":
        df = with_shortest_double_text(df, "value", "__v")
    else:
        df = df.withColumn("__v", java_double_text("value"))
    i, j = F.col("i").cast("string"), F.col("j").cast("string")
    if style == "space_tab":
        line = F.concat(i, F.lit(" "), j, F.lit("\t"), F.col("__v"))
    elif style == "tuple":
        line = F.concat(F.lit("(("), i, F.lit(","), j, F.lit("),"), F.col("__v"), F.lit(")"))
    else:
        raise ValueError(f"unknown matrix style {style!r}; expected one of {MATRIX_STYLES}")
    return df.withColumn("line", line).drop("__v")


def write_matrix(df: DataFrame, path: str, style: str, sort: bool = True, value_text: str = "shortest", mode: str = "errorifexists") -> None:
    """Write cells as text lines, in row-major ``(i, j)`` numeric order when ``sort``."""
    # Sorted first, so that numbers and not text are moved.
    cells = df.orderBy("i", "j") if sort else df
    matrix_lines(cells, style, value_text).select("line").write.mode(mode).text(path)
