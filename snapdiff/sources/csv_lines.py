"""Parsing CSV exports that arrive as a table of text lines.

Each file is its lines in ``line_no`` order; line 1 is the header and blank
lines are not data. Fields split on commas outside double quotes; a quoted
field may hold commas and doubled quotes (one quote each). An unquoted empty
field or the unquoted word ``NULL`` is NULL; a quoted empty field is ``''``.
Text is kept as written.

Everything is a Spark regular expression evaluated per row in the JVM, so the
parse is a narrow, codegen-friendly projection: lines are never grouped by
file, and a large export is split across as many tasks as its lines fill.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A field: quoted (doubled quotes allowed inside) or unquoted (no comma, no quote).
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'
# Every field with the comma before it; a comma is put in front of the line.
_FIELD_WITH_COMMA = "," + "(" + _FIELD + ")"
_INTEGER = r"^-?[0-9]+$"
_WHOLE = r"^-?[0-9]+(\.0+)?$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NULL_WORD = "NULL"

# The columns of an employee export, in file order, typed as the snapshots are.
EMPLOYEE_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("emp_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("dept", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("salary", T.LongType()),
        T.StructField("bonus", T.LongType()),
        T.StructField("age", T.LongType()),
        T.StructField("years_exp", T.LongType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("team_size", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ParsedLines:
    """``rows``: one typed row per valid data line, after ``file_name`` and
    ``line_no``. ``quarantine``: invalid data lines with ``file_name``,
    ``line_no``, the raw ``line`` and a ``reason``."""

    rows: DataFrame
    quarantine: DataFrame


def _normalised(raw: Column) -> Column:
    """Text of one raw field: quotes removed and doubled quotes undone for a
    quoted field; NULL for an unquoted empty field or the unquoted word NULL."""
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return (
        F.when(raw.startswith('"'), inner)
        .when((raw == "") | (raw == NULL_WORD), F.lit(None).cast("string"))
        .otherwise(raw)
    )


def _check(text: Column, dt: T.DataType, is_key: bool) -> Column:
    """Whether one field's text is acceptable for a column of type ``dt``."""
    if isinstance(dt, T.StringType):
        return F.lit(True)
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        ok = text.rlike(_INTEGER if is_key else _WHOLE) & _typed(text, dt).isNotNull()
    elif isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        ok = text.rlike(_NUMBER) & text.try_cast(dt).isNotNull()
    else:
        ok = text.try_cast(dt).isNotNull()
    return F.when(text.isNull(), F.lit(not is_key)).otherwise(F.coalesce(ok, F.lit(False)))


def _typed(text: Column, dt: T.DataType) -> Column:
    """The value of an acceptable field's text."""
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.regexp_extract(text, r"^(-?[0-9]+)", 1).try_cast(dt)
    if isinstance(dt, T.StringType):
        return text
    return text.try_cast(dt)


def parse_csv_lines(
    lines: DataFrame,
    schema: T.StructType = EMPLOYEE_EXPORT_SCHEMA,
    *,
    key: str | None = "emp_id",
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> ParsedLines:
    """Parse exported CSV lines with a fixed ``schema``.

    A data line is valid when it is well formed (balanced quotes), has exactly
    as many fields as ``schema`` and every field parses as its type; whole-number
    columns accept a zero fraction such as ``85000.0``; ``key``, when given,
    must be a present integer. Header lines (``line_no`` 1) and blank lines are
    neither rows nor quarantined.
    """
    n = len(schema.fields)
    data = lines.where((F.col(line_no_col) != 1) & ~F.col(line_col).rlike(r"^\s*$"))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col(line_col)), F.lit(_FIELD_WITH_COMMA), 1)
    # Tokenize each line once: exploding a one-element array keeps the
    # optimizer from inlining the tokenizer into every expression that reads
    # a field (a generator is a boundary that projections do not collapse into).
    staged = data.select(
        F.col(file_col), F.col(line_no_col), F.col(line_col), F.explode(F.array(fields)).alias("_fields")
    )
    # The fields tile a well-formed line exactly; anywhere the pattern had to
    # skip characters (a stray or unbalanced quote), joining them back differs.
    well_formed = F.array_join(F.col("_fields"), ",") == F.col(line_col)
    staged = staged.select(F.col(file_col), F.col(line_no_col), F.col(line_col), F.col("_fields"), well_formed.alias("_wf"))
    # Normalise every field once, behind a second one-row generator, so the
    # validity filter and the typed projection both read plain struct fields.
    normalised = F.struct(
        *[_normalised(F.try_element_at(F.col("_fields"), F.lit(i + 1))).alias(f"t{i}") for i in range(n)]
    )
    staged = staged.select(
        F.col(file_col),
        F.col(line_no_col),
        F.col(line_col),
        F.col("_wf"),
        F.size("_fields").alias("_n"),
        F.explode(F.array(normalised)).alias("_t"),
    )
    texts = [F.col("_t").getField(f"t{i}") for i in range(n)]
    size = F.col("_n")
    types_ok = F.lit(True)
    for t, f in zip(texts, schema.fields):
        types_ok = types_ok & _check(t, f.dataType, is_key=(f.name == key))
    reason = (
        F.when(~F.col("_wf"), F.lit("malformed quoting"))
        .when(size != n, F.concat(F.lit("expected %d fields, got " % n), size.cast("string")))
        .when(~types_ok, F.lit("field does not parse as its type"))
    )
    checked = staged.select(F.col(file_col), F.col(line_no_col), F.col(line_col), "_t", reason.alias("_reason"))
    rows = checked.where(F.col("_reason").isNull()).select(
        F.col(file_col),
        F.col(line_no_col),
        *[_typed(t, f.dataType).alias(f.name) for t, f in zip(texts, schema.fields)],
    )
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        F.col(file_col), F.col(line_no_col), F.col(line_col), F.col("_reason").alias("reason")
    )
    return ParsedLines(rows, quarantine)
