"""Row fingerprints built only from Spark built-in expressions.

Two encodings turn a list of values into the text that is hashed:

``framed`` (the default)
    NULL becomes ``N``; any other scalar becomes ``<n>:<text>`` where ``n`` is the
    length of its canonical text in Unicode code points. Arrays, structs and maps
    are framed recursively (maps through their entries in sorted order). The
    pieces are concatenated with nothing between them. Column boundaries cannot
    shift, no value can imitate NULL, and equal values give equal text whatever
    the session time zone.

``delimited``
    The legacy encoding: each value cast to text, NULL replaced by ``__NULL__``,
    joined with ``|``. It is ambiguous (a ``|`` inside a value can move between
    columns) and is offered only to compare against digests stored by older jobs.

Everything here is a ``Column`` expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.names import qcol

NULL_MARK = "N"
# Stand-in for NULL in the legacy delimited encoding, and its separator.
LEGACY_NULL = "__NULL__"
LEGACY_SEPARATOR = "|"

FRAMED = "framed"
DELIMITED = "delimited"
ENCODINGS = (FRAMED, DELIMITED)


def canonical_text(c: Column, dt: T.DataType) -> Column:
    """Text of a non-NULL scalar that is equal exactly when the values are equal."""
    if isinstance(dt, T.StringType):
        return c
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        # -0.0 equals 0.0 by value; give both the same text.
        return F.when(c == 0, F.lit(0.0).cast(dt)).otherwise(c).cast("string")
    if isinstance(dt, T.TimestampType):
        # Microseconds since the epoch do not depend on the session time zone.
        return F.unix_micros(c).cast("string")
    if isinstance(dt, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def framed(c: Column, dt: T.DataType) -> Column:
    """Self-delimiting text of one value of type ``dt``; never NULL."""
    if isinstance(dt, T.ArrayType):
        et = dt.elementType
        body = F.array_join(F.transform(c, lambda x: framed(x, et)), "")
        enc = F.concat(F.lit("A"), F.size(c).cast("string"), F.lit(":"), body)
    elif isinstance(dt, T.StructType):
        parts = [framed(c.getField(f.name), f.dataType) for f in dt.fields]
        enc = F.concat(F.lit("S"), *parts) if parts else F.lit("S")
    elif isinstance(dt, T.MapType):
        kt, vt = dt.keyType, dt.valueType
        entries = F.transform(
            F.map_entries(c), lambda e: F.concat(framed(e["key"], kt), framed(e["value"], vt))
        )
        # Framed keys are distinct and prefix-free, so sorting the entry texts
        # orders entries by key: equal maps in any entry order give one text.
        enc = F.concat(
            F.lit("M"), F.size(c).cast("string"), F.lit(":"), F.array_join(F.array_sort(entries), "")
        )
    else:
        # Outside a condition, Spark computes the text once for both of its uses.
        t = canonical_text(c, dt)
        return F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit(NULL_MARK))
    return F.when(c.isNull(), F.lit(NULL_MARK)).otherwise(enc)


def delimited_piece(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(LEGACY_NULL))


def encoded_text(values: Sequence[tuple[Column, T.DataType]], encoding: str = FRAMED) -> Column:
    """The text that a digest of ``values`` hashes."""
    if encoding == FRAMED:
        return F.concat(*[framed(c, dt) for c, dt in values]) if values else F.lit("")
    if encoding == DELIMITED:
        if not values:
            return F.lit("")
        return F.concat_ws(LEGACY_SEPARATOR, *[delimited_piece(c) for c, _ in values])
    raise ValueError(f"unknown encoding {encoding!r}; use one of {ENCODINGS}")


def digest_hex(values: Sequence[tuple[Column, T.DataType]], encoding: str = FRAMED) -> Column:
    """SHA-256 of the encoded values as 64 lower-case hex digits."""
    return F.sha2(encoded_text(values, encoding), 256)


def digest_bin(values: Sequence[tuple[Column, T.DataType]], encoding: str = FRAMED) -> Column:
    """SHA-256 of the encoded values as 32 raw bytes: half the shuffle size of hex.

    It is declared never NULL. Otherwise each join on it would filter by it first, which
    computes every digest twice.
    """
    return F.coalesce(F.unhex(digest_hex(values, encoding)), F.lit(b""))


def column_values(df: DataFrame, cols: Sequence[str]) -> list[tuple[Column, T.DataType]]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [(qcol(c), types[c]) for c in cols]


def with_fingerprint(
    df: DataFrame,
    cols: Sequence[str],
    name: str = "row_hash",
    encoding: str = FRAMED,
) -> DataFrame:
    """Append ``name``: the hex SHA-256 digest of ``cols`` in the given order."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"fingerprint columns not in the table: {missing}")
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, digest_hex(column_values(df, cols), encoding))


def compare_token(c: Column, dt: T.DataType) -> Column:
    """A compact value that is equal (NULL-safe) exactly when the column values are.

    Fixed-width scalars compare as themselves; text, binary and nested values
    compare through the MD5 of their framed text, so wide values never have to
    move through a shuffle to be compared.
    """
    if isinstance(
        dt,
        (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType),
    ):
        return c
    return F.unhex(F.md5(framed(c, dt)))
