"""Strictly typed JSON decoding.

Spark's ``from_json`` coerces: a number read into a string column becomes
its text. Ingest jobs here need JSON types to be respected exactly, so a
line is parsed once into a ``VARIANT`` and every declared field is taken
only when its JSON type suits the declared Spark type:

=================  ==========================================
declared type      accepted JSON values
=================  ==========================================
STRING             strings
BIGINT / INT       integers (no fraction, no exponent)
DOUBLE             any number
BOOLEAN            true / false
ARRAY<T>           arrays whose elements all suit T
=================  ==========================================

Anything else (absent key, JSON null, another type) gives null for that
field. Keys match exactly, case included. Text that is not valid JSON, or
is valid JSON but not an object, gives null for every field. All of this
is built from Spark SQL variant functions and runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rill.functions._util import as_col

_END = "end of value"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(col: Column | str) -> Column:
    """JSON text to ``VARIANT``; null when the text is not one valid JSON value.

    Spark's parser stops behind the first value, whatever follows. So the
    text is parsed as the first of two array elements: behind anything more,
    the second is not where it belongs.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), as_col(col), F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == _END, F.variant_get(pair, "$[0]", "variant"))


def json_type(v: Column) -> Column:
    """Spark's name for the JSON type of a variant (``STRING``, ``BIGINT``,
    ``DECIMAL(3,1)``, ``DOUBLE``, ``BOOLEAN``, ``VOID``, ``OBJECT<...>``,
    ``ARRAY<...>``)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.coalesce(json_type(v).startswith("OBJECT<"), F.lit(False))


def member(v: Column, key: str) -> Column:
    """The value under an exact key of a JSON object, as a variant."""
    path = "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"
    return F.variant_get(v, path, "variant")


def _suits(t: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return t == F.lit("STRING")
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return t.isin(*_INTEGER_TYPES)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL(")
    if isinstance(dtype, T.BooleanType):
        return t == F.lit("BOOLEAN")
    if isinstance(dtype, T.ArrayType):
        inner = _element_type_names(dtype.elementType)
        return t.isin(*[f"ARRAY<{n}>" for n in inner], "ARRAY<VOID>")
    raise TypeError(f"no strict JSON reading for {dtype.simpleString()}")


def _element_type_names(dtype: T.DataType) -> list[str]:
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return list(_INTEGER_TYPES)
    if isinstance(dtype, T.StringType):
        return ["STRING"]
    if isinstance(dtype, T.BooleanType):
        return ["BOOLEAN"]
    raise TypeError(f"no strict JSON reading for arrays of {dtype.simpleString()}")


def typed_member(v: Column, key: str, dtype: T.DataType) -> Column:
    """The member ``key`` when its JSON type suits ``dtype``, else null.

    Integer values that do not fit the declared width give null.
    """
    m = member(v, key)
    return F.when(_suits(json_type(m), dtype), F.try_variant_get(m, "$", dtype.simpleString()))


def wrong_type(v: Column, key: str, dtype: T.DataType) -> Column:
    """True when ``key`` holds a non-null value that ``dtype`` rejects."""
    m = member(v, key)
    t = json_type(m)
    present = m.isNotNull() & (t != F.lit("VOID"))
    return F.coalesce(present & ~(_suits(t, dtype) & F.try_variant_get(m, "$", dtype.simpleString()).isNotNull()),
                      F.lit(False))


def decode_struct(col: Column | str, schema: T.StructType) -> Column:
    """Decode JSON text to a struct of the declared ``schema``, strictly typed."""
    v = parse(col)
    return F.struct(*[typed_member(v, f.name, f.dataType).alias(f.name) for f in schema.fields])
