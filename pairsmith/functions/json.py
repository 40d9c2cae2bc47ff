"""JSON line parsing on the JVM, with the value's JSON type kept apart from its text.

Each raw line is parsed with ``try_parse_json`` into a Spark VARIANT, which keeps
``42`` apart from ``"42"`` and an absent key apart from a JSON null. Spark's
parser stops after the first complete value and ignores what follows, so a line
is parsed wrapped as ``[<line>, SENTINEL]``: the line is exactly one JSON value
only if that array has two elements and the second is the sentinel. Anything
after the value, a second value, or a stray ``]`` breaks that shape.

Duplicate keys keep the last value; this needs the session setting
``spark.sql.variant.allowDuplicateKeys``, which :func:`enable_duplicate_keys` sets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SENTINEL = "\u0000pairsmith-end-of-line"

# Reasons a prompt line is rejected, in the order they are checked.
REJECT_REASONS = ["malformed", "not_object", "missing_prompt", "not_string", "blank"]

PROMPT_KEY = "00"


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let the JSON parser accept repeated keys, keeping the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn(value)`` with ``value`` evaluated once per row, however often ``fn`` reads it.

    Catalyst substitutes a column's expression into every filter that reads the
    column, and a filter gets no common-subexpression elimination, so a parse
    that a filter reads five times would run five times per row. Passing the
    value as a lambda argument keeps it to one evaluation wherever it lands.
    """
    return F.transform(F.array(value), fn)[0]


def _unwrap(wrapped: Column) -> Column:
    whole = (
        F.try_variant_get(wrapped, "$[1]", "string").eqNullSafe(F.lit(SENTINEL))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_line(line: Column | str) -> Column:
    """The line's single JSON value as a VARIANT, or SQL NULL if the line is not one."""
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), _col(line), F.lit('\n,"' + SENTINEL.replace("\u0000", "\\u0000") + '"]'))
    )
    return once(wrapped, _unwrap)


def _type_name(v: Column, t: Column) -> Column:
    return (
        F.when(t == "STRING", "string")
        .when(t == "VOID", "null")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(v.isNotNull(), "number")
    )


def json_type(v: Column | str) -> Column:
    """JSON type name of a VARIANT: string, number, boolean, null, array or object."""
    return once(_col(v), lambda x: _type_name(x, F.schema_of_variant(x)))


def field(v: Column | str, key: str) -> Column:
    """Value of a top-level key as a VARIANT; SQL NULL when absent, variant null for JSON null."""
    return F.try_variant_get(_col(v), "$['" + key + "']", "variant")


def as_string(v: Column | str) -> Column:
    """The decoded string when the VARIANT holds a JSON string, else null."""
    return once(_col(v), lambda x: F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string")))


def mapper_source(v: Column | str) -> Column:
    """``struct(absent, value)`` for the source key of an object VARIANT, as the corpus mapper reads it.

    ``absent`` is true when the key is missing; otherwise ``value`` is its
    string, null for JSON null, and the JSON text of any other value.
    """

    def read(x: Column) -> Column:
        value = field(x, "source")
        text = (
            F.when(F.is_variant_null(value), F.lit(None).cast("string"))
            .when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
            .otherwise(F.to_json(value))
        )
        return F.struct(value.isNull().alias("absent"), text.alias("value"))

    return once(_col(v), read)


def object_keys(v: Column | str) -> Column:
    """Distinct top-level key names of an object VARIANT, sorted by code point."""
    return F.array_sort(F.map_keys(F.try_variant_get(_col(v), "$", "map<string,variant>")))


def line_kind(v: Column | str) -> Column:
    """'malformed', 'not_object', 'absent' or the JSON type of key 00."""

    def kind(x: Column) -> Column:
        value = field(x, PROMPT_KEY)
        return (
            F.when(x.isNull(), "malformed")
            .when(json_type(x) != "object", "not_object")
            .when(value.isNull(), "absent")
            .otherwise(json_type(value))
        )

    return once(_col(v), kind)


def string_literal(line: Column | str) -> Column:
    """Decoded value of a line that is exactly one JSON string literal, else null."""
    return as_string(parse_line(line))


def to_string_literal(text: Column | str) -> Column:
    """Encode a string as one JSON string literal."""
    return F.to_json(_col(text).cast("variant"))
