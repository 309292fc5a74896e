"""Strict JSON parsing into Spark ``variant`` values.

Spark's readers stop after the first JSON value and ignore what follows, and some take single quotes or
raw control characters for valid. A text is exactly one JSON value when a strict reader takes ``{"v":text}``
*and* ``[text,0]`` holds two elements: what follows a first value would have to begin with a comma to continue
both, and no text continues both after it. Neither check builds a value, so validity has no size limit. Objects
that repeat a key are valid; the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


#: Texts above this many characters may exceed what a variant can hold.
LARGE = 16 << 20


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "invalid"}


def is_exact(text: Column) -> Column:
    """Whether ``text`` is valid UTF-8 and exactly one valid JSON value; white space around it is allowed."""
    strict = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<none: int, invalid: string>", STRICT)["invalid"].isNull()
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(F.is_valid_utf8(text) & single & strict, F.lit(False))


def parse_valid(text: Column) -> Column:
    """The variant of a text known to be valid JSON, or NULL for a NULL.

    A text too large for a variant raises an error: it must not pass for missing or invalid.
    """
    too_large = F.raise_error(F.lit("a JSON value is too large to be parsed as one variant")).cast("variant")
    return F.coalesce(F.try_parse_json(text), F.when(F.length(text) > LARGE, too_large))


def parse_exact(text: Column) -> Column:
    """The JSON value of ``text`` as a variant, or NULL when it is not exactly one valid value.

    A JSON ``null`` gives a variant null, not SQL NULL.
    """
    return F.when(is_exact(text), parse_valid(text))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's variant parser take objects that repeat a key, as most JSON readers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def object_fields(value: Column, ddl: str) -> Column:
    """Fields of a JSON object as a struct of type ``ddl``; NULL when the value is not an object.

    Each field is cast on its own: one field of an unexpected kind becomes NULL, the rest stay.
    """
    return F.try_variant_get(value, "$", ddl)


def is_blank(text: Column) -> Column:
    """True for an empty or all-white-space text."""
    return text.rlike(r"^\s*$")


def strip_byte_order_mark(text: Column) -> Column:
    """The text without one leading U+FEFF."""
    return F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")


def json_kind(value: Column) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def when_present(value: Column) -> Column:
    """A generator giving one row holding ``value`` when it is not NULL, and no row otherwise.

    Selecting ``when_present(parsed)`` keeps the rows whose parse succeeded while parsing once.
    A filter on the same expression would be copied by the optimizer below the projection that
    computes it, so each text would be parsed again; a generator is not looked through.
    """
    return F.explode(F.array_compact(F.array(value)))
