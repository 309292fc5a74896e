"""Tables whose columns are inferred from the resources of a bulk export, none declared beforehand.

Each top-level member becomes a column of the type that all its values share: structs and arrays for nested
members, doubles for numbers with a fraction. Where values are of different kinds the column, or the nested field,
is a ``variant``, which keeps them as they are. Names that differ only in the case of A-Z are one column, as
table columns are found by name whatever the case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, DoubleType, NullType, StringType, StructField, StructType, VariantType

from caretrail.functions.json import json_kind

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class InferredColumn:
    """A column of a table: its name as written and in lower case, its type, its JSON kind and how many rows fill it."""

    table: str
    name: str
    key: str
    type: DataType
    kind: str
    filled: int


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def table_name(resource_type: Column) -> Column:
    """The table of a resource type, or NULL for a type that is not made of the letters A to Z."""
    return F.when(resource_type.rlike(r"^[A-Za-z]+\z"), lower_ascii(resource_type))


def members(resource: Column) -> Column:
    """``array<struct<key, name, value>>`` of the members that are not null; the first of those with one key stays."""
    entries = F.map_entries(F.try_variant_get(resource, "$", "map<string, variant>"))
    held = F.filter(entries, lambda e: e["value"].isNotNull() & ~F.is_variant_null(e["value"]))
    keyed = F.transform(held, lambda e: F.struct(lower_ascii(e["key"]).alias("key"), e["key"].alias("name"), e["value"].alias("value")))
    # Collected one by one: a lambda that refers to ``keyed`` would evaluate it again for each member.
    none = F.array().cast("array<struct<key: string, name: string, value: variant>>")
    return F.reduce(keyed, none, lambda found, m: F.when(F.exists(found, lambda f: f["key"] == m["key"]), found).otherwise(F.array_append(found, m)))


def storable(inferred: DataType) -> DataType:
    """``inferred`` as a type that a table can hold.

    Structs without fields, or with two whose names differ only in case, become variants.
    """
    if isinstance(inferred, NullType):
        return StringType()
    if isinstance(inferred, DecimalType):
        # Whole numbers too large for a long keep their digits.
        return DoubleType() if inferred.scale else inferred
    if isinstance(inferred, ArrayType):
        return ArrayType(storable(inferred.elementType))
    if isinstance(inferred, StructType):
        if not inferred.fields or len({f.name.lower() for f in inferred.fields}) < len(inferred.fields):
            return VariantType()
        return StructType([StructField(f.name, storable(f.dataType)) for f in inferred.fields])
    return inferred


def infer_columns(resources: DataFrame) -> list[InferredColumn]:
    """The columns of every table in ``resources(table, resource)``, found in one pass; their number does not grow with the rows."""
    fields = resources.select("table", F.inline(members(F.col("resource")))).withColumn("kind", json_kind(F.col("value")))
    found = fields.groupBy("table", "key").agg(
        F.max("name").alias("name"), F.regexp_replace(F.schema_of_variant_agg("value"), r"(^|: |<)OBJECT<", "$1STRUCT<").alias("type"),
        F.when(F.min("kind") == F.max("kind"), F.min("kind")).otherwise("mixed").alias("kind"), F.count("*").alias("filled"),
    )
    return [InferredColumn(r.table, r.name, r.key, storable(DataType.fromDDL(r.type)), r.kind, r.filled) for r in found.orderBy("table", "key").collect()]


def inferred_table(resources: DataFrame, columns: list[InferredColumn]) -> DataFrame:
    """One row for each of ``resources(resource)`` with the given columns."""
    by_key = F.map_from_entries(F.transform(members(F.col("resource")), lambda m: F.struct(m["key"], m["value"])))
    held = resources.select(by_key.alias("held"))
    value = lambda c: F.try_element_at(F.col("held"), F.lit(c.key))
    return held.select(*[
        value(c).alias(c.name) if isinstance(c.type, VariantType) else F.variant_get(value(c), "$", c.type.simpleString()).alias(c.name) for c in columns
    ])
