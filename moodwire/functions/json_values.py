"""Strictly typed access to JSON parsed into Spark VARIANT values.

`from_json` coerces numbers to strings in string fields, and nulls out a whole array if one element
has the wrong type. Here a type mismatch nulls only the offending value.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

# Variant types accepted for each declared scalar type.
_VARIANT_TYPES = {
    LongType(): ("BIGINT",),
    DoubleType(): ("BIGINT", "DECIMAL", "DOUBLE"),
    BooleanType(): ("BOOLEAN",),
}


@dataclass(frozen=True, eq=False)
class JsonValue:
    """A lazy reference to the value at a JSON path in a parsed document.

    Spark copies a variant on every nested access, so navigation only extends `path` and
    extraction is deferred until the value is read.
    """

    document: Column
    path: str = "$"

    def member(self, key: str | None) -> "JsonValue":
        """Return the object member for the case-sensitive `key`, or `self` if `key` is None."""
        return (
            self if key is None else JsonValue(self.document, f"{self.path}['{key}']")
        )

    def is_present(self) -> Column:
        """Return whether the value exists and is not JSON null."""
        value = self.extract(VariantType())
        return value.isNotNull() & ~F.is_variant_null(value)

    def read(self, declared: DataType) -> Column:
        """Read the value as the declared type, with null for any type mismatch."""
        return convert_json_value(self.extract(declared), declared)

    def extract(self, declared: DataType) -> Column:
        """Extract the declared structs and arrays without converting their leaf values.

        This is the first step of `read`. Exploding the result before `convert_json_value` lets
        Spark prune unused fields.
        """
        return F.try_variant_get(
            self.document, self.path, _get_extraction_type(declared)
        )


def convert_json_value(extracted: Column, declared: DataType) -> Column:
    """Convert the output of `JsonValue.extract` to the declared type."""
    if isinstance(declared, StructType):
        return F.when(
            extracted.isNotNull(), F.struct(*convert_json_fields(extracted, declared))
        )
    if isinstance(declared, ArrayType):
        return F.transform(
            extracted, lambda item: convert_json_value(item, declared.elementType)
        )
    if isinstance(declared, StringType):
        return extracted.cast("string")
    if declared not in _VARIANT_TYPES:
        raise TypeError(f"JSON has no values of type {declared.simpleString()}")
    variant_type = F.substring_index(F.schema_of_variant(extracted), "(", 1)
    return F.when(
        variant_type.isin(*_VARIANT_TYPES[declared]), extracted.try_cast(declared)
    )


def convert_json_fields(extracted: Column, schema: StructType) -> list[Column]:
    """Return one typed column per field of an extracted object."""
    return [
        convert_json_value(extracted[f.name], f.dataType).alias(f.name) for f in schema
    ]


def _get_extraction_type(declared: DataType) -> str:
    if isinstance(declared, StructType):
        fields = ", ".join(
            f"`{f.name}` {_get_extraction_type(f.dataType)}" for f in declared
        )
        # The spaces prevent an empty struct from being parsed as the <> operator.
        return f"struct< {fields} >"
    if isinstance(declared, ArrayType):
        return f"array<{_get_extraction_type(declared.elementType)}>"
    # Any variant can be cast to string, but only a JSON string can be cast to binary.
    return "binary" if isinstance(declared, StringType) else "variant"
