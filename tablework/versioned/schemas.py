"""Schema enforcement and evolution for table writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.functions.names import quote_identifier
from tablework.operators.checks import SchemaMismatch


def resolve_write_schema(
    table_schema: StructType, incoming_schema: StructType, extend: bool
) -> StructType:
    """Return the table's schema after a write with `incoming_schema`, matching columns by name.

    Raises `SchemaMismatch` if a column's type differs, or if a column is new and `extend` is not set.
    """
    table_types = {field.name: field.dataType.simpleString() for field in table_schema}
    new_fields = [field for field in incoming_schema if field.name not in table_types]
    errors = [
        f"column {field.name} is {table_types[field.name]} in the table, not {field.dataType.simpleString()}"
        for field in incoming_schema
        if field.name in table_types
        and field.dataType.simpleString() != table_types[field.name]
    ]
    if not extend:
        errors += [f"the table has no column {field.name}" for field in new_fields]
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return StructType([*table_schema, *new_fields])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.select(
        [
            (
                quote_identifier(f.name)
                if f.name in existing_columns
                else F.lit(None).cast(f.dataType).alias(f.name)
            )
            for f in schema
        ]
    )
