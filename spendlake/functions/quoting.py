"""Format identifiers, string literals and column definitions for SQL statements."""

from __future__ import annotations

from pyspark.sql.types import StructType


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{sql_name(field.name)} {field.dataType.simpleString()}" for field in schema
    )
