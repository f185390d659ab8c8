"""Type conversion and validation of text records. All steps are narrow transformations, so none shuffles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from spendlake.functions.conversions import (
    DATE_FORMATS,
    convert_fields,
    to_amount,
    to_date,
)
from spendlake.functions.text import clean_text, is_blank
from spendlake.layouts import Dialect, Field, FieldKind, Layout
from spendlake.model import STUDY_PERIOD, Period

REJECT_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("source_file", "stage", "reason", "raw")
    ]
)


def conform_amounts(
    df: DataFrame, columns: Sequence[str], dialect: Dialect = Dialect()
) -> DataFrame:
    """Parse localised amounts as exact decimals. Malformed values become null."""
    return df.withColumns({name: to_amount(F.col(name), dialect) for name in columns})


def conform_dates(
    df: DataFrame, columns: Sequence[str], formats: Mapping[str, str] = DATE_FORMATS
) -> DataFrame:
    """Parse strings as dates. Malformed values and invalid calendar dates become null."""
    return df.withColumns({name: to_date(F.col(name), formats) for name in columns})


def conform_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collapse and trim whitespace, and replace blank strings with null."""
    return df.withColumns({name: clean_text(F.col(name)) for name in columns})


def conform_codes(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Normalize codes to fixed-width digit strings so they can be used as join keys."""
    codes = convert_fields(
        [Field(name, FieldKind.CODE, width) for name, width in widths.items()],
        FieldKind.CODE,
    )
    conformed = {name: F.get("_codes", index) for index, name in enumerate(widths)}
    return df.withColumn("_codes", codes).withColumns(conformed).drop("_codes")


def filter_by_period(
    df: DataFrame, column: str = "ano", period: Period = STUDY_PERIOD
) -> DataFrame:
    """Keep rows whose year or date ``column`` is within the period. Rows where it is null are dropped."""
    is_date = df.schema[column].dataType == DateType()
    return df.filter(period.has_date(column) if is_date else period.has_year(column))


def project_model(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the mapped source columns in mapping order and rename them to their model names."""
    return df.select(
        *[F.col(source).alias(target) for source, target in mapping.items()]
    )


def validated_schema(layout: Layout) -> StructType:
    """Return the output schema of ``validate``."""
    return StructType([*REJECT_SCHEMA, *layout.schema])


def validate(records: DataFrame, layout: Layout) -> DataFrame:
    """Convert scanned records to their field types and tag invalid records with the first rule they fail.

    ``reason`` is the scan error (``stage`` is ``read``), or else ``missing:FIELD`` or ``invalid:FIELD``
    for the first mandatory field that fails (``stage`` is ``conform``). Invalid optional fields become
    null. Only rejected records keep their ``raw`` line.

    Write the result before splitting it with ``accepted`` and ``rejected``, so that each record is parsed
    once and appears in exactly one output.
    """
    by_kind = {
        kind: [field for field in layout.fields if field.kind is kind]
        for kind in FieldKind
    }
    converted = records.withColumns(
        {
            f"_{kind.value}": convert_fields(fields, kind, layout.dialect)
            for kind, fields in by_kind.items()
            if fields
        }
    )
    typed = {
        field: F.get(f"_{field.kind.value}", by_kind[field.kind].index(field))
        for field in layout.fields
    }
    reason = F.coalesce(
        "problem",
        *[
            _failed_rule(field, value)
            for field, value in typed.items()
            if field.mandatory
        ],
    )
    is_rejected = F.col("reason").isNotNull()
    return converted.withColumn("reason", reason).select(
        "source_file",
        F.when(F.col("problem").isNotNull(), "read")
        .when(is_rejected, "conform")
        .alias("stage"),
        "reason",
        F.when(is_rejected, F.col("raw")).alias("raw"),
        *[value.alias(field.name) for field, value in typed.items()],
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the typed records that passed validation, with their source file."""
    return validated.filter(F.col("reason").isNull()).drop("stage", "reason", "raw")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the source file, stage, reason and raw line of each record that failed validation."""
    return validated.filter(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.names)


def _failed_rule(field: Field, value: Column) -> Column:
    rule = F.when(is_blank(F.col(field.name)), f"missing:{field.name}").otherwise(
        f"invalid:{field.name}"
    )
    return F.when(value.isNull(), rule)
