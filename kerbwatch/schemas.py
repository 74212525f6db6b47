"""Schema definitions and validation for the inputs and the tables shared between jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kerbwatch.errors import SchemaError


def _fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


RAW_VIOLATIONS = StructType(
    _fields(
        id=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        location=StringType(),
        vehicle_number=StringType(),
        vehicle_type=StringType(),
        violation_type=StringType(),
        created_datetime=StringType(),
        validation_status=StringType(),
        junction_name=StringType(),
        police_station=StringType(),
        created_by_id=StringType(),
        closed_date=StringType(),
        center_count=DoubleType(),
        description=StringType(),
        closed_datetime=StringType(),
    )
)

# Required raw columns. The others are optional and are filled with nulls when missing.
REQUIRED_COLUMNS = (
    "latitude",
    "longitude",
    "vehicle_type",
    "violation_type",
    "created_datetime",
    "validation_status",
    "junction_name",
    "police_station",
    "created_by_id",
)

CLEAN_VIOLATIONS = StructType(
    _fields(
        id=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        location=StringType(),
        vehicle_number=StringType(),
        vehicle_type=StringType(),
        violation_type=StringType(),
        created_datetime=TimestampType(),
        validation_status=StringType(),
        junction_name=StringType(),
        police_station=StringType(),
        created_by_id=StringType(),
        closed_date=StringType(),
        center_count=DoubleType(),
        action_taken_timestamp=TimestampType(),
        enforcement_lag_hours=DoubleType(),
        unactioned_violation=BooleanType(),
        hour=IntegerType(),
        day_of_week=StringType(),
        day_num=IntegerType(),
        week=IntegerType(),
        month=IntegerType(),
        date=DateType(),
        violation_list=ArrayType(StringType()),
        primary_violation=StringType(),
        violation_count_multi=IntegerType(),
        violation_severity_score=DoubleType(),
    )
)

CLEAN_EXPORTS = StructType(
    CLEAN_VIOLATIONS.fields + _fields(source_file=StringType(), file_id=LongType())
)

VERSIONED_VIOLATIONS = StructType(
    RAW_VIOLATIONS.fields
    + _fields(
        update_id=LongType(), merge_action=StringType(), exported_at=TimestampType()
    )
)

VIOLATION_UPDATES = StructType(
    _fields(update_id=LongType(), exported_at=TimestampType()) + RAW_VIOLATIONS.fields
)

HOURLY_PANEL = StructType(
    _fields(
        junction_name=StringType(),
        date=DateType(),
        hour=IntegerType(),
        day_num=IntegerType(),
        month=IntegerType(),
        violations=LongType(),
    )
)

PREDICTIONS = StructType(
    _fields(
        junction_name=StringType(),
        date=DateType(),
        hour=IntegerType(),
        day_name=StringType(),
        predicted_violations=LongType(),
    )
)

ROAD_ATTRIBUTES = StructType(
    _fields(
        road_class=StringType(),
        nearby_poi_type=StringType(),
        poi_distance_m=DoubleType(),
    )
)

GEO_CACHE = StructType(_fields(geo_key=StringType()) + ROAD_ATTRIBUTES.fields)

SOURCED_GEO_CACHE = StructType(
    GEO_CACHE.fields + _fields(origin=StringType(), lookup_id=LongType())
)

GEO_LOOKUPS = StructType(
    _fields(
        lookup_id=LongType(),
        fetched_at=TimestampType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        answer=ROAD_ATTRIBUTES,
    )
)


def conform_to_schema(
    df: DataFrame, schema: StructType, required_columns: Iterable[str]
) -> DataFrame:
    """Validate ``df`` against ``schema`` and add missing optional columns as nulls.

    Columns outside the schema pass through. All errors are reported in one ``SchemaError``.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"column {name} is missing"
        for name in required_columns
        if name not in actual_types
    ]
    errors += [
        f"column {field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if field.name in actual_types
        and actual_types[field.name] != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("The input cannot be used: " + "; ".join(errors))
    missing_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema
        if f.name not in actual_types
    }
    return df.withColumns(missing_columns) if missing_columns else df


def conform_violations(raw_df: DataFrame) -> DataFrame:
    """Validate the schema of raw violations and add missing optional columns as nulls."""
    return conform_to_schema(raw_df, RAW_VIOLATIONS, REQUIRED_COLUMNS)
