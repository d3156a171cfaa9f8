"""Explicit schemas of the stored tables, so no read ever infers one."""

from __future__ import annotations

from pyspark.sql import types as T

PINGS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("CLIMAC", T.StringType()),
    T.StructField("WINDOW_START", T.LongType()),
    T.StructField("POSITION", T.StringType()),
])

PING_DOCS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("CLIMAC", T.StringType()),
    T.StructField("WINDOW_START", T.DoubleType()),
    T.StructField("POSITION", T.StructType([
        T.StructField("X", T.StringType()),
        T.StructField("Y", T.StringType()),
    ])),
])

AREA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cordinate", T.StringType()),
])

ODCASE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("case_describe", T.StringType()),
    T.StructField("origin_id", T.LongType()),
    T.StructField("destination_id", T.StringType()),
    T.StructField("origin_entrance", T.TimestampNTZType()),
    T.StructField("origin_exit", T.TimestampNTZType()),
])

ROUTE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("case_describe", T.StringType()),
    T.StructField("area_ids", T.ArrayType(T.LongType())),
    T.StructField("start_datetime", T.TimestampNTZType()),
    T.StructField("end_datetime", T.TimestampNTZType()),
    T.StructField("processing_choice", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("graph_choice", T.StringType()),
])


def slot_fields(slot: int) -> list[T.StructField]:
    """The four columns one route slot adds to a report."""
    return [
        T.StructField(f"area{slot}_first_seen", T.TimestampNTZType()),
        T.StructField(f"area{slot}_last_seen", T.TimestampNTZType()),
        T.StructField(f"area{slot}_total", T.LongType()),
        T.StructField(f"area{slot}_category", T.StringType()),
    ]


def results_schema(slots: int) -> T.StructType:
    """Stored route results: device, ``slots`` area blocks, case id."""
    fields = [T.StructField("climac", T.StringType())]
    for i in range(1, slots + 1):
        fields += slot_fields(i)
    fields.append(T.StructField("case_id", T.LongType()))
    return T.StructType(fields)


def type_for_column(name: str) -> T.DataType:
    """Type of a report column from its name, as stored tables expect."""
    n = name.lower()
    if "first_seen" in n or "last_seen" in n:
        return T.TimestampNTZType()
    if "total" in n or n == "case_id":
        return T.LongType()
    return T.StringType()
