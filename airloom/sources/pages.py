"""Parse landed pages into typed records.

A page is one source response, `{"results": [record, ...]}`, stored in the `body` column. The
parsers return one row per record, with a 1-based `record_pos` and the page's other columns. A page
without records yields a placeholder row with `record_pos` 0 and, if it is invalid, a
`page_problem`, so a single pass feeds both the load and its report.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    posexplode_outer,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from airloom.functions import json_fields
from airloom.functions.json_fields import as_integer, as_string
from airloom.functions.numbers import parse_finite
from airloom.functions.times import parse_instant, parse_wall_clock
from airloom.operators.frames import ensure_parallelism
from airloom.sources.schemas import (
    MEASUREMENT_RECORD_SCHEMA,
    SENSOR_RECORD_SCHEMA,
    STATION_RECORD_SCHEMA,
)

RECORD_KEY = ("page_id", "record_pos")
NO_BODY = "no_body"
BAD_JSON = "bad_json"
NO_RESULTS = "no_results"


def is_record() -> Column:
    """Return whether a parsed row is a record rather than a placeholder for a page without any."""
    return col("record_pos") > 0


def is_first_row_of_page() -> Column:
    """Return a predicate that matches exactly one parsed row per page."""
    return col("record_pos") <= 1


def is_unreadable_page() -> Column:
    """Return whether a parsed row represents a page whose body is missing or not a JSON object."""
    return col("page_problem").isin(NO_BODY, BAD_JSON)


def is_usable_measurement() -> Column:
    """Return whether a parsed row is a measurement with a finite value and a UTC timestamp."""
    return is_record() & col("problem").isNull()


def newest_first() -> list[Column]:
    """Return sort expressions that put the most recently received records first."""
    return [desc("page_id"), desc("record_pos")]


def parse_station_pages(pages: DataFrame) -> DataFrame:
    """Parse station pages into a `record` struct with the raw station table's columns."""
    record = col("record")
    with_timestamps = (
        record.withField(
            "datetime_first_utc", parse_instant(record["datetime_first"]["utc"])
        )
        .withField("datetime_last_utc", parse_instant(record["datetime_last"]["utc"]))
        .dropFields("datetime_first", "datetime_last")
    )
    return _parse_by_schema(pages, STATION_RECORD_SCHEMA).withColumn(
        "record", with_timestamps
    )


def parse_sensor_pages(pages: DataFrame) -> DataFrame:
    """Parse sensor pages into a `record` struct with the raw sensor table's columns."""
    return _parse_by_schema(pages, SENSOR_RECORD_SCHEMA)


def parse_measurement_pages(pages: DataFrame) -> DataFrame:
    """Parse measurement pages into rows with the raw measurement table's columns.

    Invalid rows carry their first validation error in `problem` and their payload in `raw_content`.
    """
    raw_json = col("_raw")

    def get_field(*path: str) -> Column:
        return json_fields.get_field(col("_sent"), *path)

    location_id = get_field("locationId")
    fallback_id = get_field("location_id")
    has_only_fallback = location_id.isNull() & fallback_id.isNotNull()
    use_fallback = has_only_fallback & ~json_fields.has_key(raw_json, "locationId")
    utc, local = (get_field("period", "datetimeFrom", key) for key in ("utc", "local"))
    fields = {
        "location_id": as_integer(
            when(use_fallback, fallback_id).otherwise(location_id)
        ),
        "parameter": as_string(get_field("parameter", "name")),
        "value": parse_finite(
            coalesce(as_string(get_field("value")), get_field("value"))
        ),
        "unit": as_string(get_field("parameter", "units")),
        "datetime_utc": parse_instant(as_string(utc)),
        "datetime_local": parse_wall_clock(as_string(local)),
    }
    validation_error = (
        when(~is_record(), col("page_problem"))
        .when(get_field("value").isNull(), "no_value")
        .when(col("value").isNull(), "bad_value")
        .when(utc.isNull() | (as_string(utc) == ""), "no_time")
        .when(col("datetime_utc").isNull(), "bad_time")
    )
    raw_content = when(
        col("problem").isNotNull(),
        coalesce(json_fields.unmark_strings(raw_json), "body"),
    )
    schema = StructType.fromDDL(MEASUREMENT_RECORD_SCHEMA)
    return (
        _explode_records(pages, lambda record: json_fields.parse_object(record, schema))
        .withColumns(fields)
        .withColumn("problem", validation_error)
        .withColumn("raw_content", raw_content)
        .drop("_sent", "_raw", "body")
    )


def _parse_by_schema(pages: DataFrame, schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = _explode_records(
        pages, lambda record: json_fields.cast_to_schema(record, schema)
    )
    return records.withColumnRenamed("_sent", "record").drop("_raw", "body")


def _explode_records(
    pages: DataFrame, parse_record: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per record, with its marked JSON in `_raw` and its parsed value in `_sent`.

    Records are parsed independently, so a malformed one cannot affect others. `body` is kept only
    for invalid pages. Pages compress so well that even a small file is worth repartitioning across
    all cores.
    """

    def parse_body(document: Column) -> Column:
        results = json_fields.get_member(document, "results").alias("results")
        return when(json_fields.is_json_object(document), struct(results))

    metadata_columns = [name for name in pages.columns if name != "body"]
    page = explode(transform(array(json_fields.mark_strings(col("body"))), parse_body))
    results = col("_page.results")
    page_error = (
        when(results.startswith("[") | json_fields.is_object(results), None)
        .when(col("body").isNull(), NO_BODY)
        .when(col("_page").isNull(), BAD_JSON)
        .otherwise(NO_RESULTS)
    )
    records = transform(
        F.filter(json_fields.as_list(results), json_fields.is_object),
        lambda record: struct(
            record.alias("_raw"), parse_record(record).alias("_sent")
        ),
    )
    return (
        ensure_parallelism(pages, "page_id")
        .withColumn("_page", page)
        .withColumn("page_problem", page_error)
        .withColumn("body", when(col("page_problem").isNotNull(), col("body")))
        .select("*", posexplode_outer(records).alias("_index", "_record"))
        .withColumn("record_pos", zeroifnull(col("_index") + 1))
        .select(*metadata_columns, "page_problem", "body", "record_pos", "_record.*")
    )
