"""Pagination and record extraction for each run's landed response pages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kerbline import schemas
from kerbline.functions.numbers import parse_double
from kerbline.operators.projection import with_computed_once
from kerbline.sources.json_documents import (
    unescape_numbers,
    escape_numbers,
    with_variant_column,
)
from kerbline.sources.scratch import Scratch

# Maps the JSON field names in a page to raw record column names.
JSON_FIELD_TO_COLUMN = {
    name.replace("sys_", ":"): name
    for name in schemas.SOURCE_RECORDS.names
    if name != "record_no"
}

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_ELEMENT_SCHEMA = schemas.schema_of(
    **dict.fromkeys([*JSON_FIELD_TO_COLUMN, _CORRUPT_RECORD_COLUMN], schemas.TEXT)
    | {
        "point": schemas.schema_of(
            type=schemas.TEXT, coordinates=ArrayType(schemas.TEXT)
        )
    }
)


@dataclass(frozen=True)
class RunPages:
    """The result of reading each run's pages in order.

    `filled` contains the non-empty pages read, with `elements` as JSON with escaped numbers.
    `bad` contains the malformed page that stopped a run; such runs have no rows in `filled`.
    """

    filled: DataFrame
    bad: DataFrame

    @classmethod
    def read(
        cls, runs_df: DataFrame, pages_df: DataFrame, scratch: Scratch
    ) -> "RunPages":
        """Read pages 1 to `max_pages` of each run, stopping at the first empty or malformed page.

        All pages are parsed in parallel and the stop page is found by aggregation, which avoids
        processing an entire run in a single task.
        """
        in_range_df = (
            pages_df.join(runs_df.select("run_id", "max_pages"), "run_id")
            .where(F.col("page_number").between(1, F.col("max_pages")))
            .select(*pages_df.columns)
            .distinct()
        )
        parsed_df = scratch.keep(
            _with_elements(in_range_df).select("run_id", "page_number", "elements")
        )
        stop_pages_df = scratch.keep(
            parsed_df.where(F.isnull("elements") | (F.size("elements") == 0))
            .groupBy("run_id")
            .agg(
                F.min("page_number").alias("stop"),
                F.min_by(F.isnull("elements"), "page_number").alias("is_bad"),
            )
        )
        is_included = F.isnull("stop") | (
            ~F.col("is_bad") & (F.col("page_number") < F.col("stop"))
        )
        return cls(
            filled=parsed_df.join(stop_pages_df, "run_id", "left")
            .where(is_included)
            .select(*parsed_df.columns),
            bad=stop_pages_df.where("is_bad").select(
                "run_id", F.col("stop").alias("page_number")
            ),
        )

    def elements(self) -> DataFrame:
        """Return one row per element as `record_json`, numbered from 1 within each page."""
        return self._shielded_elements().drop("_shielded")

    def records(self) -> DataFrame:
        """Return the elements with raw record columns added, all null for non-object elements."""
        record = F.col("_record")
        columns = {
            column: unescape_numbers(record[name])
            for name, column in JSON_FIELD_TO_COLUMN.items()
        }
        geometry_type = unescape_numbers(record["point"]["type"])
        raw_coordinates = record["point"]["coordinates"]
        coordinates = F.transform(
            raw_coordinates, lambda text: parse_double(unescape_numbers(text))
        )
        # A malformed point parses as null and marks the record corrupt, but counts as present.
        point = F.when(
            record["point"].isNotNull() | record[_CORRUPT_RECORD_COLUMN].isNotNull(),
            F.struct(geometry_type.alias("type"), coordinates.alias("coordinates")),
        )
        parsed = F.from_json(
            "_shielded",
            _ELEMENT_SCHEMA,
            {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
        )
        return (
            with_computed_once(self._shielded_elements(), "_record", parsed)
            .withColumns(columns | {"point": point})
            .drop("_shielded", "_record")
        )

    def _shielded_elements(self) -> DataFrame:
        exploded = F.posexplode("elements").alias("element_no", "_shielded")
        return (
            self.filled.select("run_id", "page_number", exploded)
            .withColumn("element_no", F.col("element_no") + 1)
            .withColumn("record_json", unescape_numbers(F.col("_shielded")))
        )


def _with_elements(pages_df: DataFrame) -> DataFrame:
    """Add `elements` from a top-level array or the `data` field; null for any other body."""
    is_array = F.col("body").rlike(r"\A\s*\[")
    data_field = F.try_variant_get("_document", "$.data", "variant")
    wrapped = F.when(is_array, F.concat(F.lit('{"data":'), "body", F.lit("}")))
    raw_elements = F.from_json(
        escape_numbers(F.coalesce(wrapped, "body")), "data array<string>"
    )["data"]

    def serialize_element(value: Column, text: Column) -> Column:
        # A variant turns 46.0 into 46, while `from_json` strips the quotes from string elements.
        is_object = value.try_cast("struct<>").isNotNull()
        is_json_text = is_object | ~F.schema_of_variant(value).isin("STRING", "VOID")
        return F.when(is_json_text, text).otherwise(F.to_json(value))

    elements = F.when(
        F.is_variant_null("_data"), F.array().cast("array<string>")
    ).otherwise(
        F.zip_with(
            F.col("_data").try_cast("array<variant>"), raw_elements, serialize_element
        )
    )
    return (
        with_variant_column(pages_df, "_document", "body")
        .withColumn("_data", F.when(is_array, F.col("_document")).otherwise(data_field))
        .withColumn("elements", elements)
    )
