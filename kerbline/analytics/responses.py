"""Profile raw source responses as landed, before any validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import parse_timestamp
from kerbline.sources.json_documents import json_type
from kerbline.sources.pages import JSON_FIELD_TO_COLUMN, RunPages


def compute_run_volumes(runs: DataFrame, pages: RunPages) -> DataFrame:
    """Return each run's page, record and incident counts and its latest update time.

    `hit_page_limit` is true when the run's last allowed page was full.
    """
    volumes = (
        pages.records()
        .groupBy("run_id")
        .agg(
            F.count_if(F.col("element_no") == 1).alias("page_count"),
            F.count("*").alias("records"),
            F.count_distinct(F.when(F.col("id") != "", F.col("id"))).alias(
                "distinct_incidents"
            ),
            F.max(parse_timestamp("sys_updated_at")).alias("max_updated_at"),
            F.max(F.struct("page_number", "element_no")).alias("last"),
        )
    )
    hit_limit = (F.col("last.page_number") == F.col("max_pages")) & (
        F.col("last.element_no") >= F.col("page_size")
    )
    return (
        runs.join(volumes, "run_id", "left")
        .select(*volumes.drop("last").columns, hit_limit.alias("hit_page_limit"))
        .fillna(0)
        .fillna(False)
    )


def profile_json_fields(runs: DataFrame, pages: RunPages) -> DataFrame:
    """Profile each observed field and JSON type, flagging whether ingestion expects the field."""
    fields = F.explode(F.try_parse_json("record_json").try_cast("map<string, variant>"))
    return (
        pages.elements()
        .select("run_id", fields.alias("member_name", "value"))
        .groupBy("run_id", "member_name", json_type(F.col("value")).alias("json_type"))
        .count()
        .join(runs, "run_id")
        .groupBy("member_name", "json_type")
        .agg(
            F.sum("count").alias("records"),
            F.count("*").alias("runs"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
        .withColumn("expected", F.col("member_name").isin(*JSON_FIELD_TO_COLUMN))
    )
