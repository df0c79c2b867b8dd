"""Queries for the usage report job."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.analytics import usage
from kickstand.feeds.decode import READING_FIELDS, decode_topics
from kickstand.jobs import usage as job
from kickstand.jobs.publish import publish_and_report
from kickstand.sources.dataset import Dataset
from kickstand.sources.handover import replace_named_table
from kickstand.sources.scratch import create_scratch_dir, own_schema

EBIKE_SUPPLY_SQL = """
WITH days AS (
    SELECT station_id, status_date, count(*) AS readings,
           count_if(num_ebikes_available > 0) AS ebike_readings,
           max(num_ebikes_available) AS max_ebikes
    FROM station_status WHERE station_id IS NOT NULL AND status_date IS NOT NULL GROUP BY ALL
),
names AS (SELECT station_id, max(name) AS name FROM station_info GROUP BY ALL),
rain AS (
    SELECT weather_date AS status_date, max(precipitation) AS max_precipitation
    FROM weather_data GROUP BY ALL
)
SELECT station_id, status_date, name, readings, ebike_readings, max_ebikes, max_precipitation
FROM days LEFT JOIN names USING (station_id) LEFT JOIN rain USING (status_date)
"""


def usage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the usage job end to end and return the hourly summary table."""
    topics = Dataset(spark, data_dir).topics
    output = create_scratch_dir(spark, "usage")
    with own_schema(spark) as schema:
        return job.run_usage_report(spark, topics, output, schema=schema)[
            job.HOURLY_USAGE_SUMMARY
        ]


def usage_joined_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated readings joined with station metadata and weather."""
    joined_df = usage.joined_data(
        *decode_topics(spark, Dataset(spark, data_dir).topics, READING_FIELDS)
    )
    with own_schema(spark) as schema:
        return replace_named_table(
            joined_df, job.JOINED_DATA, create_scratch_dir(spark, "usage"), schema
        )


def usage_system_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the summary metrics: network utilization and mean weather."""
    status, _, weather = decode_topics(
        spark, Dataset(spark, data_dir).topics, READING_FIELDS
    )
    metrics_df = usage.system_utilization(status, weather)
    with own_schema(spark) as schema:
        return replace_named_table(
            metrics_df,
            job.SYSTEM_UTILIZATION,
            create_scratch_dir(spark, "usage"),
            schema,
        )


def responses_to_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw responses, run the usage report and return the hourly summary table."""
    landing_zones = Dataset(spark, data_dir).landings
    output = create_scratch_dir(spark, "chain")
    with own_schema(spark) as schema:
        return publish_and_report(spark, landing_zones, output, schema=schema)[
            job.HOURLY_USAGE_SUMMARY
        ]


def sql_result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the result of a SQL query for daily e-bike availability per station."""
    topics = Dataset(spark, data_dir).topics
    output = create_scratch_dir(spark, "sql")
    with own_schema(spark) as schema:
        return job.export_sql(
            spark, topics, EBIKE_SUPPLY_SQL, output, "ebike_supply", schema
        )
