"""Jobs that export the feeds as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.feeds.decode import message_text, union_with_source
from kickstand.sources.handover import read_csv, replace_named_table, write_sized_csv
from kickstand.sources.schemas import INFO
from kickstand.sources.topics import Topics


def export_raw_feeds(spark: SparkSession, topics: Topics, output: str) -> DataFrame:
    """Overwrite <output>/raw_messages with each raw message and its source, then read it back."""
    messages = union_with_source(*(topic.read(spark) for topic in topics))
    export_df = messages.select(
        F.nullif(message_text(), F.lit("")).alias("message"), "source"
    )
    path = f"{output}/raw_messages"
    write_sized_csv(export_df, path)
    return read_csv(spark, path, export_df.schema)


def export_station_table(
    info: DataFrame,
    output: str,
    table: str = "station_records",
    schema: str | None = None,
) -> DataFrame:
    """Write the station records as CSV, then overwrite the named table from that CSV."""
    records = info.select("msg_offset", *INFO.record.names)
    path = f"{output}/csv/station_records"
    write_sized_csv(records, path)
    csv_df = read_csv(info.sparkSession, path, records.schema)
    return replace_named_table(csv_df, table, output, schema)
