"""Full-refresh jobs for tables derived from the history."""

from pyspark.sql import DataFrame

from kickstand.analytics import estimates, series, stations
from kickstand.sources.scratch import freed_afterwards
from kickstand.sources.table import Table


def rebuild_station_days(
    status: DataFrame, info: DataFrame, weather: DataFrame, output: str
) -> DataFrame:
    """Overwrite the daily fact table, partitioned by date."""
    with freed_afterwards(status.sparkSession):
        facts = stations.build_station_day_facts(status, info, weather)
        return _overwrite_table(facts, f"{output}/station_days", "status_date")


def rebuild_compact_history(status: DataFrame, output: str) -> DataFrame:
    """Overwrite the compact history table, which stores only each station's state changes."""
    return _overwrite_table(
        series.compact_state_changes(status), f"{output}/status_changes"
    )


def rebuild_station_sketches(status: DataFrame, output: str) -> DataFrame:
    """Overwrite the daily sketches `estimates` uses to count distinct stations in a date range."""
    return _overwrite_table(
        estimates.build_daily_station_sketches(status), f"{output}/station_sketches"
    )


def _overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    table = Table(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    return table.read()
