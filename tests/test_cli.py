"""Test that each CLI subcommand runs its job and writes to the output directory."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from kickstand.cli import COMMANDS, main
from kickstand.forecasting.examples import DAILY_FEATURES
from kickstand.forecasting.model import Forecaster, build_random_forest

# One expected output subdirectory per subcommand.
COMMAND_OUTPUTS = {
    "publish": "topic",
    "responses-to-usage": "csv/hourly_usage_summary",
    "export-stations": "tables/station_records",
    "forecast": "run_metadata",
    "trend": "daily_trend",
    "score": "station_forecasts",
    "tune": "model",
    "train-next-hour": "next_hour_model",
    "score-next-hour": "coming_hour",
    "rebuild": "station_sketches",
    "load-history": "status_history",
    "merge-history": "removable_files",
    "expire-history": "removable_files",
    "merge-reports": "status_reports",
    "upsert-directory": "station_directory",
    "refresh-daily": "daily_utilization",
    "stream-export": "raw_archive",
    "stream-ingest": "readings",
    "stream-first-arrivals": "first_arrivals",
    "stream-latest": "latest_status",
    "stream-hourly": "hourly_usage",
    "stream-closed-hours": "closed_hours",
    "stream-sliding": "sliding_utilization",
    "stream-sessions": "last_sessions",
    "stream-enrich": "enriched_status",
    "stream-weather-join": "status_weather",
    "stream-alerts": "alerts",
    "stream-score": "scored_status",
    "stream-refresh": "model_checks",
}
COMMANDS_TESTED_ELSEWHERE = {"usage", "export", "validate", "sql", "query"}


def build_required_options(command, data_dir, model_path, output):
    archive_feed = (
        "info" if command in ("export-stations", "upsert-directory") else "status"
    )
    feeds = ("status", "info", "weather")
    option_values = {
        **{feed: [f"{data_dir}/{feed}_topic.parquet"] for feed in feeds},
        "landings": [f"{data_dir}/{feed}_responses.parquet" for feed in feeds],
        "archive": [f"{data_dir}/{archive_feed}_archive.parquet"],
        "feed": ["weather"],
        "responses": [f"{data_dir}/weather_responses.parquet"],
        "topic": [f"{output}/topic"],
        "data": [data_dir],
        "model": [model_path],
        "output": [str(output)],
    }
    option_names = [
        name
        for name in inspect.signature(COMMANDS[command]).parameters
        if name in option_values
    ]
    return [arg for name in option_names for arg in (f"--{name}", *option_values[name])]


@pytest.fixture(scope="module")
def runs(spark, side_by_side, one_day, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("commands")
    model_path = str(base_dir / "saved-model")
    train_df = spark.range(1).select(
        "id", *(F.lit(1).alias(name) for name in DAILY_FEATURES)
    )
    Forecaster.fit(train_df, DAILY_FEATURES, "id", build_random_forest()).save(
        model_path
    )

    def run_command(command):
        main(
            [
                command,
                *build_required_options(
                    command, one_day, model_path, base_dir / command
                ),
            ],
            spark,
        )
        return base_dir / command

    with ThreadPoolExecutor(6) as pool:
        return {
            command: pool.submit(run_command, command) for command in COMMAND_OUTPUTS
        }


@pytest.mark.parametrize("command", COMMAND_OUTPUTS)
def test_subcommand_writes_output(runs, command):
    assert any((runs[command].result() / COMMAND_OUTPUTS[command]).rglob("part-*"))


def test_all_subcommands_are_covered():
    assert set(COMMANDS) == set(COMMAND_OUTPUTS) | COMMANDS_TESTED_ELSEWHERE


def test_missing_option_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["stream-latest", "--status=somewhere"])
    assert "required: --output" in capsys.readouterr().err
