"""Data quality checks for the feeds: failures, schema drift, late data and inconsistencies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.feeds.decode import union_with_source
from kickstand.feeds.responses import (
    is_successful,
    with_station_list,
    with_weather_body,
)
from kickstand.functions import clock, strict_json, tagged_json
from kickstand.functions.measures import BIKES_COLUMN, DOCKS_COLUMN
from kickstand.operators import quantiles
from kickstand.operators.asof import asof_join_by_key
from kickstand.operators.latest import earliest, get_latest_records
from kickstand.operators.spreading import spread
from kickstand.operators.timeline import Timeline
from kickstand.sources.schemas import FEEDS
from kickstand.sources.scratch import materialize

# Maximum gap between messages for (status, info, weather). Station lists are sent far less often.
OUTAGE_THRESHOLDS_SECONDS = (
    2 * clock.SECONDS_PER_HOUR,
    3 * clock.SECONDS_PER_DAY,
    2 * clock.SECONDS_PER_HOUR,
)


def compute_join_loss(
    status: DataFrame, info: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count, per date, the readings a three-way join would drop and the rows it would produce."""
    readings = grains.with_status_date(
        status.filter(clock.is_valid_epoch("last_reported"))
    )
    station_days = readings.groupBy("station_id", "status_date").count()
    info_counts = info.groupBy("station_id").agg(F.count("*").alias("info_rows"))
    weather_counts = grains.parse_weather_times(weather).groupBy(
        F.col("weather_date").alias("status_date")
    )
    weather_counts = weather_counts.agg(F.count("*").alias("weather_rows"))

    def count_readings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    has_id = F.col("station_id").isNotNull()
    daily_counts = station_days.join(info_counts, "station_id", "left").groupBy(
        "status_date"
    )
    daily_counts = daily_counts.agg(
        F.sum("count").alias("readings"),
        count_readings_if(~has_id).alias("without_id"),
        count_readings_if(has_id & F.col("info_rows").isNull()).alias("without_info"),
        F.sum(F.col("count") * F.col("info_rows")).alias("pairs"),
    )
    audit = daily_counts.join(weather_counts, "status_date", "left").fillna(
        0, ["pairs", "weather_rows"]
    )
    return audit.withColumn("joined_rows", F.col("pairs") * F.col("weather_rows")).drop(
        "pairs"
    )


def find_unmatched_ids(status: DataFrame, info: DataFrame) -> DataFrame:
    """Find station ids that appear in `status` but not in `info`, which an inner join would drop.

    `likely_id` is the id in `info` that differs only in case, surrounding spaces or leading zeros,
    if there is exactly one.
    """
    known_ids = grains.drop_missing_station_ids(info).select("station_id").distinct()
    normalized_id = F.ltrim(F.lower(F.trim("station_id")), F.lit("0"))
    candidate_matches = known_ids.groupBy(normalized_id.alias("plain_id")).agg(
        F.when(F.count("*") == 1, F.min("station_id")).alias("likely_id")
    )
    status_ids = grains.drop_missing_station_ids(status).groupBy("station_id")
    status_ids = status_ids.agg(
        F.count("*").alias("readings"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    unmatched = status_ids.join(known_ids, "station_id", "left_anti").withColumn(
        "plain_id", normalized_id
    )
    return unmatched.join(candidate_matches, "plain_id", "left").drop("plain_id")


def count_corrections(status: DataFrame) -> DataFrame:
    """Count, per date, the resent reports and those whose final counts differ from the original.

    This measures how far a first-write-wins stream diverges from the last-write-wins tables.
    """
    count_cols = (BIKES_COLUMN, DOCKS_COLUMN)
    reports = grains.usable(status).groupBy(*grains.REPORT_KEY)
    reports = reports.agg(
        (F.min("msg_offset") < F.max("msg_offset")).alias("resent"),
        *(F.min_by(name, "msg_offset").alias(f"first_{name}") for name in count_cols),
        *(F.max_by(name, "msg_offset").alias(name) for name in count_cols),
    )
    same_bikes, same_docks = (
        F.col(name).eqNullSafe(F.col(f"first_{name}")) for name in count_cols
    )
    bike_change = F.abs(
        F.col(BIKES_COLUMN).cast("bigint") - F.col(f"first_{BIKES_COLUMN}")
    )
    by_date = grains.with_status_date(reports).groupBy("status_date")
    return by_date.agg(
        F.count("*").alias("reports"),
        F.count_if("resent").alias("resent"),
        F.count_if(~(same_bikes & same_docks)).alias("corrected"),
        F.max(bike_change).alias("max_bike_change"),
    )


def count_capacity_mismatches(status: DataFrame, info: DataFrame) -> DataFrame:
    """Count each station's reports whose counts do not sum to the capacity known as of report time."""
    count_cols = (
        BIKES_COLUMN,
        DOCKS_COLUMN,
        "num_bikes_disabled",
        "num_docks_disabled",
    )
    status_with_slots = status.withColumn(
        "slots", sum(F.col(name).cast("bigint") for name in count_cols)
    )
    arrival = F.unix_seconds("received_at")
    has_fraction = F.timestamp_seconds(arrival) < F.col("received_at")
    updates = grains.drop_missing_station_ids(info).withColumn(
        "known_from", arrival + has_fraction.cast("int")
    )
    updates = get_latest_records(
        updates,
        ["station_id", "known_from"],
        ["received_at", "msg_offset"],
        ["capacity"],
    )
    reports = grains.reports(status_with_slots, "slots")
    joined = asof_join_by_key(
        reports, "last_reported", updates, "known_from", "station_id", "capacity"
    )
    capacity_diff = F.col("slots") - F.col("capacity")
    return joined.groupBy("station_id").agg(
        F.count("*").alias("reports"),
        F.count(capacity_diff).alias("checked"),
        F.count_if(capacity_diff > 0).alias("over_capacity"),
        F.count_if(capacity_diff < 0).alias("under_capacity"),
        F.max(F.abs(capacity_diff)).alias("max_gap"),
    )


def profile_fields(status: DataFrame, info: DataFrame, weather: DataFrame) -> DataFrame:
    """Profile the top-level fields and JSON types in raw messages, with first and last seen times."""
    payload = F.col("value").cast("string")
    objects = union_with_source(status, info, weather).filter(
        strict_json.is_object(payload)
    )
    objects = objects.withColumn(
        "fields", tagged_json.parse(payload, "map<string,string>")
    )
    fields = objects.select(
        "source", "received_at", F.inline(_deduplicate_keys(F.col("fields")))
    )
    json_type = tagged_json.json_type(F.col("value")).alias("json_type")
    profile = fields.groupBy("source", "key", json_type).agg(
        F.count("*").alias("messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    field_name = tagged_json.as_string(F.col("key"))
    source = F.col("source")
    schema_checks = [
        F.when(source == feed.source, field_name.isin(feed.record.names))
        for feed in FEEDS
    ]
    annotated = profile.withColumns(
        {"key": field_name, "declared": F.coalesce(*schema_checks)}
    )
    return annotated.withColumnRenamed("key", "field_name")


def _deduplicate_keys(fields: Column) -> Column:
    """Return a parsed object's entries, keeping only the last occurrence of each key."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def compute_poll_health(
    status: DataFrame, info: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count polls, failures and delivered records per feed and hour from the HTTP responses."""
    hour = clock.hour_start(F.unix_seconds("fetched_at")).alias("hour_start")
    station_count = F.greatest(F.size("stations"), F.lit(0)).alias("records")
    observation_count = F.col("current").isNotNull().cast("int").alias("records")
    polls = union_with_source(
        with_station_list(status).select(hour, "http_status", station_count),
        with_station_list(info).select(hour, "http_status", station_count),
        with_weather_body(weather).select(hour, "http_status", observation_count),
    )
    return polls.groupBy("source", "hour_start").agg(
        F.count("*").alias("polls"),
        F.count_if(is_successful().isNull()).alias("no_answer"),
        F.count_if(~is_successful()).alias("http_errors"),
        F.count_if(is_successful() & (F.col("records") == 0)).alias("unusable"),
        F.count_if(is_successful() & (F.col("records") > 0)).alias("usable"),
        F.sum(F.when(is_successful(), F.col("records")).otherwise(0)).alias("records"),
    )


def detect_outages(
    status: DataFrame,
    info: DataFrame,
    weather: DataFrame,
    silences: tuple[int, int, int] = OUTAGE_THRESHOLDS_SECONDS,
) -> DataFrame:
    """Find periods in which a feed delivered no messages for longer than its threshold in `silences`.

    An ongoing outage has a null `ended_at` and is measured up to the latest arrival across all
    feeds. An outage cannot fit inside a time bucket as wide as the threshold, so only each bucket's
    first and last arrivals need to be sorted.
    """
    feeds = zip((status, info, weather), silences)
    arrival = F.unix_seconds("received_at").alias("arrival")
    arrivals = union_with_source(
        *(
            df.select(arrival, F.lit(threshold).alias("allowed"))
            for df, threshold in feeds
        )
    )
    buckets = arrivals.groupBy(
        "source", "allowed", F.floor(F.col("arrival") / F.col("allowed"))
    )
    buckets = buckets.agg(
        F.min("arrival").alias("first"), F.max("arrival").alias("last")
    )
    next_arrival = F.lead("first").over(Window.partitionBy("source").orderBy("first"))
    now = F.max("last").over(Window.partitionBy())
    gap_seconds = F.ifnull(next_arrival, now) - F.col("last")
    gaps = buckets.withColumns(
        {"ended_at": F.timestamp_seconds(next_arrival), "silent_seconds": gap_seconds}
    )
    return gaps.filter(F.col("silent_seconds") > F.col("allowed")).select(
        "source",
        F.timestamp_seconds("last").alias("started_at"),
        "ended_at",
        "silent_seconds",
    )


def compute_feed_lag(status: DataFrame) -> DataFrame:
    """Compute ingestion lag and counts of duplicate and out-of-order readings per arrival hour.

    Messages are shuffled once, by station and six-hour event time slice, and scanned in descending
    event time. A message is out of order if the scan has already seen a smaller offset, in the same
    slice or a later one. All metrics are derived from a histogram by hour and lag.
    """
    event_time = F.col("last_reported")
    offset = F.col("msg_offset")
    partition_cols = ["station_id", "slice"]
    lag = (F.unix_seconds("received_at") - event_time).alias("lag")
    time_slice = clock.floor_to_interval(event_time, 6 * clock.SECONDS_PER_HOUR).alias(
        "slice"
    )
    messages = grains.usable(status).select(*grains.REPORT_KEY, offset, lag, time_slice)
    deduplicated = spread(messages, *partition_cols).distinct()
    desc_window = Window.partitionBy(*partition_cols).orderBy(
        event_time.desc(), offset.desc()
    )
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    annotated = deduplicated.withColumns(
        {
            "repeats": F.lead(event_time).over(desc_window) == event_time,
            "least": F.min(offset).over(running_window),
        }
    )
    min_offsets = earliest(deduplicated, partition_cols, ["msg_offset"], ["msg_offset"])
    annotated = Timeline("station_id", "last_reported", "slice").with_earlier_slices(
        annotated, "least_later", "min", "msg_offset", min_offsets, backwards=True
    )
    histogram = annotated.groupBy(
        clock.hour_start(event_time + F.col("lag")).alias("hour_start"), "lag"
    ).agg(
        F.count("*").alias("frequency"),
        F.count_if("repeats").alias("repeated"),
        F.count_if(F.least("least", "least_later") < offset).alias("out_of_order"),
    )
    histogram = materialize(histogram, "arrivals").dropna(subset="hour_start")
    by_hour = quantiles.rank_histogram(histogram, ["hour_start"], "lag").groupBy(
        "hour_start"
    )
    return by_hour.agg(
        F.sum("frequency").alias("readings"),
        F.sum("repeated").alias("repeated"),
        F.sum("out_of_order").alias("out_of_order"),
        quantiles.percentile("lag", 50).alias("median_lag"),
        quantiles.percentile("lag", 95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    )


def classify_station_health(
    status: DataFrame, timeout_seconds: int = clock.SECONDS_PER_DAY
) -> DataFrame:
    """Classify each station as live, stale (repeating an old report) or gone (missing from the feed).

    The latest arrival is used as the current time, so the result does not depend on when the job runs.
    """
    reports = status.groupBy(*grains.REPORT_KEY).agg(
        F.max("received_at").alias("received_at")
    )
    reports = materialize(reports, "reports")
    now = grains.latest_arrival_time(reports)
    station_reports = grains.drop_missing_station_ids(reports)
    event_time = F.col("last_reported")
    is_valid_time = clock.is_valid_epoch(event_time) & (event_time <= now)
    last_activity = station_reports.groupBy("station_id").agg(
        F.unix_seconds(F.max("received_at")).alias("last_seen"),
        F.max(F.when(is_valid_time, event_time)).alias("last_reported"),
    )
    report_times = station_reports.filter(is_valid_time & (event_time > 0)).select(
        *grains.REPORT_KEY
    )
    pairs = grains.REPORT_TIMELINE.with_previous(
        grains.with_status_date(report_times), "last_reported"
    )
    longest_gap = F.max(event_time - F.col("previous.last_reported")).alias(
        "longest_gap_seconds"
    )
    health = (
        F.when(now - F.col("last_seen") > timeout_seconds, "gone")
        .when(now - event_time <= timeout_seconds, "live")
        .otherwise("stale")
    )
    return last_activity.join(
        pairs.groupBy("station_id").agg(longest_gap), "station_id", "left"
    ).select(
        *last_activity.columns,
        (now - event_time).alias("silent_seconds"),
        "longest_gap_seconds",
        health.alias("health"),
    )
