"""Operational analytics: truck visits, unmet demand, station inventory and rebalancing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.analytics.fleet import compute_bike_deltas
from kickstand.analytics.geography import assign_station_cells
from kickstand.feeds import grains
from kickstand.functions import clock
from kickstand.functions.measures import BIKES_COLUMN, DOCKS_COLUMN
from kickstand.operators.timeline import Timeline
from kickstand.sources.scratch import materialize

# Activity cannot be reliably inferred between reports farther apart than this.
MAX_GAP_SECONDS = 2 * clock.SECONDS_PER_HOUR

# Riders rarely move this many bikes, and this percentage of a station's slots, between two reports.
MIN_TRUCK_BIKES = 8
MIN_TRUCK_PERCENT = 30

# Reports older than this do not reliably reflect current inventory.
STALE_SECONDS = 3 * clock.SECONDS_PER_HOUR

_BIKES_PER_SLICE = 2_000


def detect_truck_visits(status: DataFrame) -> DataFrame:
    """Find inventory changes too large to attribute to riders and label each drop_off or pick_up."""
    visits = _compute_movements(status).filter("by_truck")
    return visits.select(
        "station_id",
        F.timestamp_seconds("previous.last_reported").alias("previous_report_at"),
        F.timestamp_seconds("last_reported").alias("noticed_at"),
        F.when(F.col("moved") > 0, "drop_off").otherwise("pick_up").alias("visit_type"),
        F.abs("moved").alias("bikes_moved"),
        F.col("previous")[BIKES_COLUMN].alias("bikes_before"),
        F.col(BIKES_COLUMN).alias("bikes_after"),
    )


def estimate_unmet_demand(status: DataFrame) -> DataFrame:
    """Estimate each station's missed pickups while empty and missed returns while full.

    Demand is assumed to match the rate observed at the same hour of day when the station can serve
    riders. Hours with no such availability contribute nothing, and trips that cancel out between
    two reports are not observed, so the estimates are lower bounds. Truck moves are excluded. A
    station that is not renting, or reports a negative count or neither bikes nor docks, is treated
    as out of service rather than empty or full.
    """
    movements = _compute_movements(status.fillna(1, "is_renting"), "is_renting")
    bikes, docks, renting = (
        F.col("previous")[name] for name in (BIKES_COLUMN, DOCKS_COLUMN, "is_renting")
    )
    in_service = (renting != 0) & _has_valid_counts(bikes, docks)
    gap_seconds = F.col("gap_seconds")
    rider_delta = F.when(in_service & ~F.col("by_truck"), F.col("moved"))
    hourly_totals = movements.groupBy(
        "station_id", clock.utc_hour("last_reported")
    ).agg(
        _sum_if((bikes > 0) & (rider_delta < 0), -rider_delta).alias("pickups"),
        _sum_if(in_service & (bikes == 0), gap_seconds).alias("empty_seconds"),
        _sum_if((docks > 0) & (rider_delta > 0), rider_delta).alias("returns"),
        _sum_if(in_service & (docks == 0), gap_seconds).alias("full_seconds"),
        _sum_if(in_service, gap_seconds).alias("seconds"),
        _sum_if(~in_service, gap_seconds).alias("out_of_service_seconds"),
    )

    def build_demand_aggs(trips_col: str, unavailable_col: str) -> list[Column]:
        rate = F.try_divide(trips_col, F.col("seconds") - F.col(unavailable_col))
        missed_trips = F.ifnull(F.sum(rate * F.col(unavailable_col)), F.lit(0.0))
        totals = [F.sum(name).alias(name) for name in (trips_col, unavailable_col)]
        return [*totals, missed_trips.alias(f"missed_{trips_col}")]

    return hourly_totals.groupBy("station_id").agg(
        *build_demand_aggs("pickups", "empty_seconds"),
        *build_demand_aggs("returns", "full_seconds"),
        F.sum("out_of_service_seconds").alias("out_of_service_seconds"),
    )


def _has_valid_counts(bikes: Column, docks: Column) -> Column:
    return (bikes >= 0) & (docks >= 0) & ((bikes > 0) | (docks > 0))


def _compute_movements(status: DataFrame, *extra_cols: str) -> DataFrame:
    """Return report deltas with the net bikes `moved` in (negative for out) and a `by_truck` flag.

    A bike delta only counts to the extent that free docks confirm it, which filters out sensor faults.
    """
    deltas = compute_bike_deltas(status, DOCKS_COLUMN, *extra_cols).filter(
        F.col("gap_seconds") <= MAX_GAP_SECONDS
    )
    bike_delta = F.col("change")
    docks_filled = F.col("previous")[DOCKS_COLUMN].cast("bigint") - F.col(DOCKS_COLUMN)
    confirmed_delta = (
        F.when((bike_delta > 0) & (docks_filled > 0), F.least(bike_delta, docks_filled))
        .when(
            (bike_delta < 0) & (docks_filled < 0), F.greatest(bike_delta, docks_filled)
        )
        .otherwise(0)
    )
    total_slots = F.col(BIKES_COLUMN).cast("bigint") + F.col(DOCKS_COLUMN)
    bikes_moved = F.abs("moved")
    by_truck = (bikes_moved >= MIN_TRUCK_BIKES) & (
        bikes_moved * 100 >= total_slots * MIN_TRUCK_PERCENT
    )
    return deltas.withColumn("moved", confirmed_delta).withColumn("by_truck", by_truck)


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))


def plan_rebalancing_moves(
    status: DataFrame, info: DataFrame, zones_per_degree: int = 50
) -> DataFrame:
    """Plan bike transfers that bring both the source and destination stations closer to half full.

    Transfers stay within a grid zone. Each zone's surpluses and deficits form two queues, largest
    first; the n-th surplus bike is matched to the n-th deficit slot until either queue is exhausted.
    This takes fewer moves than the zone has stations and avoids pairwise station comparisons.
    Stations with unreliable inventory are excluded; see `get_station_inventory`.
    """
    queues = materialize(
        _assign_queue_ranges(_compute_imbalances(status, info, zones_per_degree)),
        "queues",
    )
    entry = F.struct("queue_end", "station_id")
    # A new move starts at every station boundary in either queue.
    boundaries = queues.groupBy("zone", "queue_start").agg(
        F.max(F.when(F.col("gives"), entry)).alias("giver"),
        F.max(F.when(~F.col("gives"), entry)).alias("taker"),
    )
    boundaries = boundaries.withColumn(
        "slice", F.floor(F.col("queue_start") / _BIKES_PER_SLICE)
    )
    timeline = Timeline("zone", "queue_start", "slice")
    moves = boundaries
    for side in ("giver", "taker"):
        moves = timeline.with_running(moves, side, "max", side, outline=boundaries)
    bikes = F.least("giver.queue_end", "taker.queue_end") - F.col("queue_start")
    has_both_stations = F.col("giver").isNotNull() & F.col("taker").isNotNull()
    return moves.filter(has_both_stations & (bikes > 0)).select(
        "zone.*",
        F.col("giver.station_id").alias("from_station"),
        F.col("taker.station_id").alias("to_station"),
        bikes.alias("bikes"),
    )


def get_station_inventory(
    status: DataFrame, info: DataFrame, stale_seconds: int = STALE_SECONDS
) -> DataFrame:
    """Return each station's latest report with its age and capacity, ignoring future-dated reports.

    `doubt` holds the first failed quality check, if any: "stale", "out_of_service",
    "unknown_capacity" or "over_capacity" (bikes or free docks exceed the station's capacity).
    """
    now = grains.latest_arrival_time(status)
    current_status = grains.get_current_status(
        status, now, BIKES_COLUMN, DOCKS_COLUMN, "is_renting"
    )
    age = now - F.col("last_reported")
    capacity = F.col("capacity")
    in_service = (F.col("is_renting") == 1) & _has_valid_counts(
        F.col(BIKES_COLUMN), F.col(DOCKS_COLUMN)
    )
    quality_issue = (
        F.when(age > stale_seconds, "stale")
        .when(~F.ifnull(in_service, F.lit(False)), "out_of_service")
        .when(capacity.isNull() | (capacity <= 0), "unknown_capacity")
        .when(F.greatest(BIKES_COLUMN, DOCKS_COLUMN) > capacity, "over_capacity")
    )
    return current_status.join(
        grains.directory(info, "capacity"), "station_id", "left"
    ).select(
        "station_id",
        age.alias("age_seconds"),
        BIKES_COLUMN,
        DOCKS_COLUMN,
        capacity,
        quality_issue.alias("doubt"),
    )


def _compute_imbalances(
    status: DataFrame, info: DataFrame, zones_per_degree: int
) -> DataFrame:
    """Return valid stations that are `amount` bikes away from half full; `gives` marks a surplus."""
    valid_stations = get_station_inventory(status, info).filter(F.col("doubt").isNull())
    excess = F.col(BIKES_COLUMN).cast("bigint") - F.col(DOCKS_COLUMN)
    zone = F.struct(
        F.col("cell_lat").alias("zone_lat"), F.col("cell_lon").alias("zone_lon")
    )
    imbalances = valid_stations.join(
        assign_station_cells(info, zones_per_degree), "station_id"
    ).select(
        "station_id",
        zone.alias("zone"),
        (excess > 0).alias("gives"),
        F.floor(F.abs(excess) / 2).alias("amount"),
    )
    return imbalances.filter(F.col("amount") > 0)


def _assign_queue_ranges(imbalances: DataFrame) -> DataFrame:
    """Assign each station a range in its zone's surplus or deficit queue using a running sum.

    Ties are broken by a hash of the id, whose prefix also splits large zones into slices.
    """
    priority = (-F.col("amount")).alias("urgency")
    id_hash = F.md5("station_id")
    ranked = materialize(imbalances, "imbalances").withColumns(
        {
            "queue": F.struct("zone", "gives"),
            "rank": F.struct(priority, id_hash.alias("lot"), "station_id"),
            "slice": F.struct(priority, F.substring(id_hash, 1, 2).alias("lot")),
        }
    )
    running_totals = Timeline("queue", "rank", "slice").with_running(
        ranked, "queue_end", "sum", "amount"
    )
    queue_start = (F.col("queue_end") - F.col("amount")).alias("queue_start")
    return running_totals.select(
        "zone", "gives", "station_id", queue_start, "queue_end"
    )
