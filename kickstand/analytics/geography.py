"""Geospatial analytics for the station network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.functions import geo
from kickstand.functions.measures import BIKES_COLUMN, DOCKS_COLUMN, utilization
from kickstand.operators import components, proximity
from kickstand.operators.lookup import LookupTable
from kickstand.sources.scratch import materialize


def assign_station_cells(info: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return the grid cell (cell_lat, cell_lon) of each station with valid coordinates."""
    return grains.get_geolocated_stations(info).select(
        "station_id",
        geo.grid_cell_index("lat", cells_per_degree).alias("cell_lat"),
        geo.grid_cell_index("lon", cells_per_degree).alias("cell_lon"),
    )


def compute_cell_utilization(
    status: DataFrame, info: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Compute bikes, docks and utilization per date and grid cell from each station's last reading."""
    cells = assign_station_cells(info, cells_per_degree)
    station_days = (
        grains.station_days(status)
        .dropna(subset=[BIKES_COLUMN, DOCKS_COLUMN])
        .join(cells, "station_id")
    )
    cell_totals = station_days.groupBy("status_date", "cell_lat", "cell_lon").agg(
        F.count("*").alias("stations"),
        F.sum(BIKES_COLUMN).alias("bikes"),
        F.sum(DOCKS_COLUMN).alias("docks"),
    )
    return cell_totals.withColumn("utilization_rate", utilization("bikes", "docks"))


def find_nearest_with_bikes(
    status: DataFrame, info: DataFrame, top_n: int = 3, radius_m: int = 1_000
) -> DataFrame:
    """Find each station's `top_n` nearest neighbors within `radius_m` that currently have bikes to rent."""
    stations = grains.get_geolocated_stations(info).select(
        "station_id", geo.point().alias("point")
    )
    latest_status = grains.get_latest_status(
        grains.usable(status), BIKES_COLUMN, "is_renting"
    )
    available_stations = latest_status.filter(
        (F.col("is_renting") == 1) & (F.col(BIKES_COLUMN) > 0)
    )
    origins = stations.withColumnsRenamed(
        {"station_id": "seeker", "point": "from_point"}
    )
    targets = stations.join(available_stations, "station_id").select(
        F.col("station_id").alias("target"),
        F.col("point").alias("to_point"),
        F.col(BIKES_COLUMN).alias("neighbor_bikes"),
    )
    return proximity.find_nearest_neighbours(origins, targets, top_n, radius_m).select(
        F.col("seeker").alias("station_id"),
        "place",
        F.col("target").alias("neighbor_id"),
        "distance_m",
        "neighbor_bikes",
    )


def find_walkable_neighborhoods(info: DataFrame, walk_m: float = 500) -> DataFrame:
    """Group stations into connected components, linking those within `walk_m` meters of each other.

    Stations in the same grid cell are connected by construction, so the graph only needs cells as nodes.
    """
    grid = proximity.Grid(walk_m)
    if grid.cell_edge_m * 2**components.AXIS_BITS <= 2 * geo.EARTH_RADIUS_M:
        raise ValueError(
            f"A walk of {walk_m} m needs more cells than can be numbered; try 11 m."
        )
    stations = grains.get_geolocated_stations(info, "capacity").withColumn(
        "point", geo.point()
    )
    stations = materialize(
        stations.select("station_id", "capacity", "point"), "stations"
    )
    edges = proximity.find_linked_cells(grid, stations, "station_id")
    edges = edges.select(
        *(components.node_id(F.col(name)).alias(name) for name in edges.columns)
    )
    labeled_stations = stations.withColumn(
        "island", components.node_id(grid.cell("point"))
    )
    labeled_stations = components.assign_component_ids(
        labeled_stations, "island", edges
    )
    component_stats = labeled_stations.groupBy("island").agg(
        F.min("station_id").alias("neighborhood_id"),
        F.count("*").alias("stations"),
        F.sum(F.ifnull("capacity", F.lit(0))).alias("total_capacity"),
    )
    enriched = LookupTable(component_stats, "island").join(labeled_stations)
    return enriched.select(
        "station_id", "neighborhood_id", "stations", "total_capacity"
    )
