"""Access to a directory that stores the three feeds as archives, topics and raw responses."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kickstand.sources.schemas import INFO, STATUS, WEATHER
from kickstand.sources.topics import FolderTopic, Topics


class LandingZones(NamedTuple):
    """Landing directories for the raw HTTP responses of the three feeds."""

    status: str
    info: str
    weather: str


@dataclass(frozen=True)
class Dataset:
    """A directory of tables named <feed>_<form>.parquet, each a Parquet file or directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @property
    def status_archive(self) -> DataFrame:
        return self._read("status_archive", STATUS.archive)

    @property
    def info_archive(self) -> DataFrame:
        return self._read("info_archive", INFO.archive)

    @property
    def weather_archive(self) -> DataFrame:
        return self._read("weather_archive", WEATHER.archive)

    @property
    def archives(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.status_archive, self.info_archive, self.weather_archive

    @property
    def status_responses(self) -> DataFrame:
        return self._read("status_responses", STATUS.response)

    @property
    def info_responses(self) -> DataFrame:
        return self._read("info_responses", INFO.response)

    @property
    def weather_responses(self) -> DataFrame:
        return self._read("weather_responses", WEATHER.response)

    @property
    def landings(self) -> LandingZones:
        return LandingZones(
            *(self.path(f"{feed}_responses") for feed in LandingZones._fields)
        )

    @property
    def topics(self) -> Topics:
        return Topics(
            *(FolderTopic(self.path(f"{feed}_topic")) for feed in Topics._fields)
        )
