"""Exports for downstream tools: lossless CSV, JSON Lines, catalog tables and JDBC databases."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickstand.sources import files

# RFC 4180 with whitespace preserved. Null is an empty field and an empty string is "".
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable on read, so cap the number of rows per file.
_CSV_ROWS_PER_FILE = 2_000_000

# Config key and default for the target file size of `write_sized_csv`.
CSV_FILE_BYTES_CONF = "spark.kickstand.csvFileBytes"
_DEFAULT_CSV_FILE_BYTES = 32 * 2**20

# Config key and default for the maximum row count of an uncompressed CSV export. The default is
# the spreadsheet row limit.
PLAIN_CSV_LIMIT_CONF = "spark.kickstand.plainCsvRows"
_DEFAULT_PLAIN_CSV_LIMIT = 2**20

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    df: DataFrame,
    path: str,
    compressed: bool = False,
    rows_per_file: int = _CSV_ROWS_PER_FILE,
) -> None:
    """Overwrite a CSV directory. Sort order is preserved when files are read in name order."""
    writer = df.write.mode("overwrite").options(
        **_CSV_DIALECT, **(_GZIP_OPTIONS if compressed else {})
    )
    writer.option("maxRecordsPerFile", rows_per_file).csv(path)


def write_sized_csv(df: DataFrame, path: str) -> None:
    """Like `write_csv`, but target a file size using an extra pass to compute the mean row size."""
    target_bytes = int(
        df.sparkSession.conf.get(CSV_FILE_BYTES_CONF, str(_DEFAULT_CSV_FILE_BYTES))
    )
    csv_line = F.concat_ws(",", *(F.col(name).cast("string") for name in df.columns))
    avg_row_bytes = df.agg(F.avg(F.octet_length(csv_line) + 1)).first()[0] or 1
    write_csv(
        df,
        path,
        rows_per_file=max(
            1, min(int(target_bytes / avg_row_bytes), _CSV_ROWS_PER_FILE)
        ),
    )


def copy_to_csv(table: DataFrame, path: str) -> None:
    """Export a persisted table with `write_csv`, gzipped above the `PLAIN_CSV_LIMIT_CONF` row limit."""
    row_limit = table.sparkSession.conf.get(
        PLAIN_CSV_LIMIT_CONF, str(_DEFAULT_PLAIN_CSV_LIMIT)
    )
    write_csv(table, path, compressed=table.count() > int(row_limit))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv` losslessly, failing on malformed records."""
    # Spark reads "" as null by default, so set nullValue to a sentinel that matches no real value.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(path, multiLine=True, nullValue=null_sentinel, mode="FAILFAST")


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite a JSON Lines directory, keeping null fields in the output."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)


def replace_named_table(
    df: DataFrame, name: str, output: str, schema: str | None = None
) -> DataFrame:
    """Create or overwrite a catalog table stored under <output>/tables and return it."""
    # The catalog would resolve a relative path against the warehouse directory.
    path = files.qualify_path(df.sparkSession, f"{output}/tables/{name}")
    qualified_name = f"{schema}.{name}" if schema else name
    df.write.saveAsTable(qualified_name, format="parquet", mode="overwrite", path=path)
    return df.sparkSession.table(qualified_name)


@dataclass(frozen=True)
class Database:
    """A JDBC sink limited to `connections` concurrent writers."""

    url: str = field(repr=False)
    connections: int = 8

    def replace_table(self, df: DataFrame, name: str) -> None:
        """Overwrite a table, writing from the executors."""
        properties = {"numPartitions": str(self.connections)}
        df.write.jdbc(self.url, name, mode="overwrite", properties=properties)
