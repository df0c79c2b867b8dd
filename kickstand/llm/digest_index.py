"""Exact deduplication against a persistent digest index, using only built-in Spark functions."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm.joins import salted_join
from kickstand.llm.tasks import select_clean_text
from kickstand.session import get_shuffle_partitions
from kickstand.sources import files
from kickstand.sources.scratch import freed_afterwards, materialize

_ASCII_WHITESPACE = " \t\n\v\f\r"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of a text with all ASCII whitespace removed."""
    # Six `replace` passes are much cheaper than a single regex or `translate`.
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), _ASCII_WHITESPACE, text
    )
    return F.unhex(F.sha2(normalized, 256))


def digest_documents(documents: DataFrame) -> DataFrame:
    """Materialize each document's `doc_id`, `digest` and `n_chars`; later steps don't need the text.

    Null text is treated as empty, so it matches any whitespace-only text. Rows with the same id
    and digest are deduplicated.
    """
    digests = select_clean_text(documents).groupBy(
        "doc_id", text_digest(F.col("text")).alias("digest")
    )
    return materialize(digests.agg(F.max(F.length("text")).alias("n_chars")), "digests")


class DigestIndex:
    """Persistent index mapping each distinct text's `digest` to its canonical document, `keep_id`.

    Files are bucketed and sorted by digest, so joins shuffle only the new data regardless of index
    size. The index is a plain directory and needs no permanent catalog entry. Concurrent writers
    are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """Open or create the index. `buckets` applies only on creation; aim for 1 GB per bucket."""
        self.spark = spark
        existing_dirs = files.glob_names(spark, f"{path}/buckets-*")
        requested_buckets = buckets or get_shuffle_partitions(spark)
        self.buckets = (
            int(existing_dirs[0].removeprefix("buckets-"))
            if existing_dirs
            else requested_buckets
        )
        self.folder = files.qualify_path(spark, f"{path}/buckets-{self.buckets}")
        files.make_dirs(spark, self.folder)

    def read(self) -> DataFrame:
        """Return the current index entries."""
        with self._as_table() as table_name:
            return self.spark.table(table_name)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return a batch's new entries, keeping the longest text per digest, then the lowest id.

        A document with a null id is kept only if none of its duplicates in the batch has an id.
        """
        sort_key = F.struct(F.isnull("doc_id"), -F.col("n_chars"), "doc_id")
        canonical = digests.groupBy("digest").agg(
            F.min(sort_key)["doc_id"].alias("keep_id")
        )
        # Materialize first, or Catalyst may push the join below the aggregation and send all
        # duplicates of a text to a single task.
        return materialize(canonical, "best").join(
            self.read().hint("merge"), "digest", "left_anti"
        )

    def add(self, digests: DataFrame) -> None:
        """Append a batch's new digests. Existing entries take precedence, so this is idempotent."""
        with freed_afterwards(self.spark), self._as_table() as table_name:
            writer = self.unseen(digests).write.format("parquet").mode("append")
            writer.bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(
                table_name
            )

    def decide(self, digests: DataFrame) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for indexed documents.

        `group_size` counts only rows in `digests`, while `keep_id` may come from an earlier batch.
        """
        groups = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
        repartitioned = groups.repartition(self.buckets, "digest")
        groups = repartitioned.join(self.read().hint("merge"), "digest")
        return salted_join(digests, groups, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register an external table, as Spark reads bucket specs only from a catalog."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def deduplicate(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch of documents to the index and flag which to keep; see `DigestIndex.decide`.

    Full texts are compared, with null treated as empty. Duplicate rows count as one document, ties
    go to the lowest id, and other columns are ignored. Empty input returns no rows and leaves the
    index unchanged.
    """
    digests = digest_documents(documents)
    index.add(digests)
    return index.decide(digests)
