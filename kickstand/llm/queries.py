"""Named queries, each applying one operator to a full table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm.captures import assemble_captures, read_records
from kickstand.llm.chunk_reuse import compute_round_trip_digests
from kickstand.llm.digest_index import DigestIndex, digest_documents
from kickstand.llm.joins import salted_join
from kickstand.llm.kneser_ney import train_kneser_ney
from kickstand.llm.language_id import identify_languages, train_language_model
from kickstand.llm.packing import pack_documents
from kickstand.llm.prefix_join import PrefixJoin
from kickstand.llm.pseudonyms import pseudonymize
from kickstand.llm.settings import get_pseudonym_key
from kickstand.llm.tables import read_documents, read_pages
from kickstand.llm.token_shards import read_shards, write_shards
from kickstand.llm.tokenizer import SharedTokenizer, word_bpe_path
from kickstand.llm.warc_writer import write_archives
from kickstand.sources.scratch import materialize, create_scratch_dir

# DuckDB reference queries for the parts of the results that SQL can express. They expect views
# named after the tables. The first query also requires a crc32(text) function.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
  SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
         unnest(list_append(regexp_extract_all(
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+'), ' end')) AS token
  FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

PAYLOAD_RECORDS_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
         sha256(coalesce(html, '')) AS payload_digest,
         CASE WHEN payload_bytes >= 100
              THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS original
  FROM pages
)
"""

DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       keep_id = doc_id AS kept,
       text_sha256
FROM (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on a 90% split; the rest are `held_out`."""
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(10) == 0
    model = train_kneser_ney(
        documents.filter(~held_out), create_scratch_dir(spark, "ngrams")
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict document languages with a model trained on a 75% split; the rest are `held_out`."""
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in each document and report the number and types of replacements."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize(documents, get_pseudonym_key(spark))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_documents(spark, data_dir), word_bpe_path(), end_id=2)
    return _with_checksum(pieces)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document, reusing shared chunks, decode it and return digests of both results."""
    tokenizer = SharedTokenizer(spark, word_bpe_path())
    return compute_round_trip_digests(read_documents(spark, data_dir), tokenizer)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and report how each payload is stored."""
    archive_dir = create_scratch_dir(spark, "archives")
    write_archives(read_pages(spark, data_dir), archive_dir)
    records = materialize(
        read_records(spark, archive_dir, with_payloads=False), "records"
    )
    page_id = F.get("metadata", 0)["fields"]["page-id"].cast("bigint")
    pages = assemble_captures(records).select(
        page_id.alias("page_id"),
        "response.payload_bytes",
        F.col("response.payload_sha256").alias("payload_digest"),
        "response.record_type",
        "response.original_id",
        "capture_id",
    )
    pages = materialize(pages, "captures")
    originals = pages.select(
        F.col("capture_id").alias("original_id"), F.col("page_id").alias("refers_to")
    )
    return salted_join(pages, originals, "original_id", "left").drop(
        "original_id", "capture_id"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate documents, ignoring whitespace, and select one to keep per group.

    The table is loaded into a new index in two batches, the second deduplicated against the first.
    Earlier batches take precedence, so longer-than-average texts load first to keep the longest copy.
    """
    digests = digest_documents(read_documents(spark, data_dir))
    index = DigestIndex(spark, create_scratch_dir(spark, "index"))
    is_long = F.col("n_chars") > (digests.agg(F.avg("n_chars")).first()[0] or 0)
    index.add(digests.filter(is_long))
    index.add(digests.filter(~is_long))
    return index.decide(digests)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, read them back and return each document's location and checksum."""
    shard_dir = create_scratch_dir(spark, "shards")
    write_shards(read_documents(spark, data_dir), shard_dir, word_bpe_path(), end_id=1)
    return _with_checksum(read_shards(spark, shard_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents that share at least 90% of their 3-word shingles."""
    return PrefixJoin(read_documents(spark, data_dir), width=3, percent=90).components()


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold by hashing `doc_id`. Null IDs go to fold 0."""
    return F.ifnull(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds, F.lit(0)
    )
