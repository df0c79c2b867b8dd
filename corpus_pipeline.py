"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the
last preserve their input columns, including extra ones. Empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm.digest_index import DigestIndex, deduplicate
from kickstand.llm.language_id import train_language_model
from kickstand.llm.packing import pack_documents
from kickstand.llm.prefix_join import PrefixJoin
from kickstand.llm.pseudonyms import pseudonymize
from kickstand.llm.settings import get_pseudonym_key
from kickstand.llm.tables import read_documents
from kickstand.llm.tasks import set_default_arrow_batch_size
from kickstand.llm.tokenizer import word_bpe_path
from kickstand.operators.lookup import LookupTable
from kickstand.sources import files
from kickstand.sources.scratch import create_scratch_dir

MIN_LANGUAGE_FRACTION = 0.5
EOS_TOKEN_ID = 2


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half their words.

    The model is trained on rows with a `lang` label and scores every row on its text alone. If
    no rows are labeled, only texts without letters are dropped.
    """
    set_default_arrow_batch_size(spark)
    prediction = train_language_model(docs).predict(F.col("text"))
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_FRACTION)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id.

    Null text is treated as empty. Duplicate rows are kept once, and rows with a null id are dropped.
    """
    dedup_results = deduplicate(
        docs, DigestIndex(spark, create_scratch_dir(spark, "index"))
    )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    retained_rows = rows.join(
        dedup_results.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    return retained_rows.dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each connected component.

    Documents match at a Jaccard similarity of at least 80% on five-word shingles. Rows with no
    words or a null id never match and are kept. Rows that share an id are kept or dropped together.
    """
    set_default_arrow_batch_size(spark)
    components = PrefixJoin(docs, width=5, percent=80).components()
    duplicates = components.filter(F.col("component_id") != F.col("doc_id"))
    duplicates = LookupTable(duplicates.select("doc_id", "component_id"), "doc_id")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    return (
        duplicates.join(rows, "left", stored=True)
        .filter(F.isnull("component_id"))
        .select("row.*")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in `text` and update `n_chars`, preserving all rows and null texts."""
    rows = pseudonymize(
        docs.select("text", F.struct("*").alias("row")), get_pseudonym_key(spark)
    )
    length = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated = F.col("row").withField("text", F.col("text")).withField("n_chars", length)
    return rows.select(updated.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments of 4,096-token sequences; see `pack_documents`."""
    set_default_arrow_batch_size(spark)
    return pack_documents(docs, word_bpe_path(), EOS_TOKEN_ID)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each as Parquet under its stage name.

    Pass the `output` directory of an interrupted run to resume it, skipping completed stages.
    Without `output`, the tables are stored under spark.checkpoint.dir until the application ends.
    """
    output = output or create_scratch_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not files.exists(spark, f"{output}/{name}"):
            staging_path = f"{output}/_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.rename(spark, staging_path, f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
