"""Small synthetic corpora, reference implementations and read helpers for the tests."""

import random
import re
import string
import zlib
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kickstand.llm.tokenizer import word_bpe_path
from tests.plain import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "12 345 !!!",
    "It's İSTANBUL's ΟΔΟΣ, Straße and café, café ́alone",
    "no break em　wide\u0085next\u001cseparator",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "日本語の文章には空白がない。" * 40,
    "nul\x00 nul \x00 🚲🚲 👩‍👩‍👧",
    "x" * 5000,
    "again " * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "ids row size key digest batch shard label score start position range kept keep_id n_tokens "
    "n_replaced fingerprint found payload original component_id group _salt"
).split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate random words of one to four syllables; short words repeat far more often."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame of (doc_id, text, ...) plus all `CONFLICTING_COLUMNS`."""
    df = frame(spark, rows, f"doc_id bigint, text string{extra_schema}").repartition(
        3, "doc_id"
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


@cache
def tokenizer(path: str | None = None) -> Tokenizer:
    return Tokenizer.from_file(path or word_bpe_path())


def token_ids(text: str | None, path: str | None = None) -> list[int]:
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def stored_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for table in ("documents", "pages"):
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.register(table, pq.read_table(path))
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
