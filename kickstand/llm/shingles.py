"""Per-document word shingle sets, ordered by ascending document frequency.

Documents are partitioned into batches and shingles into shards. To look up document frequencies,
each batch sends each shard one request row of packed keys and receives one response row. This
avoids skew: even a shingle that occurs in every document adds only one key per batch to its shard.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kickstand.llm.arrays import (
    lengths_to_bounds,
    chain,
    distinct,
    from_binary,
    concat_ranges,
    row_sums,
    find_run_bounds,
    to_binary,
)
from kickstand.llm.tasks import (
    estimate_num_partitions,
    split_batches,
    ship_package,
    group_by_partition_id,
    select_clean_text,
)
from kickstand.llm.words import split_words

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "set_key": pa.binary(),
        "batch": pa.int64(),
        "group_key": pa.binary(),
        "n_shared": pa.int64(),
        "typicality": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)

# Document frequencies are bucketed on a log2 scale. Bucket 0 means a single document.
_BUCKETS_PER_DOUBLING = 4


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit `width`-word shingle hashes, and their bounds.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.repeat(words.bounds[1:], counts)
    shingles = hashes[starts]
    bounds = lengths_to_bounds(counts)
    for offset in range(1, width):
        shingles = chain(
            shingles,
            hashes.take(starts + offset, mode="clip") * (starts + offset < ends),
        )
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[find_run_bounds(shingles)] = is_first[bounds] = True
    return shingles[is_first[:-1]], lengths_to_bounds(is_first)[bounds]


def profile_documents(
    documents: DataFrame, width: int, percent: int, batch_bytes: int
) -> DataFrame:
    """Build per-document profiles for a prefix-filtered similarity join at threshold `percent`.

    Every row has `doc_id` and the shingle set `size`. All other columns are null if the ID is null
    or the set has too few shared shingles to match any other document. The remaining rows have a
    `set_key`, a hash of the set. The first row per `set_key` in each `batch` also has:

    - `shared`, `n_shared`: the packed shingles that occur in other documents, and their count.
    - `prefix`: the rarest shared shingles. Any matching set's prefix must contain one of them.
    - `group_key`: a hash of the set size and prefix.
    - `typicality`: a score that, within a near-duplicate cluster, is highest for the set with the
      most shingles common to the cluster and the fewest others.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = select_clean_text(documents)
    num_partitions = max(
        estimate_num_partitions(texts, batch_bytes),
        spark.sparkContext.defaultParallelism,
    )
    batch_id = F.pmod(F.xxhash64("doc_id", "text"), num_partitions)
    batches = group_by_partition_id(
        texts.withColumn("batch", batch_id), "batch", num_partitions
    )

    def build_requests(batch: pa.Table) -> pa.Table:
        return _build_frequency_requests(batch, width, num_partitions)

    def build_profiles(batch: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [*_profiles(batch, responses, width, num_partitions, percent)],
            _PROFILE_SCHEMA,
        )

    requests = batches.applyInArrow(
        build_requests, "batch int, shard long, keys binary, counts binary"
    )
    shards = group_by_partition_id(requests, "shard", num_partitions)
    responses = shards.applyInArrow(
        _compute_frequency_buckets, "batch int, shard int, steps binary"
    )
    return batches.cogroup(
        group_by_partition_id(responses, "batch", num_partitions)
    ).applyInArrow(build_profiles, from_arrow_schema(_PROFILE_SCHEMA))


def _shingle_documents(batch: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    parts = [
        compute_shingle_sets(chunk["text"], width)
        for chunk in split_batches(batch.to_batches())
    ]
    sizes = np.concatenate([np.diff(bounds) for _, bounds in parts])
    return np.concatenate([shingles for shingles, _ in parts]), lengths_to_bounds(sizes)


def _build_shard_keys(shingles: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack the shard ID and the low 32 bits of each shingle hash into a 64-bit key.

    Collisions only overestimate frequencies, so they cannot cause missed matches.
    """
    return (shingles >> 32) % np.uint64(num_shards) << 32 | shingles & 0xFFFFFFFF


def _build_frequency_requests(batch: pa.Table, width: int, num_shards: int) -> pa.Table:
    keys, counts = np.unique(
        _build_shard_keys(_shingle_documents(batch, width)[0], num_shards),
        return_counts=True,
    )
    bounds = find_run_bounds(keys >> 32)
    return pa.table(
        {
            "batch": pa.repeat(batch["batch"][0], len(bounds) - 1),
            "shard": (keys[bounds[:-1]] >> 32).view(np.int64),
            "keys": to_binary(keys.astype("<u4"), bounds),
            "counts": to_binary(np.minimum(counts, 255).astype(np.uint8), bounds),
        }
    )


def _compute_frequency_buckets(questions: pa.Table) -> pa.Table:
    keys, _ = from_binary(questions["keys"].combine_chunks())
    counts, bounds = from_binary(questions["counts"].combine_chunks())
    _, inverse = distinct(keys.view("<u4").astype(np.int64))
    buckets = (np.log2(np.bincount(inverse, counts)) * _BUCKETS_PER_DOUBLING).astype(
        np.uint8
    )
    packed_buckets = to_binary(buckets[inverse], bounds)
    return questions.select(["batch", "shard"]).append_column("steps", packed_buckets)


def _profiles(
    batch: pa.Table, responses: pa.Table, width: int, num_shards: int, percent: int
) -> Iterator[dict]:
    batch = batch.sort_by("doc_id")
    shingles, bounds = _shingle_documents(batch, width)
    # Responses align with the batch's sorted keys, regardless of its row order.
    packed_buckets = (
        responses.sort_by("shard")["steps"].to_pylist() if len(responses) else []
    )
    buckets = np.frombuffer(b"".join(packed_buckets), np.uint8)[
        distinct(_build_shard_keys(shingles, num_shards))[1]
    ]
    shared_counts = row_sums((buckets > 0).astype(np.int64), bounds).tolist()
    batch_id, seen = batch["batch"][0].as_py(), set()
    for doc_id, n_shared, (start, end) in zip(
        batch["doc_id"].to_pylist(), shared_counts, pairwise(bounds.tolist())
    ):
        profile = {"doc_id": doc_id, "size": end - start}
        min_overlap = -(-percent * (end - start) // 100)
        if doc_id is not None and 0 < min_overlap <= n_shared:
            doc_shingles = shingles[start:end].view(np.int64)
            profile["set_key"] = xxhash.xxh3_128_digest(doc_shingles)
            if profile["set_key"] not in seen:
                seen.add(profile["set_key"])
                profile |= {
                    "batch": batch_id,
                    **_profile_shingle_set(
                        doc_shingles, buckets[start:end], min_overlap
                    ),
                }
        yield profile


def _profile_shingle_set(
    shingles: np.ndarray, buckets: np.ndarray, min_overlap: int
) -> dict:
    shared = shingles[buckets > 0]
    frequency_order = np.argsort(buckets[buckets > 0], kind="stable")
    prefix = shared[frequency_order[: len(shared) - min_overlap + 1]]
    is_typical = buckets > np.median(buckets) - _BUCKETS_PER_DOUBLING
    return {
        "group_key": xxhash.xxh3_128_digest(np.append(prefix, len(shingles))),
        "n_shared": len(shared),
        "typicality": 2 * int(is_typical.sum()) - len(shingles),
        "prefix": prefix,
        "shared": shared.tobytes(),
    }
