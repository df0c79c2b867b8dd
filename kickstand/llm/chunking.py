"""Split texts into content-defined chunks and stitch chunk encodings into exact full encodings."""

import re
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kickstand.llm.arrays import lengths_to_bounds, mix64, to_binary
from kickstand.llm.tokenizer import Encoder

_HASH_WINDOW_SIZE = 32
_GEAR_TABLE = mix64(np.arange(2**16)).astype(np.uint32)

_INITIAL_MARGIN = 24
_WORD_END_PATTERN = r"\S(?=[ \t-\r])"
_FIRST_WORD_END_RE = re.compile(_WORD_END_PATTERN)
_LAST_WORD_END_RE = re.compile(f".*{_WORD_END_PATTERN}", re.DOTALL)


class Chunk(NamedTuple):
    """A text span in code points, with its token ids (as bytes) when encoded in isolation."""

    start: int
    end: int
    ids: bytes


class StitchedEncoding(NamedTuple):
    """A text's token ids as bytes, and the number of those bytes reused from chunks."""

    ids: bytes
    reused: int


def find_chunk_spans(
    texts: Sequence[str], mean_size: int
) -> Iterator[tuple[int, int, int]]:
    """Return (row, start, end) for each chunk. Chunks average about `mean_size` code points.

    A chunk ends where the gear hash of the last `_HASH_WINDOW_SIZE` code points is below a
    threshold, so a repeated passage gets the same boundaries regardless of the preceding text.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    hashes = _GEAR_TABLE.take(code_points & 0xFFFF)
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    text_bounds = lengths_to_bounds([len(text) for text in texts])
    cuts = np.flatnonzero(hashes < 2**32 // mean_size)
    cuts = cuts[
        cuts - text_bounds[np.searchsorted(text_bounds, cuts, "right") - 1]
        >= _HASH_WINDOW_SIZE
    ]
    cuts = cuts[np.diff(cuts, prepend=0) >= _HASH_WINDOW_SIZE]
    chunk_bounds = np.union1d(text_bounds, cuts)
    rows = np.searchsorted(text_bounds, chunk_bounds[:-1], "right") - 1
    starts = chunk_bounds[:-1] - text_bounds[rows]
    ends = chunk_bounds[1:] - text_bounds[rows]
    return zip(rows.tolist(), starts.tolist(), ends.tolist())


def stitch_encodings(
    encoder: Encoder, texts: Sequence[str], chunks: Sequence[Sequence[Chunk]]
) -> list[StitchedEncoding]:
    """Build each text's exact encoding, reusing its pre-encoded chunks, which must be in order.

    A chunk boundary may split a word, so ids near it can be wrong. Only the chunk's core, from one
    word end to another, is reused; the text between cores is re-encoded across the boundaries.
    The new ids must match each chunk's ids where they overlap. On a mismatch, the text is retried
    with wider margins, eventually falling back to encoding it with no reuse.
    """
    results: dict[int, StitchedEncoding | None] = dict.fromkeys(range(len(texts)))
    margin = _INITIAL_MARGIN
    while pending := [row for row, result in results.items() if result is None]:
        plans = [_plan_segments(texts[row], chunks[row], margin) for row in pending]
        segments = pa.array(
            [segment for _, segments in plans for segment in segments], pa.string()
        )
        encoded = iter(to_binary(*encoder.encode(segments)).to_pylist())
        for row, (reusable_chunks, segments) in zip(pending, plans):
            results[row] = _splice_segments(
                reusable_chunks,
                [*islice(encoded, len(segments))],
                encoder.dtype.itemsize,
            )
        margin *= 4
    return list(results.values())


def _plan_segments(
    text: str, chunks: Sequence[Chunk], margin: int
) -> tuple[list[Chunk], list[str]]:
    """Return chunks with a reusable core and the segments to encode: gap, head, tail, ..., gap."""
    reusable_chunks, segments, cursor = [], [], 0
    for chunk in chunks:
        first_match = _FIRST_WORD_END_RE.search(
            text, chunk.start + margin, chunk.end - margin
        )
        last_match = first_match and _LAST_WORD_END_RE.match(
            text, first_match.end(), chunk.end - margin
        )
        if last_match:
            core_start = first_match.end()
            core_end = last_match.end()
            segments += [
                text[cursor:core_start],
                text[chunk.start : core_start],
                text[core_end : chunk.end],
            ]
            reusable_chunks.append(chunk)
            cursor = core_end
    return reusable_chunks, [*segments, text[cursor:]]


def _splice_segments(
    chunks: list[Chunk], encoded: list[bytes], bytes_per_id: int
) -> StitchedEncoding | None:
    gaps = encoded[0::3]
    heads = encoded[1::3]
    tails = encoded[2::3]
    parts = gaps[:1]
    for chunk, head, tail, (prev_gap, next_gap) in zip(
        chunks, heads, tails, pairwise(gaps)
    ):
        overlaps_match = (
            len(head) + len(tail) <= len(chunk.ids)
            and chunk.ids.startswith(head)
            and chunk.ids.endswith(tail)
            and prev_gap.endswith(head[-bytes_per_id:])
            and next_gap.startswith(tail[:bytes_per_id])
        )
        if not overlaps_match:
            return None
        parts += [chunk.ids[len(head) : len(chunk.ids) - len(tail)], next_gap]
    return StitchedEncoding(b"".join(parts), sum(map(len, parts[1::2])))
