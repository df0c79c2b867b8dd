"""An exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

A set's prefix consists of its rarest shingles, and sufficiently similar sets have overlapping
prefixes. Documents with the same prefix and size pass or fail every filter together, so they are
collapsed into a group. Filters are applied to pairs of groups, and only the remaining candidates
are expanded and their members verified. This is the GroupJoin algorithm of P. Bouros, S. Ge and
N. Mamoulis (2012).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.arrays import lengths_to_bounds, distinct, bounds_to_row_indices
from kickstand.llm.components import connected_components
from kickstand.llm.joins import salted_join
from kickstand.llm.shingles import profile_documents
from kickstand.operators.lookup import LookupTable
from kickstand.sources.scratch import materialize

# Members are verified one block pair at a time. These limits bound block size, and so task memory.
_BLOCK_SETS = 256
_SHINGLES_PER_BLOCK = 2**16

_LINKS_SCHEMA = "one long, other long, jaccard double, set_key binary"
_SET_SUMMARY_COLUMNS = ("size", "n_shared", "prefix")


class PrefixJoin:
    """Links documents whose `width`-word shingle sets have Jaccard similarity of `percent` or more.

    Documents with identical sets form an equivalence class, identified by its lowest doc_id. Text
    that is null or has no words has an empty set and is never linked, even to its duplicates. Rows
    with a null id are never linked either. Rows with a duplicate id each produce an output row and
    are treated as linked if both are eligible for matching. Other columns are ignored, and empty
    input produces empty output. Texts are processed in full, `batch_bytes` per task; a task needs
    about 15 times that in memory.
    """

    def __init__(
        self,
        documents_df: DataFrame,
        width: int = 5,
        percent: int = 80,
        batch_bytes: int = 8 * 2**20,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity is 1 to 100 percent."
            )
        self._percent = percent
        profiles_df = profile_documents(documents_df, width, percent, batch_bytes)
        self._profiles = materialize(profiles_df, "profiles")
        self._described = self._profiles.filter(F.col("batch").isNotNull())
        sets_df = self._described.groupBy("set_key").agg(
            F.min("doc_id").alias("node"),
            F.min("batch").alias("batch"),
            *_any_value_aggs("group_key", "typicality", *_SET_SUMMARY_COLUMNS),
        )
        self._sets = materialize(sets_df, "sets")

    def classes(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `class_id` for each input row."""
        return self._per_document(
            self._sets.select("set_key", F.col("node").alias("class_id"))
        )

    def links(self) -> DataFrame:
        """Return each linked class pair once, as `one` < `other`, with its `jaccard` similarity."""
        unanchored_df = self._sets.withColumn("anchor", F.lit(None).cast("bigint"))
        return self._join_groups(unanchored_df, spanning=False).select(
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
            "jaccard",
        )

    def components(self) -> DataFrame:
        """Return `classes` plus `component_id`, the lowest doc_id in the connected component.

        A near-duplicate cluster has quadratically many links, but only a few are needed to connect
        it. Each set is therefore first verified against one anchor. Sets linked to the same anchor
        are already known to be connected, so the join skips exactly those pairs.
        """
        sets_df = materialize(self._anchored(), "anchored")
        anchor_links_df = sets_df.select(
            F.col("node").alias("one"), F.col("anchor").alias("other")
        )
        remaining_links_df = self._join_groups(sets_df, spanning=True).select(
            "one", "other"
        )
        roots_df = connected_components(anchor_links_df.union(remaining_links_df))
        labels_df = sets_df.join(roots_df, "node", "left").select(
            "set_key",
            F.ifnull("root", "node").alias("component_id"),
            F.col("node").alias("class_id"),
        )
        return self._per_document(labels_df)

    def _per_document(self, labels_df: DataFrame) -> DataFrame:
        documents_df = self._profiles.select(
            "doc_id", F.col("size").alias("n_shingles"), "set_key"
        )
        label_columns = [
            F.ifnull(name, "doc_id").alias(name) for name in labels_df.columns[1:]
        ]
        labelled_df = salted_join(documents_df, labels_df, "set_key", "left")
        return labelled_df.select("doc_id", "n_shingles", *label_columns)

    def _anchored(self) -> DataFrame:
        """Return the sets with an `anchor` column, null if a set does not match its candidate.

        The candidate anchor is the set with the highest typicality among those with an overlapping
        prefix. This tends to be the original text of a near-duplicate cluster.
        """
        rank_key = F.struct((-F.col("typicality")).alias("rank"), "set_key")
        postings_df = self._sets.select(
            "set_key",
            "batch",
            "node",
            rank_key.alias("merit"),
            F.explode("prefix").alias("shingle"),
        )
        best_per_shingle_df = postings_df.groupBy("shingle").agg(
            F.min("merit").alias("best")
        )
        candidates_df = salted_join(
            postings_df.drop("merit"), best_per_shingle_df, "shingle"
        )
        best_per_set_df = candidates_df.groupBy("set_key", "batch", "node").agg(
            F.min("best")["set_key"].alias("choice")
        )
        members_df = self._with_members(best_per_set_df)
        unverified_df = members_df.filter(F.col("choice") != F.col("set_key"))
        tiles_df = salted_join(
            unverified_df.select("choice", "node", F.array("member").alias("left")),
            members_df.select(
                F.col("set_key").alias("choice"), F.array("member").alias("right")
            ),
            "choice",
        )
        verified_df = self._verify(tiles_df, spanning=False).select("set_key", "other")
        self_anchored_df = members_df.filter(
            F.col("choice") == F.col("set_key")
        ).select("set_key", "node")
        anchors_df = verified_df.union(self_anchored_df).toDF("set_key", "anchor")
        return self._sets.join(anchors_df, "set_key", "left")

    def _join_groups(self, sets_df: DataFrame, spanning: bool) -> DataFrame:
        """Return the links between sets that do not share an anchor."""
        # Identical prefixes select the same anchor, so this splits a group into at most two.
        side = F.when(F.isnull("anchor"), F.lit(b"-")).otherwise(F.lit(b"+"))
        sets_df = sets_df.withColumn("group", F.concat("group_key", side))
        sets_per_block = F.greatest(
            F.least(F.lit(_BLOCK_SETS), _SHINGLES_PER_BLOCK / F.col("size")), F.lit(1)
        )
        groups_df = sets_df.groupBy("group").agg(
            F.count("*").alias("sets"),
            *_any_value_aggs("anchor", *_SET_SUMMARY_COLUMNS),
        )
        groups_df = materialize(
            groups_df.withColumn("blocks", F.ceil(F.col("sets") / sets_per_block)),
            "groups",
        )
        pairs_df = materialize(self._group_pairs(groups_df), "pairs")

        candidate_groups_df = pairs_df.select(
            F.inline(F.array("left", "right"))
        ).distinct()
        members_df = sets_df.select("group", "set_key", "batch", "node")
        members_df = LookupTable(candidate_groups_df, "group").join(
            members_df, stored=True
        )
        block_key = F.struct(
            "group", F.pmod(F.xxhash64("set_key"), "blocks").alias("number")
        )
        blocks = self._with_members(members_df).groupBy(block_key.alias("block"))
        blocks = materialize(
            blocks.agg(F.collect_list("member").alias("members")), "blocks"
        )

        tiles_df = pairs_df.withColumn("left", _explode_blocks("left"))
        tiles_df = tiles_df.withColumn("right", _explode_blocks("right"))
        tiles_df = tiles_df.filter(F.col("left") <= F.col("right")).toDF(
            "left_block", "right_block"
        )
        for side in ("left", "right"):
            tiles_df = tiles_df.join(
                blocks.toDF(f"{side}_block", side), f"{side}_block"
            )
        return self._verify(tiles_df, spanning)

    def _group_pairs(self, groups_df: DataFrame) -> DataFrame:
        """Return group pairs (`left` <= `right`) that pass prefix, length and position filters."""
        groups_df = groups_df.withColumn("group", F.struct("group", "blocks"))
        postings_df = groups_df.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        ).select(
            "shingle",
            "group",
            "anchor",
            "size",
            (F.col("n_shared") - F.col("place")).alias("rest"),
        )
        # Groups sharing a shingle's most common anchor need no comparison, so go on one join side.
        anchor_counts_df = postings_df.groupBy("shingle", "anchor").count()
        top_anchor = F.max(F.struct(F.isnotnull("anchor"), "count", "anchor"))["anchor"]
        has_candidates = (F.count("*") > 1) | (
            F.max("anchor").isNull() & (F.sum("count") > 1)
        )
        shingles_df = anchor_counts_df.groupBy("shingle").agg(
            top_anchor.alias("leader"), has_candidates.alias("is_open")
        )
        candidates_df = LookupTable(
            shingles_df.filter("is_open").drop("is_open"), "shingle"
        ).join(postings_df)
        # The salt is derived from scalar columns, so add one that distinguishes the groups.
        candidates_df = candidates_df.withColumn("spread", F.xxhash64("group"))
        non_top_anchor_df = candidates_df.filter(
            _differs_or_null(F.col("anchor"), F.col("leader"))
        ).select("shingle", F.struct("group", "anchor", "size", "rest").alias("other"))

        # Overlap is bounded by the shorter suffix, starting at the first common shingle.
        max_overlap = F.least("rest", "other.rest")
        pairs_df = salted_join(candidates_df, non_top_anchor_df, "shingle").filter(
            _differs_or_null(F.col("anchor"), F.col("other.anchor"))
            & (F.col("group") != F.col("other.group"))
            & (
                100 * max_overlap
                >= self._percent * (F.col("size") + F.col("other.size") - max_overlap)
            )
        )
        cross_group_df = pairs_df.select(
            *(func("group", "other.group") for func in (F.least, F.greatest))
        )
        within_group_df = groups_df.filter(
            F.isnull("anchor") & (F.col("sets") > 1)
        ).select("group", "group")
        return cross_group_df.distinct().union(within_group_df).toDF("left", "right")

    def _with_members(self, sets_df: DataFrame) -> DataFrame:
        """Add a `member` struct column with the fields that `_verify` needs for each set."""
        profiles_df = self._described.select("set_key", "batch", "size", "shared")
        joined_df = LookupTable(sets_df, "set_key", "batch").join(
            profiles_df, stored=True
        )
        return joined_df.withColumn(
            "member", F.struct("node", "set_key", "size", "shared")
        )

    def _verify(self, tiles_df: DataFrame, spanning: bool) -> DataFrame:
        verify = partial(_verify_tiles, self._percent, spanning)
        return tiles_df.select("left", "right").mapInArrow(verify, _LINKS_SCHEMA)


def _any_value_aggs(*column_names: str) -> list[Column]:
    """Return `first` aggregates for columns that are constant within a group."""
    return [F.first(name).alias(name) for name in column_names]


def _differs_or_null(anchor: Column, other: Column) -> Column:
    return F.ifnull(anchor != other, F.lit(True))


def _explode_blocks(group_column: str) -> Column:
    block_numbers = F.sequence(F.lit(0), F.col(group_column)["blocks"] - 1)
    group_key = F.col(group_column)["group"].alias("group")
    return F.explode(
        F.transform(block_numbers, lambda n: F.struct(group_key, n.alias("number")))
    )


def _verify_tiles(
    percent: int, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the links in each tile (pair of blocks), or only a spanning forest if `spanning`."""
    fields = {"one": pa.int64(), "other": pa.int64(), "jaccard": pa.float64()}
    row_type = pa.struct(fields | {"set_key": pa.binary()})
    links = []
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            links += _find_tile_links(left.as_py(), right.as_py(), percent, spanning)
            if len(links) >= _BLOCK_SETS**2:
                yield pa.RecordBatch.from_struct_array(pa.array(links, row_type))
                links = []
    yield pa.RecordBatch.from_struct_array(pa.array(links, row_type))


def _find_tile_links(
    left: list[dict], right: list[dict], percent: int, spanning: bool
) -> list[tuple]:
    intersection = _count_shared_shingles(left, right)
    union = (
        np.add.outer(
            [member["size"] for member in left], [member["size"] for member in right]
        )
        - intersection
    )
    adjacency = 100 * intersection >= percent * union
    if left[0]["set_key"] == right[0]["set_key"]:
        adjacency = np.triu(adjacency, 1)
    pairs = (
        _build_spanning_forest(adjacency) if spanning else zip(*np.nonzero(adjacency))
    )
    return [
        (
            left[i]["node"],
            right[j]["node"],
            intersection[i, j] / union[i, j],
            left[i]["set_key"],
        )
        for i, j in pairs
    ]


def _count_shared_shingles(left: list[dict], right: list[dict]) -> np.ndarray:
    """Return the matrix of shingle intersection sizes between left and right members."""
    sides = [
        [np.frombuffer(member["shared"], np.int64) for member in side]
        for side in (left, right)
    ]
    shingles = [np.concatenate(side) for side in sides]
    vocabulary = shingles[0][distinct(shingles[0])[0]]

    def build_incidence_matrix(
        side: list[np.ndarray], side_shingles: np.ndarray
    ) -> np.ndarray:
        column_indices = np.searchsorted(vocabulary, side_shingles)
        in_vocabulary = vocabulary.take(column_indices, mode="clip") == side_shingles
        row_indices = bounds_to_row_indices(
            lengths_to_bounds([len(member) for member in side])
        )
        matrix = np.zeros(
            (len(side), len(vocabulary)),
            np.float32 if len(vocabulary) < 2**24 else float,
        )
        matrix[row_indices[in_vocabulary], column_indices[in_vocabulary]] = 1
        return matrix

    left_matrix, right_matrix = map(build_incidence_matrix, sides, shingles)
    return (left_matrix @ right_matrix.T).astype(np.int64)


def _build_spanning_forest(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges, linking each row to one column in each adjacent component."""
    component_ids = np.arange(adjacency.shape[1])
    for row in np.flatnonzero(adjacency.any(axis=1)):
        columns = np.flatnonzero(adjacency[row])
        adjacent_components, first_indices = np.unique(
            component_ids[columns], return_index=True
        )
        component_ids[np.isin(component_ids, adjacent_components)] = (
            adjacent_components[0]
        )
        yield from ((row, column) for column in columns[first_indices])
