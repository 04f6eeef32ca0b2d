"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Follows Rong et al., "Efficient and scalable processing of string similarity join" (2013): prefixes from one ordering
generate candidate pairs, and only pairs that share a prefix shingle under every ordering are verified.

Large groups are never exploded into one row per pair. Identical sets are deduplicated first, then grouped into blocks
(`cohort`) and split into chunks of bounded size (`pack`). Spark joins blocks on their prefixes, and each task filters
and verifies two chunks at a time. When only connected components are needed, sets that match their family's
representative (`head`) are not compared with each other.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    arrays_overlap,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from followthrough.llm.dataflow import settle, workspace
from followthrough.llm.ragged import Ragged
from followthrough.llm.shingle_sets import build_shingle_sets
from followthrough.llm.text import document_key
from followthrough.operators.components import connected_components
from followthrough.operators.skew import take_first_n_per_group, salted_join
from followthrough.session import get_shuffle_partitions

# Average number of sets per chunk when splitting a large block.
PACK_SETS = 256
SHINGLES_PER_CHUNK = 200_000
_SHINGLES_PER_PRODUCT = 8192

# Left indices, right indices and intersection sizes of similar pairs. Indices refer to the two chunks concatenated.
_Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class JaccardJoin:
    """Match documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. A text with
    fewer than `width` words forms a single shingle. Null or blank texts have no shingles and never match. Repeated
    rows are treated as duplicates. Rows with a null `doc_id` are matched but never supply a group's ID. Other columns
    are ignored. Empty input gives empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        orders: int = 3,
    ) -> None:
        if not (0 < threshold <= 1 and width >= 1 and orders >= 1):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and width and orders at least 1"
            )
        self._documents = documents
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._sets = build_shingle_sets(documents, width, self._threshold, orders)

    def classes(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `class_id`, the smallest ID with an identical shingle set."""
        return self._named(self._sets.withColumn("group", col("set_id")), "class_id")

    def pairs(self) -> DataFrame:
        """Return all similar pairs of `classes`: `left_id` (the smaller ID), `right_id` and `similarity`."""
        with workspace(self._sets.sparkSession) as materialize:
            blocks = materialize(self._linkable()).withColumns(
                {"cohort": col("family"), "joined": lit(False)}
            )
            edges = settle(
                self._compare(
                    materialize(_split_into_chunks(blocks)),
                    _all_edges,
                    "a binary, b binary, similarity double",
                )
            )
        class_ids = self._sets.groupBy("set_id").agg(F.min("document.doc_id"))
        for endpoint in "ab":
            edges = salted_join(
                edges,
                class_ids.toDF(endpoint, f"{endpoint}_id"),
                [endpoint],
                ["a", "b"],
            )
        sorted_ids = sort_array(array("a_id", "b_id"))
        return edges.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "similarity",
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest ID in its connected component."""
        return self._named(self._grouped(), "component_id")

    def deduplicated(self) -> DataFrame:
        """Keep the row with the smallest ID in each connected component, preserving all columns."""
        grouped = self._grouped()
        singleton_key = when(col("size") == 0, col("document"))
        canonical_docs = take_first_n_per_group(
            grouped,
            ["group", singleton_key],
            [asc_nulls_last("document.doc_id"), "document"],
        )
        rows = self._documents.select(
            document_key().alias("document"), struct("*").alias("row")
        )
        return (
            rows.dropDuplicates(["document"])
            .join(canonical_docs, "document", "left_semi")
            .select("row.*")
        )

    def _linkable(self) -> DataFrame:
        """Return one `member` per distinct set that could match another set."""
        member = struct("set_id", "size", "shared", "prefixes").alias("member")
        distinct_sets = self._sets.where(col("family").isNotNull()).dropDuplicates(
            ["set_id"]
        )
        return distinct_sets.select("family", member)

    def _tested_against_heads(self, members: DataFrame) -> DataFrame:
        """Return each `member`, its family representative's `set_id`, and whether the two match (`joined`)."""
        unique_fraction = 1 - size("member.shared") / col("member.size")
        representatives = members.groupBy("family").agg(
            min_by("member", struct(unique_fraction, "member.set_id")).alias("head")
        )
        is_match = self._are_linked(col("member"), col("head")).alias("joined")
        return salted_join(
            members, representatives, ["family"], ["member.set_id"]
        ).select("head.set_id", "member", is_match)

    def _set_components(self) -> DataFrame:
        """Return the `component` of each matched set. Each copy of the shingles is freed once the next is written."""
        spark = self._sets.sparkSession
        with workspace(spark) as materialize_chunks:
            with workspace(spark) as materialize_compared:
                with workspace(spark) as materialize_members:
                    compared = materialize_compared(
                        self._tested_against_heads(
                            materialize_members(self._linkable())
                        )
                    )
                chunks = materialize_chunks(
                    _split_into_chunks(
                        compared.withColumn("cohort", struct("set_id", "joined"))
                    )
                )
            representative_edges = (
                chunks.where("joined")
                .select("pack.cohort.set_id", explode("members.set_id"))
                .toDF("a", "b")
            )
            return connected_components(
                representative_edges.union(
                    self._compare(chunks, _spanning_forest_edges, "a binary, b binary")
                )
            )

    def _grouped(self) -> DataFrame:
        """Label each document with a `group` key that identifies its connected component."""
        sets = self._sets.select("document", "size", col("set_id").alias("node"))
        labelled = salted_join(
            sets, self._set_components(), ["node"], ["document"], "left"
        )
        return settle(
            labelled.select(
                "document", "size", coalesce("component", "node").alias("group")
            )
        )

    @staticmethod
    def _named(grouped: DataFrame, name: str) -> DataFrame:
        rows = grouped.select("document.doc_id", "size", "group")
        min_ids = rows.groupBy("group").agg(F.min("doc_id").alias("least"))
        group_id = when(col("size") > 0, col("least")).otherwise(col("doc_id"))
        with_min_ids = salted_join(rows, min_ids, ["group"], ["doc_id"])
        return with_min_ids.select(
            "doc_id", col("size").alias("n_shingles"), group_id.alias(name)
        )

    def _are_linked(self, left: Column, right: Column) -> Column:
        """Check whether a single pair passes the prefix filters and meets the similarity threshold."""
        is_candidate = array_min(
            zip_with(left["prefixes"], right["prefixes"], arrays_overlap)
        )
        overlap = size(array_intersect(left["shared"], right["shared"])).cast("long")
        return is_candidate & _meets_threshold(
            self._threshold, overlap, left["size"] + right["size"]
        )

    def _compare(
        self,
        chunks: DataFrame,
        build_batch: Callable[[pa.StructArray, _Edges], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Find similar sets in each candidate chunk pair and convert the edges to output rows with `build_batch`."""
        chunk_pairs = self._tiles(chunks)
        for side in ("left", "right"):
            chunk_pairs = chunk_pairs.join(
                chunks.select("pack", "members").toDF(f"{side}_pack", side),
                f"{side}_pack",
            )
        threshold = self._threshold

        def compare_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for left, right, same_chunk in zip(*batch.columns, strict=True):
                    edges = _find_similar_pairs(
                        left.values, right.values, same_chunk.as_py(), threshold
                    )
                    if len(edges[0]):
                        yield build_batch(
                            pa.concat_arrays([left.values, right.values]), edges
                        )

        return chunk_pairs.select(
            "left", "right", col("left_pack") == col("right_pack")
        ).mapInArrow(compare_chunks, schema)

    def _tiles(self, chunks: DataFrame) -> DataFrame:
        """Return the chunk pairs to compare, within blocks not yet `joined` and across candidate block pairs.

        Two blocks pass the positional filter if their first prefixes share a shingle early enough for the remaining
        shingles to reach the threshold. The first shingle shared by two similar sets always satisfies this.
        """
        block = struct("pack.cohort", "packs").alias("whole")
        members = chunks.select(block, inline("members"))
        postings = (
            members.select(
                "whole",
                "size",
                size("shared").alias("shared"),
                col("prefixes")[0].alias("prefix"),
            )
            .select(
                "whole",
                "size",
                "shared",
                posexplode("prefix").alias("place", "shingle"),
            )
            .groupBy("shingle", "whole")
            .agg(
                F.min("size").alias("size"),
                F.max(col("shared") - col("place")).cast("long").alias("rest"),
            )
        )
        positional_filter = _meets_threshold(
            self._threshold, least("a.rest", "b.rest"), col("a.size") + col("b.size")
        )
        cross_block_pairs = (
            postings.alias("a")
            .join(postings.alias("b"), "shingle")
            .where((col("a.whole") < col("b.whole")) & positional_filter)
            .select(col("a.whole").alias("left"), col("b.whole").alias("right"))
        )
        has_multiple_sets = (col("packs") > 1) | (size("members.size") > 1)
        pairs = cross_block_pairs.union(
            chunks.where(~col("joined") & has_multiple_sets).select(block, block)
        ).distinct()
        for side in ("left", "right"):
            repartitioned = pairs.repartition(
                get_shuffle_partitions(pairs), *pairs.columns
            )
            exploded = repartitioned.withColumn(
                "number", explode(sequence(lit(0), col(f"{side}.packs") - 1))
            )
            pairs = exploded.withColumn(
                f"{side}_pack", struct(f"{side}.cohort", "number")
            )
        return pairs.where(col("left_pack") <= col("right_pack")).select(
            "left_pack", "right_pack"
        )


def _split_into_chunks(blocks: DataFrame) -> DataFrame:
    """Hash-partition each block into chunks of `members` small enough for one task. `packs` is the chunk count."""
    n_chunks = greatest(
        count("*") / PACK_SETS, F.sum("member.size") / SHINGLES_PER_CHUNK
    )
    chunk_counts = blocks.groupBy("cohort").agg(ceil(n_chunks).alias("packs"))
    with_counts = salted_join(blocks, chunk_counts, ["cohort"], ["member.set_id"])
    chunk_key = struct(
        "cohort", pmod(xxhash64("member.set_id"), "packs").alias("number")
    ).alias("pack")
    return with_counts.groupBy(chunk_key, "packs", "joined").agg(
        collect_list("member").alias("members")
    )


def _meets_threshold(threshold: Fraction, overlap, total_size):
    """Check the Jaccard threshold given two sets' overlap and summed sizes. Accepts Spark columns or NumPy arrays."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _find_similar_pairs(
    left: pa.StructArray, right: pa.StructArray, same_chunk: bool, threshold: Fraction
) -> _Edges:
    """Apply the prefix filter for every ordering, then verify the remaining candidate pairs."""
    candidates = np.ones((len(left), len(right)), bool)
    if same_chunk:
        candidates = np.triu(candidates, 1)
    for order in range(len(left.field("prefixes")[0])):
        prefixes = (
            Ragged.from_lists(pc.list_element(side.field("prefixes"), order))
            for side in (left, right)
        )
        candidates &= _intersection_sizes(*prefixes, candidates) > 0

    overlaps = _intersection_sizes(
        *(Ragged.from_lists(side.field("shared")) for side in (left, right)), candidates
    )
    total_sizes = np.add.outer(
        left.field("size").to_numpy(), right.field("size").to_numpy()
    )
    left_idx, right_idx = np.nonzero(
        candidates & _meets_threshold(threshold, overlaps, total_sizes)
    )
    return (
        left_idx,
        right_idx + (0 if same_chunk else len(left)),
        overlaps[left_idx, right_idx],
    )


def _intersection_sizes(
    left: Ragged, right: Ragged, candidates: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes for at least the candidate pairs by multiplying incidence matrices."""
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    left, right = left.take(rows), right.take(columns)
    common_shingles = np.intersect1d(left.values, right.values)
    overlaps = np.zeros(candidates.shape, np.int64)
    for start in range(0, len(common_shingles), _SHINGLES_PER_PRODUCT):
        shingles = common_shingles[start : start + _SHINGLES_PER_PRODUCT]
        overlaps[np.ix_(rows, columns)] += (
            _incidence_matrix(left, shingles) @ _incidence_matrix(right, shingles).T
        ).astype(np.int64)
    return overlaps


def _incidence_matrix(sets: Ragged, shingles: np.ndarray) -> np.ndarray:
    """Build a binary matrix marking which shingles each set contains. `shingles` must be sorted."""
    sets = sets.where((sets.values >= shingles[0]) & (sets.values <= shingles[-1]))
    positions = np.searchsorted(shingles, sets.values)
    is_present = shingles[positions] == sets.values
    matrix = np.zeros((sets.rows, len(shingles)), np.float32)
    matrix[sets.owners[is_present], positions[is_present]] = 1
    return matrix


def _all_edges(members: pa.StructArray, links: _Edges) -> pa.RecordBatch:
    (left_idx, right_idx, overlaps), ids, sizes = (
        links,
        members.field("set_id"),
        members.field("size").to_numpy(),
    )
    similarity = overlaps / (sizes[left_idx] + sizes[right_idx] - overlaps)
    return pa.record_batch(
        {"a": ids.take(left_idx), "b": ids.take(right_idx), "similarity": similarity}
    )


def _spanning_forest_edges(members: pa.StructArray, links: _Edges) -> pa.RecordBatch:
    """Reduce `links` to a forest with the same connected components, emitting at most one edge per set."""
    (left_idx, right_idx, _), ids = links, members.field("set_id")
    roots = np.arange(len(members))
    while (roots[left_idx] != roots[right_idx]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left_idx], roots[right_idx]),
            np.minimum(roots[left_idx], roots[right_idx]),
        )
        roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(members)))
    return pa.record_batch({"a": ids.take(non_roots), "b": ids.take(roots[non_roots])})
