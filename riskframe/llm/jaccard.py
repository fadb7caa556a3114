"""Exact Jaccard similarity self-join on word shingles using vertical partitioning (based on Rong et al., ICDE 2017).

1. Shared shingles are ordered globally, rarest first (`shingles.find_shared_tokens`). Sets with too few shared
   shingles to match any other set are pruned. Sets of equal size that differ only in shingles unique to them, such as
   instances of one template, have the same *profile* and are collapsed into a single set.
2. The token order is range-partitioned into *fragments* with equal posting counts, giving each set one segment per
   fragment.
3. Similar sets are grouped into *cells* of bounded size. Prefix filtering selects the cell pairs to compare: a set
   from each cell must share a prefix token, which holds for any two sets that meet the similarity threshold.
4. Partial overlaps for each candidate cell pair are computed independently per fragment, then shuffled and summed.
5. The links (matching pairs) between two cells are immediately reduced to link counts and a spanning forest, so
   individual links are never materialized as rows.

Cost is linear in corpus size, regardless of how many documents share a profile. It is quadratic only in the number of
distinct but similar profiles, as exact link counts require, and that work is distributed evenly across cell pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm import documents, shingles, text
from riskframe.llm.components import connected_components
from riskframe.llm.documents import KEY_COLUMNS, stored

_SET_FIELDS = ("set_id", "size", "n_copies")
_POSTING_FIELDS = ("token", "weight", *_SET_FIELDS)
_PARTIALS = "left_cell long, right_cell long, left_sets array<long>, right_sets array<long>, overlaps array<int>"
_LINKS = "set_id long, partner long, n_links long"
_TOKENS_PER_PRODUCT = 4096
_PAIRS_PER_BATCH = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Documents are linked when 100 x intersection >= `percent` x union of their shingle sets.

    Fields other than `shingle_words` and `percent` only affect performance.
    """

    shingle_words: int = 5
    percent: int = 75
    n_fragments: int = 8
    cell_size: int = 256
    shard_size: int = 1_000_000
    hot_count: int = 10_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie in 1..100")


def _with_set_metadata(tokens: DataFrame, percent: int) -> DataFrame:
    """Add the `in_prefix` flag and the set-level `shared` (shared shingle count), `profile` and `label` columns.

    The label is a MinHash over the middle of the set's token order, to exclude both rare edits and common boilerplate.
    """
    set_window = Window.partitionBy("set_id")
    suffix_window = set_window.orderBy(F.desc("token")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    threshold = percent * F.col("size").cast("long")
    suffix_weight = F.col("rest")
    weight = F.col("weight")
    cumulative_df = tokens.withColumn("rest", F.sum(weight).over(suffix_window))
    in_middle = (100 * (suffix_weight - weight) < threshold) & (
        300 * suffix_weight > threshold
    )
    label = F.min(F.when(in_middle, F.xxhash64("token"))).over(set_window)
    profile = F.xxhash64("size", F.bit_xor(F.xxhash64("token")).over(set_window))
    set_cols = {
        "shared": F.max(suffix_weight).over(set_window),
        "profile": profile,
        "label": label,
    }
    return cumulative_df.withColumns(
        {"in_prefix": 100 * suffix_weight >= threshold, **set_cols}
    ).drop("rest")


def _assign_cells(tokens: DataFrame, cell_size: int) -> DataFrame:
    """Assign each set a `cell` by label, salting skewed labels to keep cells at about `cell_size` sets."""
    n_cells = F.ceil(F.count_distinct("set_id") / cell_size).alias("n_cells")
    skewed_labels = stored(
        tokens.groupBy("label").agg(n_cells).filter("n_cells > 1"), "crowded-labels"
    )
    return tokens.join(skewed_labels, "label", "left").withColumn(
        "cell", F.xxhash64("label", F.pmod("set_id", "n_cells"))
    )


def _find_candidate_cell_pairs(tokens: DataFrame, percent: int) -> DataFrame:
    """Return the cell pairs in which two sets share a prefix token and may pass the size filter."""
    prefixes = (
        tokens.filter("in_prefix")
        .groupBy("token", "cell")
        .agg(F.min("size"), F.max("size"), F.count("*"))
    )
    left = prefixes.toDF("token", "left_cell", "left_least", "left_most", "n_left")
    right = prefixes.toDF("token", "right_cell", "right_least", "right_most", "n_right")
    candidates = left.join(right, "token").filter(
        "left_cell < right_cell OR (left_cell = right_cell AND n_left > 1)"
    )
    size_filter = f"100L * least(left_most, right_most) >= {percent}L * greatest(left_least, right_least)"
    return candidates.filter(size_filter).select("left_cell", "right_cell").distinct()


def _build_segments(tokens: DataFrame, pivots: list[float]) -> DataFrame:
    """Collect the postings of each cell and fragment into a flat array of `_POSTING_FIELDS`, sorted by token."""
    fragment = sum(
        ((F.col("token") > int(pivot)).cast("int") for pivot in pivots), F.lit(0)
    )
    postings = F.flatten(F.sort_array(F.collect_list(F.array(*_POSTING_FIELDS))))
    return tokens.groupBy("cell", fragment.alias("fragment")).agg(
        postings.alias("postings")
    )


def _deduplicate_sets(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `_SET_FIELDS` rows sorted by id, and the index of each input row among them."""
    _, first_indices, inverse = np.unique(
        sets[:, 0], return_index=True, return_inverse=True
    )
    return sets[first_indices], inverse


def _count_segment_overlaps(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sets of two segments and their pairwise shingle overlaps, as a product of incidence matrices."""
    (left_sets, left_indices), (right_sets, right_indices) = _deduplicate_sets(
        left[:, 2:]
    ), _deduplicate_sets(right[:, 2:])

    def build_incidence_matrix(
        postings: np.ndarray, set_indices: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        starts, stops = (
            np.searchsorted(postings[:, 0], tokens, side) for side in ("left", "right")
        )
        posting_indices = text.concat_ranges(starts, stops - starts)
        matrix = np.zeros((set_indices.max() + 1, len(tokens)))
        matrix[
            set_indices[posting_indices],
            np.repeat(np.arange(len(tokens)), stops - starts),
        ] = postings[posting_indices, 1]
        return matrix

    common_tokens = np.intersect1d(left[:, 0], right[:, 0])
    overlaps = np.zeros((len(left_sets), len(right_sets)))
    for start in range(0, len(common_tokens), _TOKENS_PER_PRODUCT):
        tokens = common_tokens[start : start + _TOKENS_PER_PRODUCT]
        overlaps += (
            build_incidence_matrix(left, left_indices, tokens)
            @ np.sign(build_incidence_matrix(right, right_indices, tokens)).T
        )
    return left_sets.ravel(), right_sets.ravel(), overlaps.astype(np.int32).ravel()


def _count_partial_overlaps(batches: Iterator[pa.RecordBatch], schema: pa.Schema):
    shape = -1, len(_POSTING_FIELDS)
    for batch in batches:
        for pairs in pa.Table.from_batches([batch]).to_batches(_PAIRS_PER_BATCH):
            left, right = (
                text.RaggedArray.from_arrow(pairs[name])
                for name in ("left_postings", "right_postings")
            )
            partials = [
                _count_segment_overlaps(left[i].reshape(shape), right[i].reshape(shape))
                for i in range(len(pairs))
            ]
            yield documents.to_batch(
                [pairs["left_cell"], pairs["right_cell"], *map(list, zip(*partials))],
                schema,
            )


def _sum_partial_overlaps(
    partials: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sets of two cells and their pairwise overlaps summed across fragments."""
    left_sets, right_sets, partial_overlaps = map(
        text.RaggedArray.from_arrow, partials.flatten()
    )
    n_fields = len(_SET_FIELDS)
    (left, rows), (right, columns) = (
        _deduplicate_sets(side.values.reshape(-1, n_fields))
        for side in (left_sets, right_sets)
    )
    rows = text.RaggedArray(rows, left_sets.offsets // n_fields)
    columns = text.RaggedArray(columns, right_sets.offsets // n_fields)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for i in range(len(partial_overlaps)):
        overlaps[rows[i][:, None], columns[i]] += partial_overlaps[i].reshape(
            len(rows[i]), -1
        )
    return left, right, overlaps


def _find_cell_pair_links(partials: pa.StructArray, percent: int) -> np.ndarray:
    """Return the `_LINKS` columns for one cell pair: set id, minimum reachable set id and linked document count."""
    left, right, overlaps = _sum_partial_overlaps(partials)
    (left_ids, left_sizes, left_copies), (right_ids, right_sizes, right_copies) = (
        left.T,
        right.T,
    )
    is_same_set = left_ids[:, None] == right_ids
    is_linked = (
        100 * overlaps >= percent * (left_sizes[:, None] + right_sizes - overlaps)
    ) & ~is_same_set

    adjacency = is_linked | is_same_set
    left_labels = left_ids
    right_labels = right_ids
    previous_labels = None
    while previous_labels is None or (previous_labels != left_labels).any():
        previous_labels = left_labels
        right_labels = np.minimum(
            right_labels,
            np.where(adjacency, left_labels[:, None], right_labels).min(axis=0),
        )
        left_labels = np.minimum(
            left_labels,
            np.where(adjacency, right_labels, left_labels[:, None]).min(axis=1),
        )
    links = np.hstack(
        [
            [left_ids, left_labels, is_linked @ right_copies],
            [right_ids, right_labels, left_copies @ is_linked],
        ]
    )
    is_same_cell = is_same_set.any()
    links = links[:, : len(left)] if is_same_cell else links
    return links[:, links[2] > 0]


def _aggregate_links(
    batches: Iterator[pa.RecordBatch], percent: int, schema: pa.Schema
):
    for batch in batches:
        links = [
            _find_cell_pair_links(partials.values, percent)
            for partials in batch["partials"]
        ]
        yield documents.to_batch(np.hstack(links), schema)


def _links(tokens: DataFrame, join: JaccardJoin) -> DataFrame:
    probabilities = [i / join.n_fragments for i in range(1, join.n_fragments)]
    pivots = (
        tokens.approxQuantile("token", probabilities, 0.01) if probabilities else []
    )
    cell_tokens = _assign_cells(tokens, join.cell_size)
    segments = stored(_build_segments(cell_tokens, pivots), "segments")
    segment_pairs = (
        _find_candidate_cell_pairs(cell_tokens, join.percent)
        .join(segments.toDF("left_cell", "fragment", "left_postings"), "left_cell")
        .join(
            segments.toDF("right_cell", "fragment", "right_postings"),
            ["right_cell", "fragment"],
        )
    )
    partials = segment_pairs.mapInArrow(
        partial(_count_partial_overlaps, schema=documents.arrow_schema(_PARTIALS)),
        _PARTIALS,
    )
    partials_agg = F.collect_list(
        F.struct("left_sets", "right_sets", "overlaps")
    ).alias("partials")
    aggregate_links = partial(
        _aggregate_links, percent=join.percent, schema=documents.arrow_schema(_LINKS)
    )
    return (
        partials.groupBy("left_cell", "right_cell")
        .agg(partials_agg)
        .mapInArrow(aggregate_links, _LINKS)
    )


def _cluster_profiles(
    tokens: DataFrame, sets: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return each profile's document count (`n_alike`), `component` and linked document count (`n_others`).

    `component` and `n_others` are null for profiles with no links to other profiles.
    """
    profile_counts = (
        sets.filter("shared IS NOT NULL")
        .groupBy("profile")
        .agg(F.sum("n_copies").alias("n_alike"))
    )
    profiles = stored(profile_counts, "profiles")
    distinct_tokens = (
        tokens.drop("set_id", "shared").distinct().join(profiles, "profile")
    )
    profile_tokens = stored(
        distinct_tokens.withColumnsRenamed(
            {"profile": "set_id", "n_alike": "n_copies"}
        ),
        "profile-tokens",
    )
    links = stored(_links(profile_tokens, join), "links").withColumnRenamed(
        "set_id", "profile"
    )
    components = connected_components(
        links.selectExpr("profile AS a", "partner AS b")
    ).toDF("profile", "component")
    linked_profiles = components.join(
        links.groupBy("profile").agg(F.sum("n_links").alias("n_others")), "profile"
    )
    return profiles.join(linked_profiles, "profile", "left")


def _cluster_documents(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    members, shared_tokens = shingles.find_shared_tokens(
        docs, join.shingle_words, join.percent, join.shard_size, join.hot_count
    )
    tokens = stored(_with_set_metadata(shared_tokens, join.percent), "tokens")
    set_aggs = F.count("*").alias("n_copies"), F.min("doc_id").alias("first_id")
    set_counts = members.filter("size > 0").groupBy("set_id").agg(*set_aggs)
    set_profiles = set_counts.join(
        tokens.select("set_id", "size", "shared", "profile").distinct(),
        "set_id",
        "left",
    )
    candidate_sets = set_profiles.filter("n_copies > 1 OR shared IS NOT NULL")
    sets = stored(
        candidate_sets.withColumn("profile", F.coalesce("profile", "set_id")), "sets"
    )

    # Sets in one profile that miss the threshold with each other are still connected if another profile links to them.
    linked_within_profile = f"100L * shared >= {join.percent} * (2L * size - shared)"
    set_components = sets.join(
        stored(_cluster_profiles(tokens, sets, join), "linked-profiles"),
        "profile",
        "left",
    ).selectExpr(
        "set_id",
        "first_id",
        f"coalesce(component, IF({linked_within_profile}, profile, set_id)) AS component",
        f"coalesce(n_others, 0) + IF({linked_within_profile}, n_alike, n_copies) - 1 AS n_links",
    )
    linked_sets = stored(set_components.filter("n_links > 0"), "groups")
    component_ids = stored(
        linked_sets.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component-ids",
    )
    return members.join(
        linked_sets.join(component_ids, "component"), "set_id", "left"
    ).selectExpr(
        *KEY_COLUMNS,
        "bigint(size) AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def near_duplicate_classes(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (minimum id in the connected component) and `n_links` (linked document count).

    Text is split into words on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle forms a
    single shingle. Null or blank texts have no shingles and no links. Exact duplicates are linked to each other, but
    rows with the same key count as one document. `component_id` is null if every id in the component is null.
    """
    return documents.join_attributes(docs, _cluster_documents(docs, join))


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep only the rows with the minimum id in each connected component, leaving them unchanged."""
    return documents.without(
        docs, _cluster_documents(docs, join).filter("NOT doc_id <=> component_id")
    )
