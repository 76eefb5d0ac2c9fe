"""Exact Jaccard similarity self-join on the word shingles of documents, using signature trees.

A single tree over the whole corpus would prune nothing, because the OR of unrelated bitmaps quickly saturates. Sets
are therefore first grouped into neighbourhoods, such that any two similar sets share at least one, and trees are built
per neighbourhood.

1. Order shingles by frequency. Two similar sets share one of their rarest shingles (prefix filtering; Chaudhuri,
   Ganti and Kaushik, 2006), so only those are shuffled. Exact duplicates count as one set.
2. Prune sets with too many unique shingles to be similar to any other set.
3. Make the first set that contains a shared shingle its leader. All sets containing it join that leader's neighbourhood.
4. Split large neighbourhoods into blocks. Each task gets at most two blocks and traverses the tree built over them.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from rxsieve.llm.batches import (
    Batches,
    iter_chunk_ranges,
    lists_of,
    map_batches,
    map_arrow_partitions,
    lengths_to_offsets,
)
from rxsieve.llm.corpus import select_ids_and_texts, row_key, filter_by_doc_ids
from rxsieve.llm.signature_trees import (
    ConnectedComponents,
    build_tree,
    find_similar_sets,
)
from rxsieve.llm.words import hash_words, mix64
from rxsieve.operators.common.components import find_component_roots
from rxsieve.operators.common.joins import join_lookup, bloom_prefilter
from rxsieve.session import get_shuffle_partitions
from rxsieve.sources.folders import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_and_reload,
)

# Shingles are counted in 2^20 hash buckets regardless of corpus size, and the counts are summed in NUM_SLICES slices.
BUCKET_BITS = 20
NUM_SLICES = 256

# Extend each prefix by one shingle per this many in the set, so chance matches alone do not keep a set as a candidate.
SPARE_ONE_IN = 50

# Bytes of text to shingle at a time, small enough for the arrays to stay in the CPU cache.
BYTES_PER_STEP = 1 << 17

LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. Two documents are linked if their shingles' Jaccard similarity is at least ``min_percent`` percent.

    A block holds about ``sets_per_block`` sets, or fewer if they exceed ``shingles_per_block``. These two settings
    bound the work per task and never affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sets_per_block: int = 256
    shingles_per_block: int = 250_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 100 percent"
            )

    def prefix_length(self, set_size: int) -> int:
        """Return a set's prefix length, which exceeds the number of its shingles that a similar set can lack."""
        return min(
            set_size,
            set_size * (100 - self.min_percent) // 100 + 1 + set_size // SPARE_ONE_IN,
        )

    def blocks_for(self, set_size: Column) -> Column:
        """Return an aggregate expression for the number of blocks these sets need. Null sizes are ignored."""
        block_fraction = greatest(
            set_size / self.shingles_per_block, lit(1 / self.sets_per_block)
        )
        return ceil(
            F.sum(
                when(set_size.isNotNull(), least(block_fraction, lit(1.0))).otherwise(
                    0.0
                )
            )
        )


def _shingle_chunk(texts: list[bytes], shingle_words: int) -> Iterator[np.ndarray]:
    offsets, word_hashes = hash_words(texts)
    # Pad each text with zeros so that shingles do not cross document boundaries.
    padded_hashes = np.insert(word_hashes, np.repeat(offsets[1:], shingle_words - 1), 0)
    shingles = padded_hashes[: len(padded_hashes) - shingle_words + 1]
    for position in range(1, shingle_words):
        shingles = mix64(shingles) + padded_hashes[position : position + len(shingles)]
    starts = offsets[:-1] + np.arange(len(texts)) * (shingle_words - 1)
    for start, num_words in zip(
        starts.tolist(), np.diff(offsets).tolist(), strict=True
    ):
        doc_shingles = np.sort(
            shingles[
                start : start + max(num_words - shingle_words + 1, min(num_words, 1))
            ]
        )
        yield np.concatenate(
            [doc_shingles[:1], doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]]]
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. Fewer than ``shingle_words`` words form a single shingle."""
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    for start, end in iter_chunk_ranges(
        lengths_to_offsets(list(map(len, encoded_texts))), BYTES_PER_STEP
    ):
        yield from _shingle_chunk(encoded_texts[start:end], shingle_words)


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def _count_shingles_per_bucket(texts_df: DataFrame, shingle_words: int) -> np.ndarray:
    """Count the shingles of all sets per hash bucket. Each count is an upper bound on its shingles' document frequency."""

    def serialize_slices(counts: np.ndarray) -> pa.RecordBatch:
        slices = (
            np.minimum(counts, np.iinfo(np.uint32).max)
            .astype("<u4")
            .reshape(NUM_SLICES, -1)
        )
        nonzero_indices = np.flatnonzero(slices.any(axis=1))
        compressed = pa.array(
            (zlib.compress(row, 1) for row in slices[nonzero_indices]), pa.binary()
        )
        return pa.record_batch({"slice": nonzero_indices, "counts": compressed})

    def sum_slices(batches: Batches) -> np.ndarray:
        totals = np.zeros((NUM_SLICES, (1 << BUCKET_BITS) // NUM_SLICES), np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["slice"]] += np.frombuffer(zlib.decompress(row["counts"]), "<u4")
        return totals.ravel()

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            shingles = np.concatenate(
                list(compute_shingle_sets(batch["text"], shingle_words))
            )
            counts += np.bincount(_buckets(shingles), minlength=len(counts))
        yield serialize_slices(counts)

    schema = "slice long, counts binary"
    partial_counts_df = map_arrow_partitions(
        texts_df.select("text"), count_partition, schema
    ).repartition("slice")
    return sum_slices(
        map_arrow_partitions(
            partial_counts_df,
            lambda batches: [serialize_slices(sum_slices(batches))],
            schema,
        )
        .toArrow()
        .to_batches()
    )


def _compute_prefixes(texts_df: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each row's set ``digest`` and ``size``, and its prefix split into ``rare`` and ``common`` shingles."""
    frequencies, bucket_ranks = np.unique(
        counts := _count_shingles_per_bucket(texts_df, settings.shingle_words),
        return_inverse=True,
    )
    min_common_rank = int(
        np.searchsorted(frequencies, 2 * counts.mean() + settings.sets_per_block)
    )
    broadcast_ranks = texts_df.sparkSession.sparkContext.broadcast(
        bucket_ranks.astype(np.min_scalar_type(len(frequencies)))
    )

    def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
        return lists_of(
            lengths_to_offsets([len(array) for array in arrays]),
            np.concatenate(arrays).view(np.int64),
        )

    def compute_batch_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        digests, sizes, rare, common = [], [], [], []
        for shingles in compute_shingle_sets(batch["text"], settings.shingle_words):
            ranks = broadcast_ranks.value[_buckets(shingles)]
            prefix = shingles[
                np.argsort(ranks, kind="stable")[
                    : settings.prefix_length(len(shingles))
                ]
            ]
            rare_count = np.count_nonzero(ranks < min_common_rank)
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            sizes.append(len(shingles))
            rare.append(prefix[:rare_count])
            common.append(prefix[rare_count:])
        columns = {
            "digest": pa.array(digests),
            "size": sizes,
            "rare": to_list_array(rare),
            "common": to_list_array(common),
        }
        return pa.record_batch({"row_key": batch["row_key"], **columns})

    key_type = texts_df.schema["row_key"].dataType.simpleString()
    schema = f"row_key {key_type}, digest binary, size long, rare array<long>, common array<long>"
    return map_batches(texts_df, compute_batch_prefixes, schema)


def _find_shared_rare_shingles(prefixes_df: DataFrame) -> DataFrame:
    """Return, per ``tag`` (a 64-bit hash of the set's digest), the rare shingles also found in another set's prefix."""
    postings_df = prefixes_df.select(
        xxhash64("digest").alias("tag"), explode("rare").alias("token")
    )
    token_window = Window.partitionBy("token")
    flagged_df = postings_df.withColumn(
        "is_shared", F.min("tag").over(token_window) < F.max("tag").over(token_window)
    )
    return (
        flagged_df.filter("is_shared")
        .groupBy("tag")
        .agg(collect_set("token").alias("shared"))
    )


def _find_candidate_sets(
    prefixes_df: DataFrame, classes_df: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the candidate sets, with their possibly shared prefix ``tokens`` and their suffix length as ``tail``.

    Only rare shingles are shuffled. Common ones could cause skew, so they are assumed to be shared. The prefixes of two
    similar sets share more shingles than the number by which the smaller set's prefix was extended.
    """
    suffix_length = col("size") - F.size("rare") - F.size("common")
    sets_df = (
        prefixes_df.withColumn("tail", suffix_length)
        .drop("rare")
        .withColumnRenamed("row_no", "set_no")
    )
    tokens = concat(coalesce("shared", F.array()), "common")
    min_extension = floor(col("size") * settings.min_percent / (100 * SPARE_ONE_IN))
    return (
        sets_df.join(classes_df.hint("merge"), "set_no", "semi")
        .join(
            _find_shared_rare_shingles(prefixes_df).hint("merge"),
            xxhash64("digest") == col("tag"),
            "left",
        )
        .select("set_no", "row_key", "size", "tail", tokens.alias("tokens"))
        .withColumn("matches", F.size("tokens"))
        .filter(col("matches") > min_extension)
    )


def _build_neighbourhoods(candidates_df: DataFrame) -> DataFrame:
    """Return one row per ``leader`` and set. Near-duplicates share many shingles but have few distinct leaders."""
    postings_df = candidates_df.select("set_no", explode("tokens").alias("token"))
    token_stats_df = postings_df.groupBy("token").agg(
        F.min("set_no").alias("leader"), count("*").alias("holders")
    )
    shared_postings_df = join_lookup(
        postings_df,
        token_stats_df.filter("holders > 1").hint("merge"),
        "token",
        "inner",
    )
    leaders_df = shared_postings_df.groupBy("set_no").agg(
        collect_set("leader").alias("leaders")
    )
    return (
        leaders_df.join(candidates_df, "set_no")
        .withColumn("leader", explode("leaders"))
        .drop("leaders", "tokens")
    )


class _SimilarityIndex(NamedTuple):
    """Input rows (``doc_id``, ``size``, ``set_no``, ``class_id``), distinct sets, neighbourhood members and their texts."""

    rows: DataFrame
    classes: DataFrame
    members: DataFrame
    texts: DataFrame


def _build_index(documents: DataFrame, settings: JaccardSettings) -> _SimilarityIndex:
    spark = documents.sparkSession
    texts_df = select_ids_and_texts(documents).select(
        row_key().alias("row_key"), "text"
    )
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        prefixes_df = materialize(
            _compute_prefixes(texts_df, settings).withColumn(
                "row_no", monotonically_increasing_id()
            )
        )
        rows_df = write_and_reload(prefixes_df.drop("rare", "common"), f"{folder}/rows")
        min_ids = F.min("row_no").alias("set_no"), F.min("row_key.doc_id").alias(
            "class_id"
        )
        classes_df = write_and_reload(
            rows_df.filter("size > 0").groupBy("digest", "size").agg(*min_ids),
            f"{folder}/classes",
        )
        members_df = write_and_reload(
            _build_neighbourhoods(
                materialize(_find_candidate_sets(prefixes_df, classes_df, settings))
            ),
            f"{folder}/members",
        )
    member_texts_df = materialize(bloom_prefilter(texts_df, members_df, "row_key"))
    classified_df = join_lookup(
        rows_df.select("row_key.doc_id", "size", "digest"),
        classes_df.drop("size").hint("merge"),
        "digest",
    )
    return _SimilarityIndex(classified_df, classes_df, members_df, member_texts_df)


def _traverse_cells(batches: Batches, settings: JaccardSettings) -> Batches:
    def iter_members() -> Iterator[dict]:
        for batch in batches:
            rows, shingle_sets = batch.drop_columns(
                "text"
            ).to_pylist(), compute_shingle_sets(batch["text"], settings.shingle_words)
            yield from (
                row | {"shingles": shingles}
                for row, shingles in zip(rows, shingle_sets, strict=True)
            )

    def iter_links() -> Iterator[dict]:
        for _, group in groupby(iter_members(), itemgetter("leader", "cell")):
            if len(cell := list(group)) < 2:
                continue
            tree = build_tree([row["shingles"] for row in cell])
            components = (
                ConnectedComponents([row["root"] for row in cell])
                if "root" in cell[0]
                else None
            )
            for left, right, overlap in find_similar_sets(
                tree, settings.min_percent, components
            ):
                low, high = sorted((cell[left]["set_no"], cell[right]["set_no"]))
                yield {"low": low, "high": high, "overlap": overlap}

    links = iter_links()
    while chunk := list(islice(links, LINKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _find_links(
    index: _SimilarityIndex,
    members_df: DataFrame,
    cells: Column,
    settings: JaccardSettings,
) -> DataFrame:
    """Shuffle each member to its ``cells`` within the neighbourhood and traverse each cell's tree.

    Sets are shuffled as text, which is half the size of their hashes. If ``members_df`` has a ``root`` column, only
    links between different roots are searched for.
    """
    columns = [
        name for name in ("leader", "set_no", "root") if name in members_df.columns
    ]
    texts_df = index.texts.dropDuplicates(["row_key"]).hint("merge")
    exploded_df = members_df.join(texts_df, "row_key").select(
        *columns, "text", explode(cells).alias("cell")
    )
    partitioned_df = exploded_df.repartition(
        get_shuffle_partitions(members_df.sparkSession), "leader", "cell"
    )
    sorted_df = partitioned_df.sortWithinPartitions("leader", "cell", "set_no")
    return map_arrow_partitions(
        sorted_df,
        partial(_traverse_cells, settings=settings),
        "low long, high long, overlap long",
    )


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("leader", "set_no"), col(num_blocks_col))


def _cell_id(row: Column, column: Column) -> Column:
    return shiftleft(row, 32) + column


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(num_blocks_col) - 1)


def _cells_for_all_blocks(num_blocks_col: str) -> Column:
    """Return the ids of the cells that pair a member's block with every block, including itself."""
    block_id = _assign_block(num_blocks_col)
    return transform(
        _all_block_ids(num_blocks_col),
        lambda other_id: _cell_id(
            least(block_id, other_id), greatest(block_id, other_id)
        ),
    )


def _with_block_counts(members_df: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Keep members that may have a link, adding their neighbourhood's ``blocks`` and ``hub`` (most widely shared set).

    The overlap of two sets is at most the ``matches`` in either prefix plus the longer ``tail``. In every link, the set
    with the longer tail is therefore an anchor: it satisfies that bound on its own. The other set may need the anchor's
    tail to satisfy it, for example when its text is quoted in full in a longer document.
    """
    min_percent = settings.min_percent
    size = col("size")
    max_overlap = col("matches") + col("tail")
    is_anchor = 100 * max_overlap >= min_percent * (
        size + greatest("smallest", max_overlap) - max_overlap
    )

    def overlap_margin(overlap_col: str) -> Column:
        """Return one set's term of the link condition: (100 + min_percent) * overlap >= min_percent * sum of sizes."""
        return (100 + min_percent) * col(overlap_col).cast("long") - min_percent * size

    stats_df = members_df.groupBy("leader").agg(
        settings.blocks_for(size).alias("blocks"),
        F.min("size").alias("smallest"),
        F.max(struct(max_overlap - size, "size", "set_no"))["set_no"].alias("hub"),
    )
    anchors_df = join_lookup(members_df, stats_df, "leader", "inner").filter(is_anchor)
    aggregates = (F.max(name).alias(name) for name in ("blocks", "smallest", "hub"))
    # Materialize so that a retried task cannot round the floating-point sum to a different block count.
    anchor_stats_df = materialize(
        anchors_df.groupBy("leader").agg(
            *aggregates, F.max(overlap_margin("tail")).alias("best_tail")
        )
    )
    return join_lookup(members_df, anchor_stats_df, "leader", "inner").filter(
        is_anchor | (overlap_margin("matches") + col("best_tail") >= 0)
    )


def _with_roots(sets_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        sets_df, roots_df.withColumnRenamed("node", "set_no"), "set_no"
    )
    return joined_df.withColumn("root", coalesce("root", "set_no"))


def _find_links_outside_largest_component(
    index: _SimilarityIndex, members_df: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Compare the members outside a neighbourhood's largest component with each other and with that whole component."""
    component_sizes_df = members_df.groupBy("leader", "root").count()
    largest_df = component_sizes_df.groupBy("leader").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    joined_df = join_lookup(members_df, largest_df, "leader", "inner")
    is_in_largest = col("root") == col("largest")
    block_counts_df = joined_df.groupBy("leader").agg(
        settings.blocks_for(when(is_in_largest, col("size"))).alias("inner"),
        settings.blocks_for(when(~is_in_largest, col("size"))).alias("outer"),
    )

    def cross_cell_id(outer: Column, inner: Column) -> Column:
        return _cell_id(outer, col("outer") + inner)

    inner_cells = transform(
        _all_block_ids("outer"),
        lambda outer: cross_cell_id(outer, _assign_block("inner")),
    )
    outer_cells = transform(
        _all_block_ids("inner"),
        lambda inner: cross_cell_id(_assign_block("outer"), inner),
    )
    cells = when(is_in_largest, inner_cells).otherwise(
        concat(outer_cells, _cells_for_all_blocks("outer"))
    )
    return _find_links(
        index,
        join_lookup(
            joined_df,
            materialize(block_counts_df.filter("outer > 0")),
            "leader",
            "inner",
        ),
        cells,
        settings,
    )


def _find_component_roots(
    index: _SimilarityIndex, settings: JaccardSettings
) -> DataFrame:
    """Run ``find_component_roots`` on the sets without enumerating the links within large near-duplicate groups.

    The first pass compares each block only with the next block and with the hub, since near-duplicates may be similar
    to their original but not to each other. This connects such a group in linear time. The second pass compares only
    the sets still outside the group with all the others.
    """
    members_df = _with_block_counts(index.members, settings)
    block_id = _assign_block("blocks")
    cells = (
        when(col("blocks") <= 2, lit([0]))
        .when(col("set_no") == col("hub"), _all_block_ids("blocks"))
        .otherwise(F.array(block_id, (block_id + 1) % col("blocks")))
    )
    links_df = _find_links(
        index, members_df.withColumn("root", col("set_no")), cells, settings
    )
    roots_df = find_component_roots(links_df, "low", "high")
    # In a ring of up to three blocks, every pair of blocks has already been compared.
    unresolved_df = members_df.filter("blocks > 3")
    if unresolved_df.isEmpty():
        return roots_df
    extra_links_df = _find_links_outside_largest_component(
        index, materialize(_with_roots(unresolved_df, roots_df)), settings
    )
    return find_component_roots(
        roots_df.union(extra_links_df.select("low", "high")), "node", "root"
    )


def find_similarity_groups(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts are split on ASCII whitespace, A-Z is lowercased, and nothing is truncated. The similarity threshold is
    inclusive. A null, empty or blank text has no shingles and is never linked. Duplicate rows are all returned. A row
    with a null ``doc_id`` is still matched but cannot supply its group's id, so a group of only such rows has a null
    id. Other columns are ignored. Empty input produces no rows.
    """
    index = _build_index(documents, settings)
    roots_df = _find_component_roots(index, settings)
    by_root = _with_roots(index.classes, roots_df).groupBy("root")
    components_df = by_root.agg(
        F.min("class_id").alias("lowest"), count("*").alias("sets")
    ).filter("sets > 1")
    joined_df = join_lookup(_with_roots(index.rows, roots_df), components_df, "root")
    component_id = coalesce("lowest", "class_id", "doc_id")
    return joined_df.select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def keep_group_representatives(documents: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Deduplicate the corpus, keeping the full rows whose id is a ``component_id`` from ``find_similarity_groups``.

    All rows that share such an id are kept. Rows with a null id cannot be distinguished, so they are all kept too.
    """
    return filter_by_doc_ids(
        documents, groups_df.filter("doc_id IS NULL OR doc_id = component_id")
    )


def find_similar_pairs(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its ``class_id``, the smallest id among its documents. The pairs have ``left_id``,
    ``right_id``, ``n_shared`` and ``similarity``. The mapping has ``doc_id``, ``n_shingles`` and ``class_id``, which is
    null for documents without shingles. Edge cases are handled as in ``find_similarity_groups``. Prefer that function
    when groups are sufficient, since n near-duplicates produce n(n-1)/2 pairs.
    """
    index = _build_index(documents, settings)
    members_df = _with_block_counts(index.members, settings)
    links_df = _find_links(
        index, members_df, _cells_for_all_blocks("blocks"), settings
    ).distinct()
    for side in ("low", "high"):
        lookup_df = index.classes.select("set_no", "class_id", "size").toDF(
            side, f"{side}_id", f"{side}_size"
        )
        links_df = join_lookup(links_df, lookup_df, side, "inner")
    sorted_ids = array_sort(F.array("low_id", "high_id"))
    pairs_df = links_df.select(
        sorted_ids[0].alias("left_id"),
        sorted_ids[1].alias("right_id"),
        col("overlap").alias("n_shared"),
        (col("overlap") / (col("low_size") + col("high_size") - col("overlap"))).alias(
            "similarity"
        ),
    )
    return pairs_df, index.rows.select(
        "doc_id", col("size").alias("n_shingles"), "class_id"
    )
