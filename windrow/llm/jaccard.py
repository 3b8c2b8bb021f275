"""An exact self-join of texts on the Jaccard similarity of their word shingles.

See Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015), and
``segments`` for the pigeonhole argument. Identical texts are treated as one set. The steps:

1. Prune sets with enough unique segments: their probe allocation has zero cost, so they have no
   match. This eliminates most of a corpus without indexing any deletions.
2. Build an inverted index of the remaining sets' segments and their one-deletion neighbourhoods.
3. Allocate each set's probes by actual posting list length, skipping the longest lists. This
   avoids probing common passages and empty segments.
4. Group sets with similar probes into blocks, and compare each block with its candidates in
   bounded tiles. Pairs are generated only within a tile and verified against the actual words.
5. Merge the tiles' spanning edges into connected components.

Signature counts use map-side partial aggregation. Joins on signatures are regular joins of
materialized tables, so adaptive query execution can split their skewed partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.ragged import slice_batches
from windrow.llm.segments import Similarity
from windrow.llm.shingles import hash_shingles
from windrow.llm.tables import (
    nest_input_row,
    text_digest,
    unnest_input_row,
    sanitize_text,
)
from windrow.llm.tiles import VERIFIED_SCHEMA, verify_tile
from windrow.operators.components import connected_components
from windrow.operators.skew import lookup_join
from windrow.settings import SHUFFLE_PARTITIONS
from windrow.sources.scratch import checkpoint_to_parquet

# A set occupies one tile slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_TILE_SLOT = 1000


def jaccard_join(
    docs_df: DataFrame, similarity: Similarity = Similarity(), tile_places: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every input row.

    Two rows are linked if their texts are similar. ``component_id`` is the smallest non-null
    ``doc_id`` in the row's connected component, including its own. Duplicate rows are linked to
    each other. Texts that are null or contain no words have no links.

    ``tile_places`` is the target number of slots per tile side. It does not affect results.
    """
    rows_df = checkpoint_to_parquet(docs_df.select("doc_id", _digest_column()))
    texts_df = _cluster_similar_texts(docs_df, rows_df, similarity, tile_places)
    component_id = F.when(F.col("size") > 0, F.col("first.doc_id")).otherwise(
        F.col("doc_id")
    )
    return lookup_join(rows_df, texts_df, ["digest"], fits=False).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per ``jaccard_join`` component, chosen by smallest id, with all columns."""
    texts_df = _cluster_similar_texts(
        docs_df, docs_df.select("doc_id", _digest_column()), similarity
    )
    linked_df = texts_df.where("n_links > 0").select("digest", "first")
    rows_df = lookup_join(
        nest_input_row(docs_df, digest=_digest_column()), linked_df, ["digest"], "left"
    )
    is_canonical = F.col("row.doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("digest") == F.col("first.digest")
    )
    canonical_df = rows_df.where(is_canonical).dropDuplicates(["digest"])
    return unnest_input_row(rows_df.where(F.col("first").isNull())).union(
        unnest_input_row(canonical_df)
    )


def _digest_column() -> Column:
    return text_digest(sanitize_text()).alias("digest")


def _cluster_similar_texts(
    docs_df: DataFrame,
    rows_df: DataFrame,
    similarity: Similarity,
    tile_places: int = 512,
) -> DataFrame:
    """Cluster distinct texts by similarity.

    Returns each text's ``digest``, ``size``, ``n_links`` and its component's ``first`` row.
    """
    contents_df = docs_df.select(_digest_column(), sanitize_text().alias("text"))
    texts_df = _distinct_texts(
        rows_df, checkpoint_to_parquet(_find_isolated_texts(contents_df, similarity))
    )
    isolated_df = texts_df.where(F.col("size").isNotNull())
    sets_df = _with_contents(
        texts_df.where(F.col("size").isNull()).drop("size"), contents_df, similarity
    )

    index_df = _build_inverted_index(sets_df, similarity)
    tile_members_df = _assign_tiles(
        checkpoint_to_parquet(_allocate_probes(index_df, sets_df)),
        index_df,
        sets_df,
        tile_places,
    )
    verified_df = checkpoint_to_parquet(
        tile_members_df.join(sets_df.select("set_id", "copies", "text"), "set_id")
        .groupBy("block", "part")
        .applyInArrow(lambda tile: verify_tile(tile, similarity), VERIFIED_SCHEMA)
    )
    clustered_df = _connected_components(sets_df.drop("text"), verified_df)
    duplicate_links = F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0)
    n_links = (duplicate_links + F.zeroifnull("links")).alias("n_links")
    all_texts_df = isolated_df.unionByName(clustered_df, allowMissingColumns=True)
    return checkpoint_to_parquet(
        all_texts_df.select("digest", "size", "first", n_links)
    )


def _find_isolated_texts(contents_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``owner`` (a hash of the digest) and ``size`` for texts that cannot match any other.

    Each segment unique to a text guarantees a difference from every other text.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = hash_shingles(batch["text"], similarity.shingle_words)
            for signatures in similarity.sign(shingles):
                non_empty = signatures.wholes.where(signatures.filled)
                set_indices = signatures.sets[non_empty.owners]
                yield pa.record_batch(
                    {
                        "signature": non_empty.values,
                        "owner": batch["owner"].take(set_indices),
                        "sizes": (signatures.reach << 30)[non_empty.owners]
                        | shingles.sizes[set_indices],
                    }
                )

    # This is by far the largest shuffle, so a set's size and reach are bit-packed into one column.
    size = F.col("sizes") % (1 << 30)
    reach = F.shiftrightunsigned("sizes", 30)
    max_aggs = (F.max(name).alias(name) for name in ("owner", "sizes"))
    return (
        contents_df.select(F.xxhash64("digest").alias("owner"), "text")
        .mapInArrow(compute_signatures, "signature long, owner long, sizes long")
        .groupBy("signature")
        .agg(F.min("owner").alias("least"), *max_aggs)
        .where("least = owner")
        .groupBy("owner", "sizes")
        .count()
        .where(similarity.rules_out(F.col("count"), size, reach))
        .groupBy("owner", size.alias("size"))
        .count()
        .where(F.col("count") == similarity.n_bands(F.col("size")))
        .drop("count")
    )


def _distinct_texts(rows_df: DataFrame, isolated_df: DataFrame) -> DataFrame:
    """Return ``set_id``, ``copies``, the ``first`` row and, if isolated, ``size`` per digest."""
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("anonymous"), "doc_id", "digest")
    )
    texts_df = rows_df.groupBy("digest").agg(
        first_row.alias("first"), F.count("*").alias("copies")
    )
    # Do not treat texts as isolated if their 64-bit owner hashes collide.
    has_unique_hash = F.count("*").over(Window.partitionBy("owner")) == 1
    return checkpoint_to_parquet(
        texts_df.withColumn("owner", F.xxhash64("digest"))
        .join(
            isolated_df.groupBy("owner").agg(F.max("size").alias("size")),
            "owner",
            "left",
        )
        .withColumn("size", F.when(has_unique_hash, F.col("size")))
        .withColumn("set_id", F.monotonically_increasing_id())
        .drop("owner")
    )


def _with_contents(
    texts_df: DataFrame, contents_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add each text's ``text``, ``size`` and number of ``spare`` probes."""

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sizes = hash_shingles(batch["text"], similarity.shingle_words).sizes
            sized_batch = batch.append_column("size", pa.array(sizes))
            yield sized_batch.append_column(
                "spare", pa.array(similarity.spare_probes(sizes))
            )

    joined_df = lookup_join(contents_df, texts_df, ["digest"]).dropDuplicates(
        ["set_id"]
    )
    count_columns = dict.fromkeys(("size", "spare"), F.lit(None).cast("long"))
    return checkpoint_to_parquet(
        joined_df.mapInArrow(add_counts, joined_df.withColumns(count_columns).schema)
    )


def _build_inverted_index(sets_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the inverted index, keeping only posting lists that can produce a candidate pair.

    Each posting has a ``signature``, ``set_id``, ``whole`` flag (whole segment or deletion) and,
    in the set's own band, a ``segment`` index. It also includes the signature's ``wholes`` and
    ``deletions`` counts and its minimum set id, ``least``.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = hash_shingles(batch["text"], similarity.shingle_words)
            for band_offset, signatures in enumerate(similarity.sign(shingles)):
                whole_segments = signatures.wholes
                positions = np.concatenate(
                    [np.arange(len(whole_segments.values)), signatures.deleted_from]
                )
                row_indices = whole_segments.owners[positions]
                segment_indices = pa.array(
                    positions - whole_segments.offsets[row_indices]
                )
                yield pa.record_batch(
                    {
                        "signature": np.concatenate(
                            [whole_segments.values, signatures.deletions]
                        ),
                        "set_id": batch["set_id"].take(signatures.sets[row_indices]),
                        "whole": np.arange(len(positions)) < len(whole_segments.values),
                        "segment": (
                            pa.nulls(len(positions), pa.int64())
                            if band_offset
                            else segment_indices
                        ),
                    }
                )

    # Postings are 50x the stored text size, so one task per file split would be too large.
    texts_df = sets_df.select("set_id", "text").repartition(
        SHUFFLE_PARTITIONS.of(sets_df), "set_id"
    )
    postings_df = texts_df.mapInArrow(
        compute_signatures, "signature long, set_id long, whole boolean, segment long"
    )
    signature_stats_df = postings_df.groupBy("signature").agg(
        F.count_if("whole").alias("wholes"),
        F.count_if(~F.col("whole")).alias("deletions"),
        F.min("set_id").alias("least"),
    )
    shared_df = checkpoint_to_parquet(
        signature_stats_df.where("wholes > 0 AND wholes + deletions > 1")
    )
    return checkpoint_to_parquet(
        postings_df.join(shared_df.hint("shuffle_hash"), "signature")
    )


def _allocate_probes(index_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Select the posting lists that each set probes.

    A segment's first probe finds identical segments. Its second finds deletions that match the
    segment and segments that match its deletions. The second probe depends on the first, so its
    cost is at least that of the first.

    Columns: ``set_id``, ``size``, ``signature``, ``whole`` and ``least``.
    """
    is_whole = F.col("whole")
    whole_count = F.col("wholes")

    def build_probe(
        probe_number: int, targets_whole: bool, list_length: Column
    ) -> Column:
        fields = F.lit(probe_number).alias("probe"), F.lit(targets_whole).alias("whole")
        return F.struct(*fields, list_length.alias("n"))

    segment_probes = F.array(
        build_probe(1, True, whole_count - 1), build_probe(2, False, F.col("deletions"))
    )
    probes = F.when(is_whole, segment_probes).otherwise(
        F.array(build_probe(2, True, whole_count))
    )
    segment_window = Window.partitionBy("set_id", "segment")
    first_cost, second_cost = (
        F.sum(F.when(F.col("probe") == n, F.col("n"))).over(segment_window)
        for n in (1, 2)
    )
    cost_desc_window = Window.partitionBy("set_id").orderBy(
        F.desc("cost"), F.desc("probe"), "segment"
    )
    return (
        index_df.where(F.col("segment").isNotNull())
        .select("set_id", "segment", "signature", "least", F.inline(probes))
        .join(sets_df.select("set_id", "size", "spare").hint("shuffle_hash"), "set_id")
        .withColumn(
            "cost", F.greatest(first_cost, F.when(F.col("probe") == 2, second_cost))
        )
        .withColumn("rank", F.dense_rank().over(cost_desc_window))
        .where("rank > spare AND n > 0")
        .select("set_id", "size", "signature", "whole", "least")
    )


def _assign_tiles(
    probes_df: DataFrame, index_df: DataFrame, sets_df: DataFrame, target_slots: int
) -> DataFrame:
    """Return ``block``, ``part``, ``set_id``, ``probing`` and ``listed`` per set and tile.

    A set probes from one block, and is a candidate in one partition of each block that finds it.
    Each pair is therefore compared in exactly one tile, however many signatures it shares.
    """
    blocking_keys_df = probes_df.groupBy("set_id", "size").agg(
        F.min("least").alias("home")
    )
    block = F.struct("home", "part").alias("block")
    blocks_df = checkpoint_to_parquet(
        _assign_partitions(
            checkpoint_to_parquet(blocking_keys_df), "home", target_slots
        ).select("set_id", block)
    )

    block_probes_df = checkpoint_to_parquet(
        probes_df.join(blocks_df, "set_id")
        .select("block", "signature", "whole")
        .distinct()
    )
    candidate_ids_df = (
        block_probes_df.join(index_df, ["signature", "whole"])
        .select("block", "set_id")
        .distinct()
    )
    candidates_df = checkpoint_to_parquet(
        candidate_ids_df.join(sets_df.select("set_id", "size"), "set_id")
    )
    index_side_df = _assign_partitions(candidates_df, "block", target_slots).select(
        "block", "part", "set_id", F.lit(False)
    )

    all_partitions = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    probe_side_df = blocks_df.join(
        _parts(candidates_df, "block", target_slots), "block"
    )
    return (
        probe_side_df.select(
            "block", all_partitions, "set_id", F.lit(True).alias("probes")
        )
        .union(index_side_df)
        .groupBy("block", "part", "set_id")
        .agg(
            F.bool_or("probes").alias("probing"),
            F.bool_or(~F.col("probes")).alias("listed"),
        )
    )


def _parts(sets_df: DataFrame, group_key: str, target_slots: int) -> DataFrame:
    """Compute each group's partition count, ``parts``, at about ``target_slots`` slots each."""
    total_size = F.sum(F.greatest(F.lit(_SHINGLES_PER_TILE_SLOT), "size"))
    return sets_df.groupBy(group_key).agg(
        F.ceil(total_size / (target_slots * _SHINGLES_PER_TILE_SLOT)).alias("parts")
    )


def _assign_partitions(
    sets_df: DataFrame, group_key: str, target_slots: int
) -> DataFrame:
    """Add ``part``, each set's hash partition within its group."""
    with_counts_df = lookup_join(
        sets_df,
        checkpoint_to_parquet(_parts(sets_df, group_key, target_slots)),
        [group_key],
    )
    return with_counts_df.withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))


def _connected_components(sets_df: DataFrame, verified_df: DataFrame) -> DataFrame:
    """Count each set's ``links`` to other texts, and set ``first`` to its component's first row."""
    roots_df = connected_components(verified_df, "set_id", "root").withColumnRenamed(
        "node", "set_id"
    )
    link_counts_df = verified_df.groupBy("set_id").agg(F.sum("links").alias("links"))
    clustered_df = checkpoint_to_parquet(
        sets_df.join(roots_df, "set_id", "left")
        .join(link_counts_df, "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    canonical_df = checkpoint_to_parquet(
        clustered_df.groupBy("root").agg(F.min("first").alias("first"))
    )
    return lookup_join(clustered_df.drop("first"), canonical_df, ["root"])
