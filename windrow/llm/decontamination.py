"""Detect benchmark items in documents, verbatim or with different numbers, names and units.

Items and documents are converted to templates, and their token windows are hash-joined. Windows
are also joined on their literal tokens, to catch copies where a case change defeats name detection.
Matches at the same offset between a document and an item form an *alignment*. It counts only if it
fills the item's slots consistently: item values and document values must map one-to-one.

Tasks prefilter their windows with a Bloom filter of the benchmark's windows, so that only likely
matches become rows. The filter's size is capped; if it saturates, more rows reach the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.ragged import Ragged, concat_ranges, slice_batches, window_hashes
from windrow.llm.tables import (
    nest_input_row,
    text_digest,
    unnest_input_row,
    sanitize_text,
)
from windrow.llm.templates import Templates, canonicalise
from windrow.operators.skew import lookup_join
from windrow.sources.scratch import checkpoint_to_parquet

_WINDOW_SCHEMA = "key long, position long, values array<long>"
_ITEM_WINDOW_SCHEMA = f"{_WINDOW_SCHEMA}, slots array<boolean>, item_id long, digest binary, n_tokens long"

_BLOOM_SHIFTS = (0, 18, 36)
_BLOOM_BITS_PER_KEY = 128
_MAX_BLOOM_BITS = 1 << 28


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent alignments must cover ``min_tokens`` of the item's tokens, or all of a shorter item,
    in windows of ``window`` tokens. An item shorter than a window is a single window, and items
    with fewer than ``shortest_item`` tokens are skipped as too generic. An alignment is consistent
    if at least ``min_consistency`` of its distinct slot substitutions are one-to-one.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 5
    min_consistency: float = 0.75


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the match count ``n_items`` for each row of ``docs``.

    ``item_id``, ``coverage`` (0 to 1) and ``reparameterised`` describe the item with the highest
    coverage; ties go to the smaller id. Items are deduplicated by text, keeping the smallest id.
    Null text is treated as empty and matches nothing. Duplicate rows get the same result.
    """
    doc_digests = docs.select("doc_id", _digest_column())
    return lookup_join(
        doc_digests, _find_contaminated_texts(docs, benchmark, rule), ["digest"], "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        F.zeroifnull("coverage").alias("coverage"),
        F.col("reparameterised").eqNullSafe(True).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, preserving all columns."""
    contaminated = _find_contaminated_texts(docs, benchmark, rule).select("digest")
    return unnest_input_row(
        lookup_join(
            nest_input_row(docs, digest=_digest_column()),
            contaminated,
            ["digest"],
            "left_anti",
        )
    )


def _digest_column() -> Column:
    return text_digest(sanitize_text()).alias("digest")


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return one row per distinct text that contains a benchmark item, keyed by ``digest``."""
    item_windows = checkpoint_to_parquet(_build_item_windows(benchmark, rule))
    doc_windows = checkpoint_to_parquet(
        _find_candidate_windows(
            docs.select(_digest_column(), sanitize_text().alias("text")), item_windows
        )
    )
    alignments = _score_alignments(lookup_join(doc_windows, item_windows, ["key"]))
    matched_items = (
        alignments.where(F.col("consistency") >= rule.min_consistency)
        .withColumn("token", F.explode("tokens"))
        .groupBy("digest", "item")
        .agg(
            F.size(F.collect_set("token")).alias("n"),
            F.bool_or("changed").alias("changed"),
        )
        .where(F.col("n") >= F.least("item.n_tokens", F.lit(rule.min_tokens)))
    )
    uncovered_fraction = (1 - F.col("n") / F.col("item.n_tokens")).alias("shortfall")
    best_match = F.min(F.struct(uncovered_fraction, "item.item_id", "changed"))
    return checkpoint_to_parquet(
        matched_items.groupBy("digest").agg(
            F.count("*").alias("n_items"),
            best_match["item_id"].alias("item_id"),
            (1 - best_match["shortfall"]).alias("coverage"),
            best_match["changed"].alias("reparameterised"),
        )
    )


def _build_item_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return every window of each distinct item, with its ``item_values`` and ``slots`` mask."""

    def generate_item_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = canonicalise(batch["text"])
            sizes = np.diff(tokens.offsets)
            is_slot = tokens.literal != tokens.template
            widths = np.where(
                sizes >= rule.shortest_item, np.minimum(sizes, rule.window), 0
            )
            for width in np.unique(widths[widths > 0]):
                item_idx = np.flatnonzero(widths == width)
                all_starts = concat_ranges(
                    tokens.offsets[item_idx], sizes[item_idx] - width + 1
                )
                n_slots = (
                    _extract_windows(is_slot, all_starts, width)
                    .values.reshape(-1, width)
                    .sum(axis=1)
                )
                # A window of mostly slots would match any table of numbers or list of names.
                template_starts = all_starts[(n_slots > 0) & (2 * n_slots <= width + 2)]
                for view, starts in (
                    (tokens.literal, all_starts),
                    (tokens.template, template_starts),
                ):
                    text_idx, columns = _build_window_columns(
                        tokens, window_hashes(view, width), starts, width
                    )
                    columns["slots"] = _extract_windows(
                        is_slot, starts, width
                    ).to_arrow()
                    columns |= {
                        name: batch[name].take(text_idx)
                        for name in ("item_id", "digest")
                    }
                    yield pa.record_batch(columns | {"n_tokens": sizes[text_idx]})

    return (
        benchmark.groupBy(sanitize_text().alias("text"))
        .agg(F.min("item_id").cast("long").alias("item_id"))
        .select("item_id", _digest_column(), "text")
        .mapInArrow(generate_item_windows, _ITEM_WINDOW_SCHEMA)
        .select(
            "key",
            F.struct("item_id", "digest", "n_tokens").alias("item"),
            F.col("position").alias("item_position"),
            F.col("values").alias("item_values"),
            "slots",
        )
    )


def _find_candidate_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the windows of each distinct text that pass a Bloom filter of ``item_windows``."""
    n_keys, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("slots"))
    ).first()
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_keys)
    )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = canonicalise(batch["text"])
            for width in widths:
                for view in (tokens.literal, tokens.template):
                    keys = window_hashes(view, width)
                    starts = _probe_bloom_filter(keys, bloom_broadcast.value)
                    text_ends = tokens.offsets[
                        np.searchsorted(tokens.offsets, starts, "right")
                    ]
                    text_idx, columns = _build_window_columns(
                        tokens, keys, starts[starts + width <= text_ends], width
                    )
                    yield pa.record_batch(
                        columns | {"digest": batch["digest"].take(text_idx)}
                    )

    return texts.mapInArrow(
        generate_candidates, f"{_WINDOW_SCHEMA}, digest binary"
    ).distinct()


def _build_window_columns(
    tokens: Templates, keys: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, dict]:
    """Return the index of each window's source text, and the ``_WINDOW_SCHEMA`` columns."""
    text_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
    return text_idx, {
        "key": keys[starts].view(np.int64),
        "position": starts - tokens.offsets[text_idx],
        "values": _extract_windows(
            tokens.literal.view(np.int64), starts, width
        ).to_arrow(),
    }


def _extract_windows(values: np.ndarray, starts: np.ndarray, width: int) -> Ragged:
    widths = np.full(len(starts), width)
    return Ragged.of_sizes(values[concat_ranges(starts, widths)], widths)


def _build_bloom_filter(item_windows: DataFrame, n_keys: int) -> np.ndarray:
    """Build a Bloom filter of the window keys as an array of 64-bit words.

    The keys are already hashes, so bit positions are taken directly from them.
    """
    n_bits = min(
        _MAX_BLOOM_BITS, 1 << ((n_keys + 1) * _BLOOM_BITS_PER_KEY).bit_length()
    )
    positions = (
        F.shiftrightunsigned("key", shift).bitwiseAND(n_bits - 1)
        for shift in _BLOOM_SHIFTS
    )
    nonzero_words = (
        item_windows.select(F.explode(F.array(*positions)).alias("position"))
        .groupBy(F.shiftright("position", 6).alias("index"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(position % 64))")).alias("word"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, np.int64)
    words[nonzero_words["index"].to_numpy()] = nonzero_words["word"].to_numpy()
    return words


def _probe_bloom_filter(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that pass the Bloom filter."""
    indices = np.arange(len(keys))
    for shift in _BLOOM_SHIFTS:
        positions = (keys >> np.uint64(shift)).view(np.int64) & (
            64 * len(bloom_filter) - 1
        )
        hits = np.flatnonzero((bloom_filter[positions >> 6] >> (positions & 63)) & 1)
        keys, indices = keys[hits], indices[hits]
    return indices


def _score_alignments(matches: DataFrame) -> DataFrame:
    """Aggregate matches by text, item and offset into the item ``tokens`` covered, the slot
    ``consistency`` and whether any slot ``changed``. Each group is bounded by its item's size.
    """
    step = F.col("step")
    aligned_tokens = matches.select(
        "*", F.posexplode("slots").alias("step", "slot")
    ).select(
        "digest",
        "item",
        (F.col("position") - F.col("item_position")).alias("offset"),
        (F.col("item_position") + step).alias("token"),
        F.when(F.col("slot"), F.get("item_values", step)).alias("original"),
        F.when(F.col("slot"), F.get("values", step)).alias("filling"),
    )
    pair = F.when(F.col("original").isNotNull(), F.struct("original", "filling"))
    n_originals, n_fillings, n_pairs = (
        F.size(F.collect_set(c)) for c in ("original", "filling", pair)
    )
    return aligned_tokens.groupBy("digest", "item", "offset").agg(
        F.collect_set("token").alias("tokens"),
        F.nvl(
            F.try_divide(F.least(n_originals, n_fillings), n_pairs), F.lit(1.0)
        ).alias("consistency"),
        F.bool_or(~F.col("original").eqNullSafe(F.col("filling"))).alias("changed"),
    )
