"""Byte-level BPE encoding and decoding for texts of any length.

A long text is split into overlapping chunks, which are pre-tokenised in parallel. The first piece
boundary that two adjacent chunks share in their overlap is their sync offset. If they share none,
as inside one huge piece, the text is not split there. The spans between sync offsets are then
encoded in parallel. A text that fits in one chunk is encoded directly, without a shuffle.
"""

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.pretokens import tiktoken_pre_tokenizer
from windrow.llm.ragged import Ragged, runs, slice_batches
from windrow.llm.tables import sanitize_text
from windrow.llm.vocabulary import Ranks, build_bpe_encoder, build_token_table
from windrow.sources.scratch import checkpoint_to_parquet

_MAX_CACHED_PIECES = 300_000
_MAX_CACHED_PIECE_LENGTH = 64
_IDS_PER_BATCH = 500_000


def encode(
    docs: DataFrame, ranks: Ranks, chunk_bytes: int = 32_768, overlap_bytes: int = 256
) -> DataFrame:
    """Encode ``text`` and return ``doc_id`` and token ``ids`` for every row, including duplicates.

    Null text is treated as empty and yields no ids. There are no special tokens. The chunk size
    and overlap only affect how the work is distributed, never the resulting ids.
    """
    if not 16 <= overlap_bytes <= chunk_bytes:
        raise ValueError("overlap_bytes must be at least 16 and at most chunk_bytes")
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        build_bpe_encoder(ranks)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    is_long = F.octet_length("text") > chunk_bytes + overlap_bytes
    long_texts = checkpoint_to_parquet(
        texts.where(is_long).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.col("text").cast("binary").alias("bytes"),
        )
    )
    spans = _split_into_spans(
        long_texts, _find_sync_offsets(long_texts, chunk_bytes, overlap_bytes)
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "ids")))
    reassembled = (
        _encode_pieces(spans.repartition("row", "start"), encoder_broadcast)
        .repartition("row")
        .groupBy("row", "doc_id")
        .agg(F.flatten(sorted_spans["ids"]).alias("ids"))
    )
    return _encode_pieces(texts.where(~is_long), encoder_broadcast).union(
        reassembled.drop("row")
    )


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to concatenated raw bytes, or null if any id is out of vocabulary.

    A slice of a text's ids may not decode to valid UTF-8. A null list is treated as empty.
    """
    token_table = build_token_table(ranks)

    def decode_batch(token_ids: Ragged) -> pa.Array:
        in_vocab = (token_ids.values >= 0) & (token_ids.values < len(token_table))
        token_bytes = token_table.take(
            pa.array(token_ids.values, pa.int32(), mask=~in_vocab)
        )
        return pc.binary_join(token_ids.to_arrow(token_bytes), b"")

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        token_ids = Ragged.of_arrow(id_lists)
        batches = runs(token_ids.sizes, _IDS_PER_BATCH)
        return pa.concat_arrays([decode_batch(token_ids[batch]) for batch in batches])

    return decode_ids(ids)


def pack_token_ids(ids: Column | str) -> Column:
    """Pack token ids as little-endian uint32, the format that training data loaders memory-map."""

    @F.arrow_udf("binary")
    def pack_ids(id_lists: pa.Array) -> pa.Array:
        token_ids = Ragged.of_arrow(id_lists)
        buffers = (4 * token_ids.offsets).astype(np.int32), token_ids.values.astype(
            "<u4"
        )
        return pa.Array.from_buffers(
            pa.binary(), len(token_ids), [None, *map(pa.py_buffer, buffers)]
        )

    return pack_ids(ids)


def _find_sync_offsets(
    long_texts: DataFrame, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Return the sorted byte offsets at which adjacent chunks resynchronise, for each ``row``."""
    pre_tokenizer = tiktoken_pre_tokenizer()

    @F.arrow_udf("array<long>")
    def find_overlap_boundaries(starts: pa.Array, chunks: pa.Array) -> pa.Array:
        boundaries = []
        for start, chunk in zip(starts.to_pylist(), chunks):
            offsets = pre_tokenizer.cut_points(chunk.as_py())
            boundaries.append(
                start + offsets[(offsets < overlap_bytes) | (offsets >= chunk_bytes)]
            )
        return pa.array(boundaries, pa.list_(pa.int64()))

    starts = F.sequence(
        F.lit(0), F.length("bytes") - overlap_bytes - 1, F.lit(chunk_bytes)
    )
    chunk = F.substring("bytes", F.col("start") + 1, chunk_bytes + overlap_bytes).alias(
        "chunk"
    )
    chunks = long_texts.withColumn("start", F.explode(starts)).select(
        "row", "start", chunk
    )
    previous_cuts = F.lag("cuts").over(Window.partitionBy("row").orderBy("start"))
    return (
        chunks.repartition("row", "start")
        .select("row", "start", find_overlap_boundaries("start", "chunk").alias("cuts"))
        .select(
            "row", F.array_min(F.array_intersect("cuts", previous_cuts)).alias("seam")
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("seam")).cast("array<int>").alias("seams"))
    )


def _split_into_spans(long_texts: DataFrame, sync_offsets: DataFrame) -> DataFrame:
    bounds = F.arrays_zip(
        F.array_prepend("seams", 0).alias("start"),
        F.array_append("seams", F.length("bytes")).alias("end"),
    )
    span = F.substring("bytes", F.col("start") + 1, F.col("end") - F.col("start"))
    return (
        long_texts.join(sync_offsets.hint("shuffle_hash"), "row")
        .select("row", "doc_id", "bytes", F.inline(bounds))
        .select("row", "doc_id", "start", span.cast("string").alias("text"))
    )


def _encode_pieces(spans: DataFrame, encoder_broadcast: Broadcast) -> DataFrame:
    """Replace the ``text`` column with its token ``ids``."""
    pre_tokenizer = tiktoken_pre_tokenizer()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_piece = _PieceIdCache(encoder_broadcast.value).__getitem__
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            packed = [
                b"".join(map(encode_piece, pre_tokenizer.split(text))) for text in texts
            ]
            ids = np.frombuffer(b"".join(packed), np.int32)
            id_lists = Ragged.of_sizes(
                ids, [len(text_ids) // ids.itemsize for text_ids in packed]
            )
            yield batch.drop_columns("text").append_column("ids", id_lists.to_arrow())

    result = spans.withColumn("ids", F.lit(None).cast("array<int>")).drop("text")
    return spans.mapInArrow(encode_batches, result.schema)


class _PieceIdCache(dict):
    """A size-bounded cache of packed token ids by piece. Only short pieces are cached."""

    def __init__(self, encoder: tiktoken.Encoding):
        super().__init__()
        self._merge = encoder.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._merge(piece)).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids
