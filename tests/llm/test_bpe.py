"""Test chunked BPE encoding against unchunked tiktoken output, and round-trip decoding."""

import hashlib
import random
import struct
from collections import Counter

import pytest
import tiktoken

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, count_rows_by, make_df, read
from windrow.llm import bpe, jobs
from windrow.llm.pretokens import SPLIT_PATTERN, tiktoken_pre_tokenizer
from windrow.llm.vocabulary import read_ranks

# Fragments that stress chunk boundaries. The last is a letter only in the latest Unicode version.
FRAGMENTS = [
    *"'sltrve1!é日😀 \n\t\u00a0",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
    "\U000323b0",
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def whole(ranks):
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize(
    ("chunk_bytes", "overlap_bytes"), [(16, 16), (61, 24), (32_768, 256)]
)
def test_matches_tiktoken_and_round_trips_at_any_chunk_size(
    spark, ranks, whole, chunk_bytes, overlap_bytes
):
    rng = random.Random(chunk_bytes)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(200))) for _ in range(600)]
    texts += [f"start {fragment * 300} end" for fragment in FRAGMENTS]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    encoded_df = bpe.encode(make_df(spark, rows), ranks, chunk_bytes, overlap_bytes)
    actual = encoded_df.select("doc_id", "ids", bpe.decode("ids", ranks)).collect()
    assert Counter(
        (doc_id, tuple(ids), bytes(text)) for doc_id, ids, text in actual
    ) == Counter(
        (doc_id, tuple(whole(text)), (text or "").encode()) for doc_id, text in rows
    )


def test_cut_points_follow_non_whitespace_pretokens_and_avoid_chunk_end():
    chunk = "éone two\n\nthree we'll go on".encode()[1:]
    assert tiktoken_pre_tokenizer().cut_points(chunk).tolist() == [4, 8, 15, 18]


def test_decodes_and_packs_raw_token_ids(spark, ranks):
    rows = [
        ([ranks[b"\xe6"], ranks[b"a"]],),
        ([],),
        (None,),
        ([len(ranks)],),
        ([-1],),
        ([None],),
    ]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded = [row[0] for row in ids_df.select(bpe.decode("ids", ranks)).collect()]
    assert decoded == [b"\xe6a", b"", b"", None, None, None]
    packed_df = spark.createDataFrame([([1, 65_536],)], "ids array<int>").select(
        bpe.pack_token_ids("ids")
    )
    assert packed_df.first()[0] == b"\x01\x00\x00\x00\x00\x00\x01\x00"


def test_handles_empty_input_and_rejects_invalid_overlap(spark, ranks):
    assert bpe.encode(make_df(spark, []), ranks).count() == 0
    with pytest.raises(ValueError, match="overlap"):
        bpe.encode(make_df(spark, []), ranks, 100, 101)


def test_job_digests_match_reference(spark, fleet_dir, whole):
    def compute_expected(text: str) -> tuple:
        ids = whole(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    documents = read(fleet_dir, "documents").to_pylist()
    result_df = jobs.bpe_round_trip(spark, fleet_dir)
    assert count_rows_by(result_df, "*") == Counter(
        (doc["doc_id"], *compute_expected(doc["text"])) for doc in documents
    )
