"""Convert raw documents to training token ids in five sequential stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. The first four stages filter ``docs``, leaving
the retained rows and the schema unchanged. Null text is treated as empty, a null id is treated like
any other id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm import bpe
from windrow.llm.decontamination import drop_contaminated
from windrow.llm.exact_dedup import drop_exact_duplicates
from windrow.llm.jaccard import drop_near_duplicates
from windrow.llm.jobs import train_toxicity_model
from windrow.llm.segments import Similarity
from windrow.llm.tables import BENCHMARK, DOCUMENTS
from windrow.llm.toxicity import drop_toxic
from windrow.llm.vocabulary import read_ranks
from windrow.sources.inputs import read_table
from windrow.sources.scratch import checkpoint_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest-id row per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as byte-level BPE ``ids``, with a decoded-text checksum for validation.

    The ids are checkpointed before decoding so that each task needs one Python worker, not two.
    """
    ranks = read_ranks()
    return checkpoint_to_parquet(bpe.encode(docs, ranks)).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
