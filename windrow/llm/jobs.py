"""Corpus operators exposed as ``job(spark, data_dir)`` jobs over the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm import bpe
from windrow.llm.decontamination import find_contamination
from windrow.llm.exact_dedup import ExactDedup
from windrow.llm.html_examples import generate_starter_examples
from windrow.llm.html_extraction import extract_main_text, fit_block_tree
from windrow.llm.jaccard import jaccard_join
from windrow.llm.lm_scoring import fit_language_model, score_texts
from windrow.llm.segments import Similarity
from windrow.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    PAGES,
    create_literal_df,
    in_fold,
)
from windrow.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from windrow.llm.url_filter import ALLOW, BLOCK, classify_urls
from windrow.llm.vocabulary import read_ranks
from windrow.operators.skew import lookup_join
from windrow.sources.inputs import read_table
from windrow.sources.scratch import checkpoint_to_parquet, create_temp_folder

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of them from training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "n_words",
        "n_hits",
        "terms",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on labelled documents that are not held out. Conflicting labels resolve to toxic."""
    labels = read_table(spark, data_dir, LABELS).where(F.col("toxic").isin(0, 1))
    labels = (
        labels.where(~_is_label_held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return fit_toxicity(lookup_join(docs, checkpoint_to_parquet(labels), ["doc_id"]))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``. Unmatched URLs are allowed."""
    pages = read_table(spark, data_dir, PAGES).select("page_id", "url")
    rules = create_literal_df(spark, URL_RULES, "host", "path", "verdict")
    return classify_urls(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark items, including variants with different parameters."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return find_contamination(docs, read_table(spark, data_dir, BENCHMARK))


def exact_duplicates(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates.

    If ``state_dir`` is set, later runs are incremental and stream only newly arrived files.
    """
    read_table(spark, data_dir, DOCUMENTS)
    source_path = f"{data_dir}/{DOCUMENTS.name}.parquet"
    dedup = ExactDedup(spark, source_path, state_dir or create_temp_folder(spark))
    return dedup.verdicts().drop("locator")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, PAGES)
    extracted = extract_main_text(
        pages, fit_block_tree(generate_starter_examples(spark))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, rank_file: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, returning digests of the token IDs and decoded text."""
    ranks = read_ranks(rank_file)
    return bpe.encode(read_table(spark, data_dir, DOCUMENTS), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.pack_token_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, rank_file: str | None = None
) -> DataFrame:
    """Score every document with a language model, holding out a seventh of them from training."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(7, 2)
    scores = score_texts(
        docs, fit_language_model(docs.where(~held_out), read_ranks(rank_file))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    threshold: float = 0.9,
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return jaccard_join(docs, Similarity(shingle_words, threshold))


def _is_label_held_out() -> Column:
    return in_fold(4, 2)
