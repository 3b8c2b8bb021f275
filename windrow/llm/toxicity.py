"""Score texts for toxicity by their density of weighted lexicon terms.

``fit_toxicity`` extends a lexicon from labelled texts and calibrates the score. It uses the full
dataset: Spark counts the words, and only the selected terms and a histogram are collected.
``score_toxicity`` runs in a single pass without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.folding import fold
from windrow.llm.lexicon import Lexicon, LexiconMatcher, starter_lexicon
from windrow.llm.ragged import hash_strings, slice_batches, split_words, window_hashes
from windrow.llm.tables import nest_input_row, unnest_input_row, sanitize_text
from windrow.sources.scratch import checkpoint_to_parquet

DEFAULT_THRESHOLD = 0.3

# Added to every text's word count to avoid extreme densities for very short texts.
_SMOOTHING_WORDS = 20
_STEM_LENGTHS = range(4, 9)
_MIN_ENDINGS = 3

# Uncalibrated intercept and slope: one full-weight term in 250 words is borderline.
_DEFAULT_LOGISTIC_COEFFS = (-4.0, 2.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic coefficients that map log term density to a probability."""

    lexicon: Lexicon
    intercept: float = _DEFAULT_LOGISTIC_COEFFS[0]
    slope: float = _DEFAULT_LOGISTIC_COEFFS[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score`` (0 to 1), ``n_words``, ``n_hits`` and the distinct ``terms``.

    Only ``text`` is read, and rows are scored independently, including duplicates. Null or empty
    text gets the same score as any text with no matches.
    """
    # Store the match struct in ``score`` temporarily to avoid colliding with other input columns.
    match = F.col("score")
    logit = model.intercept + model.slope * _log_density(match)
    return docs.withColumn(
        "score", _match_terms(sanitize_text(), model.lexicon)
    ).withColumns(
        {
            "score": 1 / (1 + F.exp(-logit)),
            "n_words": match["n_words"],
            "n_hits": match["n_hits"],
            "terms": match["terms"],
        }
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    scored = score_toxicity(nest_input_row(docs, text=F.col("text")), model)
    return unnest_input_row(scored.where(F.col("score") < threshold))


def fit_toxicity(
    examples: DataFrame,
    lexicon: Lexicon | None = None,
    max_terms: int = 20_000,
    min_lift: float = 20.0,
) -> ToxicityModel:
    """Fit a model on ``text`` and ``toxic`` (0 or 1), ignoring rows with any other label.

    ``lexicon`` (the starter lexicon by default) is extended with statistically significant words
    and stems that are at least ``min_lift`` times as frequent in toxic text as in clean text. At
    most ``max_terms`` are selected, ranked by log-likelihood ratio. No terms are learned unless
    both classes are present.
    """
    labelled = examples.where(F.col("toxic").isin(0, 1)).select(
        sanitize_text().alias("text"), (F.col("toxic") == 1).alias("toxic")
    )
    learned_terms = _learn_terms(
        checkpoint_to_parquet(_count_words_by_label(labelled)), max_terms, min_lift
    )
    extended_lexicon = (lexicon or starter_lexicon()).plus(learned_terms)
    return ToxicityModel(extended_lexicon, *_calibrate(labelled, extended_lexicon))


def _match_terms(text: Column, lexicon: Lexicon) -> Column:
    fields = {"weight": pa.float64(), "n_words": pa.int64(), "n_hits": pa.int64()}
    result_type = pa.struct({**fields, "terms": pa.list_(pa.string())})

    @F.arrow_udf("weight double, n_words long, n_hits long, terms array<string>")
    def match_lexicon(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                (_summarise_matches(matcher, fold(text.as_py())) for text in texts),
                result_type,
            )

    return match_lexicon(text)


def _summarise_matches(
    matcher: LexiconMatcher, normalised: str
) -> tuple[float, int, int, list[str]]:
    hits = matcher.find(normalised)
    n_words = normalised.count(" ") + bool(normalised)
    return sum(weight for _, weight in hits), n_words, len(hits), sorted(dict(hits))


def _log_density(match: Column) -> Column:
    """Return ``log1p`` of the matched weight per thousand words."""
    return F.log1p(1000 * match["weight"] / (match["n_words"] + _SMOOTHING_WORDS))


def _count_words_by_label(labelled: DataFrame) -> DataFrame:
    """Compute the ``clean`` and ``toxic`` document frequencies of each normalised ``word``.

    The toxic count is capped at the word's number of distinct contexts (pairs of neighbouring
    words) in toxic texts, so duplicates of one toxic text do not make its benign words look toxic.
    """
    contexts = labelled.mapInArrow(
        _extract_word_contexts, "word string, setting long, toxic long, clean long"
    )
    toxic = F.least(F.sum("toxic"), F.count_distinct("setting"))
    return contexts.groupBy("word").agg(
        toxic.alias("toxic"), F.sum("clean").alias("clean")
    )


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    names = ["word", "setting", "toxic", "clean"]
    for batch in slice_batches(batches):
        vocabulary, words = split_words(
            pa.array(map(fold, batch["text"].to_pylist()), pa.string())
        )
        is_toxic, vocab_size = batch["toxic"].to_numpy(zero_copy_only=False), len(
            vocabulary
        )

        distinct = words.distinct()
        in_toxic = is_toxic[distinct.owners]
        ids_by_label = distinct.values[in_toxic], distinct.values[~in_toxic]
        doc_counts = (np.bincount(ids, minlength=vocab_size) for ids in ids_by_label)
        yield pa.record_batch(
            [vocabulary, pa.nulls(vocab_size, pa.int64()), *doc_counts], names
        )

        # Zero-pad each text so that its first and last words also have two neighbours.
        toxic = words.where(is_toxic[words.owners])
        padded = np.insert(hash_strings(vocabulary)[toxic.values], toxic.offsets, 0)
        trigram_hashes = window_hashes(padded, 3)[
            np.arange(len(toxic.values)) + toxic.owners
        ]
        contexts, first = np.unique(trigram_hashes.view(np.int64), return_index=True)
        zeros = np.zeros_like(first)
        yield pa.record_batch(
            [vocabulary.take(toxic.values[first]), contexts, zeros, zeros], names
        )


def _learn_terms(
    word_counts: DataFrame, max_terms: int, min_lift: float
) -> dict[str, float]:
    n_words, total_toxic, total_clean = word_counts.agg(
        F.count("*"), *_label_count_aggs()
    ).first()
    if not total_toxic or not total_clean:
        return {}
    word = F.col("word")
    toxic = F.col("toxic")
    clean = F.col("clean")
    stems = (
        F.when(
            F.length(word) >= length, F.concat(F.left(word, F.lit(length)), F.lit("*"))
        )
        for length in reversed(_STEM_LENGTHS)
    )
    words = word_counts.withColumn("terms", F.array_compact(F.array(word, *stems)))

    # Multiple testing: a log-likelihood ratio of up to about log(n_words) can occur by chance.
    llr = _log_likelihood_ratio(toxic, clean, total_toxic / (total_toxic + total_clean))
    meets_min_lift = toxic / total_toxic >= min_lift * clean / total_clean
    # A stem generalises to unseen suffixes only if it has been observed with several.
    generalises = ~F.col("term").endswith("*") | (F.col("endings") >= _MIN_ENDINGS)
    candidates = dict(
        words.withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(*_label_count_aggs(), F.count_if(toxic > 0).alias("endings"))
        .where(meets_min_lift & generalises & (llr > math.log(n_words)))
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
        .select("term", toxic / (toxic + clean + 1))
        .collect()
    )
    return _compute_term_weights(words, candidates, meets_min_lift, max_terms)


def _compute_term_weights(
    words: DataFrame,
    candidates: dict[str, float],
    meets_min_lift: Column,
    max_exceptions: int,
) -> dict[str, float]:
    """Weight each term using the words for which it is the longest match, mirroring the matcher.

    Matched words below the minimum lift become exceptions: terms with zero weight.
    """
    longest_match = F.get(F.filter("terms", lambda term: term.isin(*candidates)), 0)
    matched = words.withColumn("term", longest_match).dropna(subset="term")
    weights = dict(candidates)
    for term, toxic, clean in (
        matched.groupBy("term").agg(*_label_count_aggs()).collect()
    ):
        weights[term] = (toxic + candidates[term]) / (toxic + clean + 1)
    benign = (
        matched.where(~meets_min_lift)
        .orderBy(F.desc("clean"), "word")
        .limit(max_exceptions)
    )
    return weights | {row.word: 0.0 for row in benign.collect()}


def _label_count_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "clean")]


def _log_likelihood_ratio(toxic: Column, clean: Column, toxic_prior: float) -> Column:
    def llr_term(count: Column, prior: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (toxic + clean) / prior)
        ).otherwise(0.0)

    return llr_term(toxic, toxic_prior) + llr_term(clean, 1 - toxic_prior)


def _calibrate(labelled: DataFrame, lexicon: Lexicon) -> tuple[float, float]:
    """Fit a logistic regression on a log-density histogram, regularised towards the defaults."""
    matched = labelled.select(
        _match_terms(F.col("text"), lexicon).alias("match"), "toxic"
    )
    histogram = matched.groupBy(F.round(_log_density(F.col("match")), 2)).agg(
        F.count("*"), F.count_if("toxic")
    )
    density, total, toxic = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    features = np.column_stack([np.ones_like(density), density])
    prior = np.array(_DEFAULT_LOGISTIC_COEFFS)
    coeffs = prior
    for _ in range(100):
        prob = 1 / (1 + np.exp(-features @ coeffs))
        gradient = features.T @ (total * prob - toxic) + coeffs - prior
        hessian = features.T * (total * prob * (1 - prob)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coeffs = coeffs - step / max(1.0, 2 * np.abs(step).max())
    return float(coeffs[0]), float(coeffs[1])
