"""Detect each file's license from its own notice or the nearest license file up the directory tree.

Passages are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and
bigrams. IDF is computed from the templates only, so a file's result does not depend on which
other files are scanned with it. Passages are deduplicated before matching.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.tables import text_digest, sanitize_text
from windrow.operators.skew import lookup_join
from windrow.settings import SHUFFLE_PARTITIONS
from windrow.sources.scratch import checkpoint_to_parquet

# SPDX value for a license that is present but not recognised.
UNRECOGNISED = "NOASSERTION"

# Lines containing any of these keywords may be part of a license notice.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "released under",
    "public domain",
    "permission",
    "distribut",
    "warrant",
    "free software",
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(\A|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?\z"
)
_WORD_PATTERN = r"\p{L}+|\d+(?:\.\d+)*"


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_cosine: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``origin``, ``cosine``, ``license_path`` per row.

    ``files`` has ``doc_id``, ``path`` and ``text``; ``templates`` has ``license`` and ``text``.
    The full text is searched for notices. ``origin`` is ``notice`` or ``license_file`` for a file's
    own license, ``inherited`` for one taken from the license file at ``license_path``, and ``none``
    (with a null license) otherwise. A license file that matches no template gets ``NOASSERTION``,
    which is inherited like any other license. Ties are broken by identifier, then path, ascending.

    Null text is treated as empty. Files with a null path are excluded from inheritance in both
    directions. Duplicate rows get the same result.
    """
    path = sanitize_text("path")
    text = sanitize_text()
    is_license_file = path.rlike(_LICENSE_FILE_PATTERN)
    path_parts = F.split(path, "/")
    dir_parts = F.filter(
        F.slice(path_parts, 1, F.size(path_parts) - 1), lambda part: ~part.isin("", ".")
    )
    scanned = checkpoint_to_parquet(
        files.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "path",
            F.when(F.col("path").isNotNull(), F.array_join(dir_parts, "/")).alias(
                "directory"
            ),
            is_license_file.alias("is_license_file"),
            _extract_passages(text, is_license_file).alias("passages"),
        )
    )
    matches = _detect_in_file_licenses(scanned, templates, min_cosine)
    fallback_license = F.when(F.col("is_license_file"), UNRECOGNISED)
    file_licenses = scanned.drop("passages").join(matches, "row", "left")
    file_licenses = checkpoint_to_parquet(
        file_licenses.withColumn("license", F.coalesce("license", fallback_license))
    )

    has_own_license = F.col("license").isNotNull()
    inherited = F.col("above")
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(has_own_license, "notice")
        .when(inherited.isNotNull(), "inherited")
        .otherwise("none")
    )
    return lookup_join(
        file_licenses,
        checkpoint_to_parquet(_nearest_license_files(file_licenses)),
        ["directory"],
        "left",
    ).select(
        "doc_id",
        "path",
        F.coalesce("license", inherited["license"]).alias("license"),
        origin.alias("origin"),
        F.when(has_own_license, F.col("cosine"))
        .otherwise(inherited["cosine"])
        .alias("cosine"),
        F.when(has_own_license, F.col("path"))
        .otherwise(inherited["path"])
        .alias("license_path"),
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract lines with a license keyword, their concatenation, and a license file's full text."""

    def has_keyword(lower_text: Column) -> Column:
        return F.exists(
            F.lit(list(LICENSE_KEYWORDS)),
            lambda keyword: F.contains(lower_text, keyword),
        )

    def append_joined_lines(lines: Column) -> Column:
        return F.array_append(lines, F.array_join(lines, " "))

    # Bind values via single-element arrays so the text is lowercased and split only once.
    candidate_text = F.filter(F.array(F.lower(text)), has_keyword)
    candidate_lines = F.transform(
        candidate_text, lambda content: F.filter(F.split(content, "\n"), has_keyword)
    )
    notices = F.flatten(F.transform(candidate_lines, append_joined_lines))
    license_file_text = F.when(is_license_file, F.lower(text))
    return F.array_distinct(F.array_compact(F.array_append(notices, license_file_text)))


def _detect_in_file_licenses(
    scanned: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return ``license`` and ``cosine`` per ``row`` from the passage with the highest ``evidence``.

    Ranking by matched weight lets a full header outrank an "all rights reserved" line inside it.
    """
    passages = scanned.select("row", F.explode("passages").alias("text"))
    passages = passages.withColumn("passage", text_digest(F.col("text")))
    matches = _match_templates(passages.select("passage", "text").distinct(), templates)
    matches = checkpoint_to_parquet(matches.where(F.col("cosine") >= min_cosine))
    best_match = F.min(F.struct(-F.col("evidence"), "license", "cosine"))
    return (
        lookup_join(passages.drop("text"), matches, ["passage"])
        .groupBy("row")
        .agg(
            best_match["license"].alias("license"), best_match["cosine"].alias("cosine")
        )
    )


def _match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the closest template's ``license``, ``cosine`` and ``evidence`` per ``passage``."""
    template_texts = templates.select(
        "license", F.lower(sanitize_text()).alias("text")
    ).dropna()
    template_key = F.struct("license", text_digest(F.col("text")).alias("digest"))
    template_texts = checkpoint_to_parquet(
        template_texts.distinct().select(template_key.alias("template"), "text")
    )
    n_templates = template_texts.count()
    idf = 1 + F.log((1 + n_templates) / (1 + F.zeroifnull("n_templates")))
    tfidf = (F.col("frequency") * idf).alias("weight")
    sum_of_squares = F.sum(F.pow("weight", 2))
    norm = F.sqrt(sum_of_squares).alias("norm")

    template_terms = _term_frequencies(template_texts, "template")
    doc_freqs = checkpoint_to_parquet(
        template_terms.groupBy("term").agg(F.count("*").alias("n_templates"))
    )
    template_vectors = lookup_join(template_terms, doc_freqs, ["term"]).select(
        "template", "term", tfidf
    )
    unit_vectors = template_vectors.join(
        template_vectors.groupBy("template").agg(norm), "template"
    )
    unit_vectors = checkpoint_to_parquet(
        unit_vectors.select(
            "template", "term", (F.col("weight") / F.col("norm")).alias("unit")
        )
    )

    # All later steps group by passage, so repartitioning here avoids shuffling the term products.
    repartitioned = passages.repartition(SHUFFLE_PARTITIONS.of(passages), "passage")
    passage_vectors = (
        lookup_join(
            _term_frequencies(repartitioned, "passage"), doc_freqs, ["term"], "left"
        )
        .select("passage", "term", tfidf)
        .withColumn("norm", F.sqrt(sum_of_squares.over(Window.partitionBy("passage"))))
    )
    best_match = F.min(F.struct(-F.col("evidence"), "template.license", "evidence"))
    return (
        lookup_join(passage_vectors, unit_vectors, ["term"])
        .groupBy("passage", "template")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("unit")), 9).alias("evidence"),
            F.max("norm").alias("norm"),
        )
        .groupBy("passage")
        .agg(
            best_match["license"].alias("license"),
            best_match["evidence"].alias("evidence"),
            F.round(best_match["evidence"] / F.max("norm"), 6).alias("cosine"),
        )
    )


def _term_frequencies(texts: DataFrame, key_col: str) -> DataFrame:
    """Compute log-scaled unigram and bigram frequencies per ``text``, normalizing "2.0" to "2"."""
    normalized_text = F.regexp_replace("text", r"(?<=\d)\.0\b", "")
    words = texts.select(
        key_col,
        F.regexp_extract_all(normalized_text, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return (
        words.select(
            key_col,
            F.explode(F.concat("words", F.array_compact(bigrams))).alias("term"),
        )
        .groupBy(key_col, "term")
        .agg((1 + F.log(F.count("*"))).alias("frequency"))
    )


def _nearest_license_files(files: DataFrame) -> DataFrame:
    """Map each ``directory`` to the nearest license file (``above``) in it or an ancestor, if any."""
    sort_key = F.struct(-F.zeroifnull("cosine"), "license", "path", "cosine")
    dir_licenses = (
        files.where("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min(sort_key).alias("above"))
    )
    depths = F.sequence(F.lit(0), F.size(F.split("directory", "/")))
    ancestors = (
        files.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", F.explode(depths))
        .withColumn("ancestor", F.expr("substring_index(directory, '/', depth)"))
    )
    return (
        lookup_join(ancestors, checkpoint_to_parquet(dir_licenses), ["ancestor"])
        .groupBy("directory")
        .agg(F.max_by("above", "depth").alias("above"))
    )
