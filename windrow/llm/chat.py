"""Parse plain-text transcripts into turns and render them in a canonical chat format.

A hidden Markov model labels each line with its role and with whether it opens a turn or continues
one. Its emissions are the speaker marker and the shape of the line. Viterbi decoding combines these
with the transition probabilities, so it can infer roles for speakers identified only by name, and
ignore a line such as ``Note: ...`` that only looks like a marker.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from windrow.llm.chat_lines import (
    LINE_BREAK_PATTERN,
    Features,
    Line,
    extract_line_features,
)
from windrow.llm.hmm import viterbi
from windrow.llm.ragged import slice_batches
from windrow.llm.tables import sanitize_text
from windrow.sources.scratch import checkpoint_to_parquet

ROLES = ("user", "assistant", "system")

# The control tokens of the ChatML format.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_UNKNOWN = "<unknown>"
_PREVIOUS_STATE = "previous_state"
_PSEUDO_COUNT = 0.1

# Probability mass spread uniformly over each distribution, so one rare event can't rule out a path.
# Speaker names are exempt: a known name should outweigh an unusual turn order.
_NOISE = 0.01

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. State ``2 * r`` opens a turn of role ``r``; ``2 * r + 1`` continues it.

    ``emissions`` has one table per ``Features`` field, mapping values to log probabilities by state.
    """

    roles: Sequence[str]
    start: np.ndarray
    transition: np.ndarray
    emissions: Sequence[Mapping[str, np.ndarray]]

    def emission(self, features: Features) -> np.ndarray:
        """Return emission log probabilities by state, assuming conditionally independent features."""
        tables = zip(self.emissions, features)
        return sum(table.get(value, table[_UNKNOWN]) for table, value in tables)


def fit_transcript_model(
    examples: DataFrame,
    roles: Sequence[str] = ROLES,
    min_speaker_count: int = 5,
    max_speakers: int = 2000,
) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions over all labelled transcripts.

    ``examples`` has ``transcript`` and ``openings``, an array of ``line`` (zero-based) and ``role``
    for each turn. Lines before the first opening, and turns of other roles, are ignored.
    Speakers seen fewer than ``min_speaker_count`` times, or outside the ``max_speakers`` most
    frequent, are pooled into an unknown bucket that is also used for unseen speakers.
    """

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "transcript"):
            event_counts = Counter(
                e
                for row in batch.to_pylist()
                for e in _extract_training_events(**row, roles=roles)
            )
            if event_counts:
                columns = [*zip(*event_counts), event_counts.values()]
                yield pa.record_batch(
                    list(map(list, columns)), ["feature", "value", "state", "n"]
                )

    counts = checkpoint_to_parquet(
        examples.select(sanitize_text("transcript").alias("transcript"), "openings")
        .mapInArrow(count_events, "feature string, value string, state long, n long")
        .groupBy("feature", "value", "state")
        .agg(F.sum("n").alias("n"))
    )
    is_speaker = (F.col("feature") == "speaker") & (F.col("value") != "")
    speakers = counts.where(is_speaker).groupBy("value").agg(F.sum("n").alias("n"))
    speakers = speakers.where(F.col("n") >= min_speaker_count).orderBy(
        F.desc("n"), "value"
    )
    vocab = [row.value for row in speakers.limit(max_speakers).collect()]
    value = F.when(is_speaker & ~F.col("value").isin(*vocab), _UNKNOWN).otherwise(
        F.col("value")
    )
    return _estimate_model(
        counts.groupBy("feature", value, "state").sum("n").collect(), roles
    )


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add or replace ``turns``: the ``role`` and ``text`` of each turn of ``transcript``.

    Each turn is stripped of its marker and surrounding whitespace, and line breaks are normalised
    to ``\\n``. Text before the first marker is also a turn. A null or blank transcript has no
    turns. Rows are parsed independently, including duplicates.
    """

    @F.arrow_udf(from_arrow_type(_TURNS_TYPE))
    def parse_turns(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        parsed = (
            turns
            for batch in batches
            for turns in _parse_batch(batch["text"].to_pylist(), model)
        )
        return pa.array(parsed, _TURNS_TYPE)

    return transcripts.withColumn("turns", parse_turns(sanitize_text("transcript")))


def render_chat(turns: Column | str) -> Column:
    """Render an array of ``role`` and ``text`` structs as ChatML. Nulls are treated as empty.

    Control tokens inside a turn are escaped with a space, so its text cannot inject another turn.
    """

    def render_turn(turn: Column) -> Column:
        content = F.concat(
            sanitize_text(turn["role"]), F.lit("\n"), sanitize_text(turn["text"])
        )
        escaped = F.regexp_replace(content, r"<(?=\|im_(?:start|end)\|>)", "< ")
        return F.concat(F.lit(TURN_START), escaped, F.lit(f"{TURN_END}\n"))

    return F.concat_ws("", F.transform(turns, render_turn))


def _extract_training_events(
    transcript: str, openings: list | None, roles: Sequence[str]
) -> Iterator[tuple]:
    """Yield ``(feature, value, state)`` for each emission and transition of a labelled transcript."""
    role_by_line = {
        opening["line"]: opening["role"] for opening in openings or () if opening
    }
    role, previous_state = None, ""
    for line in extract_line_features(re.split(LINE_BREAK_PATTERN, transcript)):
        role = role_by_line.get(line.number, role)
        if role in roles:
            state = 2 * roles.index(role) + (line.number not in role_by_line)
            observations = {**line.features._asdict(), _PREVIOUS_STATE: previous_state}
            yield from (
                (feature, value, state) for feature, value in observations.items()
            )
            previous_state = str(state)


def _estimate_model(counts: Sequence[tuple], roles: Sequence[str]) -> TranscriptModel:
    states = np.arange(2 * len(roles))
    tables = {
        feature: {_UNKNOWN: np.zeros(len(states))} for feature in Features._fields
    }
    tables[_PREVIOUS_STATE] = {
        str(state): np.zeros(len(states)) for state in ("", *states)
    }
    for feature, value, state, n in sorted(counts):
        tables[feature].setdefault(value, np.zeros(len(states)))[state] += n

    transitions = np.array(list(tables.pop(_PREVIOUS_STATE).values())) + _PSEUDO_COUNT
    transitions = _log_probabilities(transitions.T, _NOISE).T
    # A turn can be continued only by the role that opened it. Row 0 is the start distribution.
    previous_role = np.append(-1, states // 2)[:, None]
    transitions[(states % 2 == 1) & (states // 2 != previous_role)] = -np.inf
    emissions = [
        _emission_table(table, 0.0 if feature == "speaker" else _NOISE)
        for feature, table in tables.items()
    ]
    return TranscriptModel(roles, transitions[0], transitions[1:], emissions)


def _emission_table(
    table: Mapping[str, np.ndarray], noise: float
) -> dict[str, np.ndarray]:
    """Convert one feature's counts to emission log probabilities.

    Each state is smoothed towards the pooled distribution of its type: opening or continuation.
    """
    counts = np.array(list(table.values()))
    pooled = counts.reshape(len(table), -1, 2).sum(axis=1) + _PSEUDO_COUNT
    smoothed = counts + _PSEUDO_COUNT * np.tile(
        pooled / pooled.sum(axis=0), counts.shape[1] // 2
    )
    return dict(zip(table, _log_probabilities(smoothed, noise)))


def _log_probabilities(counts: np.ndarray, noise: float) -> np.ndarray:
    """Normalise each column, mix in uniform ``noise`` and return log probabilities."""
    return np.log((1 - noise) * counts / counts.sum(axis=0) + noise / len(counts))


def _parse_batch(
    transcripts: list[str], model: TranscriptModel
) -> Iterator[list[tuple[str, str]]]:
    split_texts = [
        re.split(LINE_BREAK_PATTERN, text) if text else []
        for text in map(str.strip, transcripts)
    ]
    sequences = [list(extract_line_features(raw_lines)) for raw_lines in split_texts]
    observations = [line.features for lines in sequences for line in lines]
    emission_by_features = {
        features: model.emission(features) for features in set(observations)
    }
    emission = np.array([emission_by_features[features] for features in observations])
    offsets = np.cumsum([0, *map(len, sequences)])
    states = viterbi(
        model.start, model.transition, emission.reshape(-1, len(model.start)), offsets
    )
    for raw_lines, lines, (start, end) in zip(
        split_texts, sequences, pairwise(offsets)
    ):
        yield _build_turns(raw_lines, lines, states[start:end], model.roles)


def _build_turns(
    raw_lines: list[str], lines: list[Line], states: np.ndarray, roles: Sequence[str]
) -> list[tuple[str, str]]:
    openings = [
        (line, roles[state // 2])
        for line, state in zip(lines, states)
        if state % 2 == 0
    ]
    ends = [*(line.number for line, _ in openings[1:]), len(raw_lines)]
    return [
        (role, "\n".join([line.body, *raw_lines[line.number + 1 : end]]).strip())
        for (line, role), end in zip(openings, ends)
    ]
