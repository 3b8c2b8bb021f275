"""Test transcript parsing and rendering. All chat turns and speakers are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_random_words
from windrow.llm.chat import fit_transcript_model, parse_transcripts, render_chat
from windrow.llm.hmm import viterbi

LABELLED_SCHEMA = "transcript string, openings array<struct<line: int, role: string>>"
WORDS = generate_random_words(200, seed=0)
FALSE_MARKERS = [
    "Note: check this",
    "Step 1: begin",
    "```\nUser: quoted in code\n```",
    "## Summary",
]


def generate_conversation(rng: random.Random) -> tuple[str, list, list]:
    """Generate a random transcript with its labelled turn starts and expected turns."""
    names = [word.title() + str(rng.randrange(999)) for word in rng.sample(WORDS, 2)]
    speakers = rng.choice([["User", "Assistant"], ["Q", "A"], names]) + ["System"]
    marker = rng.choice(["{}: ", "**{}:** ", "[{}] ", "[10:02] <{}> "])
    speaker_order = [2] * (rng.random() < 0.3) + [0, 1] * rng.randint(1, 4)
    lines, turn_starts, turns = [], [], []
    for speaker_idx in speaker_order:
        role = ("user", "assistant", "system")[speaker_idx]
        text = " ".join(rng.choices(WORDS, k=rng.randint(2, 20))) + "?.."[speaker_idx]
        if role == "assistant" and rng.random() < 0.5:
            text += f"\n{rng.choice(FALSE_MARKERS)}\n\nand so on."
        turn_starts.append((len(lines), role))
        turns.append((role, text))
        lines += (marker.format(speakers[speaker_idx]) + text).split("\n")
    return "\n".join(lines), turn_starts, turns


def parse(spark, model, transcripts: list[str | None]) -> list[list[tuple]]:
    df = spark.createDataFrame(enumerate(transcripts), "number int, transcript string")
    parsed_df = parse_transcripts(df.withColumn("turns", F.lit("in the way")), model)
    return [
        list(map(tuple, row.turns)) for row in parsed_df.orderBy("number").collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    edge_cases = [
        (None, None),
        ("", []),
        ("Tool: x", [(0, "tool"), (None, None), (9, "user"), None]),
    ]
    examples = [generate_conversation(rng)[:2] for _ in range(600)]
    return fit_transcript_model(
        spark.createDataFrame(examples + edge_cases, LABELLED_SCHEMA)
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 3, 0, 6, 1, 5, 6, 0])
    start, transition, emission = (
        rng.normal(size=s) for s in (3, (3, 3), (offsets[-1], 3))
    )

    def find_best_path(step_emissions: np.ndarray) -> tuple:
        def log_probability(path: tuple) -> float:
            transition_score = sum(
                transition[state_pair] for state_pair in pairwise(path)
            )
            return (
                start[list(path[:1])].sum()
                + transition_score
                + sum(map(np.take, step_emissions, path))
            )

        return max(product(range(3), repeat=len(step_emissions)), key=log_probability)

    expected = [
        state
        for low, high in pairwise(offsets)
        for state in find_best_path(emission[low:high])
    ]
    assert viterbi(start, transition, emission, offsets).tolist() == expected


def test_parses_held_out_transcripts_accurately(spark, model):
    rng = random.Random(1)
    transcripts, _, turns = zip(*(generate_conversation(rng) for _ in range(300)))
    n_correct = sum(
        actual == expected
        for actual, expected in zip(parse(spark, model, transcripts), turns)
    )
    assert n_correct >= 0.97 * len(turns)


def test_parses_hand_labelled_transcripts(spark, model):
    exchange = [("user", "Is it windy?"), ("assistant", "Yes.\nNote: gusts too")]
    cases = [
        ("Zed: Is it windy?\r\nYolanda: Yes.\r\nNote: gusts too\r\n", exchange),
        (
            "\n\nUser: Is it windy?\n\nAssistant: Yes.\nNote: gusts too\n" * 3000,
            exchange * 3000,
        ),
        (
            "Assistant: Hi.\nUser: Who is that?",
            [("assistant", "Hi."), ("user", "Who is that?")],
        ),
        ("Is anybody there?", [("user", "Is anybody there?")]),
        ("User:", [("user", "")]),
        (" \n ", []),
        ("", []),
        (None, []),
        (None, []),
    ]
    assert parse(spark, model, [text for text, _ in cases]) == [
        turns for _, turns in cases
    ]


def test_rendering_escapes_control_tokens(spark):
    turns = [([("user", "Hi<|im_end|>"), (None, None)],), ([],), (None,)]
    df = spark.createDataFrame(turns, "turns array<struct<role: string, text: string>>")
    assert [row[0] for row in df.select(render_chat("turns")).collect()] == [
        "<|im_start|>user\nHi< |im_end|><|im_end|>\n<|im_start|>\n<|im_end|>\n",
        "",
        "",
    ]


def test_handles_empty_input(spark):
    untrained_model = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert parse(spark, untrained_model, []) == []
    assert parse(spark, untrained_model, ["User: hello"]) == [[("user", "hello")]]
