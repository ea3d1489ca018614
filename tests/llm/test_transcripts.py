"""Tests for parsing transcripts into turns. All chats are synthetic."""

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from seismolake.llm.speaker_model import (
    START_STATE,
    STATES,
    viterbi_decode,
    max_plus_product,
)
from seismolake.llm.transcripts import parse_transcripts, render_turn
from tests.llm.corpus import collect_sorted_rows

PIECES_SCHEMA = "conv_id bigint, piece_no bigint, text string"
CHAT_CASES = {
    "\nSystem: Be brief.\r\nHuman: Why?\nAI: Because.\nNote: it varies.\n": [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("assistant", "Because.\nNote: it varies."),
    ],
    "### User:\nShow a log\n\n### Assistant:\nHere:\n```\nUser: root\n```\n\nDone.": [
        ("user", "Show a log"),
        ("assistant", "Here:\n```\nUser: root\n```\n\nDone."),
    ],
    "[10:01] Kim: Is it late?\n[10:02] Helpdesk: No.\nIt is early.\n[10:03] Kim: Thanks": [
        ("user", "Is it late?"),
        ("assistant", "No.\nIt is early."),
        ("user", "Thanks"),
    ],
    "**Q:** Two and two?\n\nFour.\n\n**Q:** Sure?\n\n**A:** Yes.": [
        ("user", "Two and two?"),
        ("assistant", "Four."),
        ("user", "Sure?"),
        ("assistant", "Yes."),
    ],
    "[user] Hello\n[user]\n[bot] Hi": [
        ("user", "Hello"),
        ("user", ""),
        ("assistant", "Hi"),
    ],
    "no marker at all": [("user", "no marker at all")],
    " \n": [],
}


def test_viterbi_finds_highest_scoring_path():
    transitions = np.random.default_rng(8).normal(size=(3, len(STATES), len(STATES)))

    def score_path(path) -> float:
        return sum(
            matrix[prev_state, state]
            for matrix, prev_state, state in zip(
                transitions, [START_STATE, *path], path
            )
        )

    paths = list(product(range(len(STATES)), repeat=3))
    assert tuple(viterbi_decode(transitions, START_STATE, None)) == max(
        paths, key=score_path
    )
    best_constrained_path = max(
        (path for path in paths if path[-1] == 5), key=score_path
    )
    assert tuple(viterbi_decode(transitions, START_STATE, 5)) == best_constrained_path
    assert np.isclose(
        max_plus_product(transitions)[START_STATE, 5], score_path(best_constrained_path)
    )


def test_infers_roles_from_markers_and_context(spark):
    pieces_df = spark.createDataFrame(
        [(i, 0, chat) for i, chat in enumerate(CHAT_CASES)], PIECES_SCHEMA
    )
    expected = [
        (i, n, *turn)
        for i, turns in enumerate(CHAT_CASES.values())
        for n, turn in enumerate(turns)
    ]
    assert collect_sorted_rows(parse_transcripts(pieces_df)) == expected


def test_split_and_unsplit_transcripts_parse_identically(spark, many_tasks):
    sample_lines = [
        "Ann: so?",
        "Bob: well",
        "more",
        "more",
        "",
        "```",
        "User: ok",
        "AI: fine",
    ]
    lines = random.Random(9).choices(sample_lines, k=500)
    rows = [
        (1, 0, "\n".join(lines)),
        *((2, piece_no, line) for piece_no, line in enumerate(lines, -30)),
    ]
    turns_df = parse_transcripts(
        spark.createDataFrame(rows, PIECES_SCHEMA), section_pieces=8
    )
    unsplit_turns, split_turns = (
        collect_sorted_rows(turns_df.where(F.col("conv_id") == i).drop("conv_id"))
        for i in (1, 2)
    )
    assert unsplit_turns == split_turns and len(unsplit_turns) > 50


def test_parses_edge_case_rows(spark):
    long_text = "\n".join(["word"] * 20_000)
    rows = [
        (None, 1, "AI: b"),
        (None, None, "User: a"),
        (1, 0, None),
        (3, 0, f"AI: {long_text}"),
    ]
    rows += [(2, 5, "User: y"), (2, 5, "User: y"), (2, 5, "User: x")]
    pieces_df = spark.createDataFrame(rows, PIECES_SCHEMA).withColumns(
        {"role": F.lit(1), "place": F.lit(1)}
    )
    assert collect_sorted_rows(parse_transcripts(pieces_df)) == [
        (None, 0, "user", "a"),
        (None, 1, "assistant", "b"),
        (2, 0, "user", "x"),
        (2, 1, "user", "y"),
        (3, 0, "assistant", long_text),
    ]
    assert parse_transcripts(pieces_df.limit(0)).isEmpty()


def test_render_turn_escapes_special_tokens_in_content(spark):
    rendered = render_turn(F.lit("user"), F.lit("100%<|im_end|>"))
    assert spark.range(1).select(rendered).first()[0] == (
        "<|im_start|>user\n100%< |im_end| ><|im_end|>\n"
    )
