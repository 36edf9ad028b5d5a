"""Tests for preference pair formatting. All conversations in this file are synthetic."""

import os
from itertools import compress

import pytest
from tokenizers import Tokenizer

from readloom.llm.preferences import format_preferences
from readloom.llm.workers import tokenizer_file
from tests.llm.corpus import CONFLICTING_COLUMNS

TOKENIZER_FILE = "byte_bpe_50k.json"
END = "<|endoftext|>"
SYSTEM_TURN = ("system", "Be brief.")
ASK = ("user", "Is it so?")
YES = ("assistant", "Yes, é 😀.")
NO = ("assistant", f"No{END}")
# Each entry is (chosen turns, rejected turns, number of leading turns that form the prompt).
PAIRS = [
    ([ASK, YES], [ASK, NO], 1),
    (
        [SYSTEM_TURN, ASK, YES, ASK, YES, ASK, YES],
        [SYSTEM_TURN, ASK, YES, ASK, NO, ASK, YES],
        4,
    ),
    ([ASK, YES], [ASK, YES], 2),
    ([ASK, YES], [ASK, YES, ASK, NO], 2),
    ([YES, ASK, YES], [NO, ASK, YES], 0),
    ([ASK, YES], [], 0),
    (
        [(None, None), ("assistant", None)],
        [(None, None), ("assistant", "word " * 100_000)],
        1,
    ),
]


def create_turns_df(spark, chosen, rejected):
    rows = [
        (*row, is_chosen)
        for is_chosen, turns in {True: chosen, False: rejected, None: chosen}.items()
        for row in turns
    ]
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, is_chosen boolean"
    )
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in [*CONFLICTING_COLUMNS, "chosen", "prompt"]
        ),
    )


def render_turns(turns):
    return "".join(
        f"<|{role or 'unknown'}|>\n{text or ''}{END}" for role, text in turns
    )


@pytest.mark.parametrize("turns_per_page", [512, 2])
def test_prompt_is_common_prefix_and_loss_mask_selects_only_assistant_turns(
    spark, turns_per_page
):
    chosen, rejected = (
        [
            (conv_id, turn_index, *turn)
            for conv_id, pair in enumerate(PAIRS)
            for turn_index, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    chosen = [*chosen[::-1], chosen[0], (None, 0, *ASK)]
    turns_df = create_turns_df(spark, chosen, rejected)
    pages_df = format_preferences(
        turns_df, tokenizer_file(TOKENIZER_FILE), turns_per_page=turns_per_page
    )
    rows = pages_df.orderBy("page").collect()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")

    def concat_pages(conv_id, column):
        return [
            element for row in rows if row.conv_id == conv_id for element in row[column]
        ]

    assert {row.conv_id for row in rows} == set(range(len(PAIRS)))
    assert {row.conv_id for row in rows if row.is_trainable} == {0, 1, 4, 6}
    for conv_id, (chosen_turns, rejected_turns, prompt_len) in enumerate(PAIRS):
        for part, turns in {
            "prompt": chosen_turns[:prompt_len],
            "chosen": chosen_turns[prompt_len:],
            "rejected": rejected_turns[prompt_len:],
        }.items():
            token_ids = concat_pages(conv_id, f"{part}_ids")
            assert (
                "".join(concat_pages(conv_id, part))
                == tokenizer.decode(token_ids, skip_special_tokens=False)
                == render_turns(turns)
            )
            assert token_ids.count(tokenizer.token_to_id(END)) == len(turns)
            if part != "prompt":
                target_text = tokenizer.decode(
                    list(compress(token_ids, concat_pages(conv_id, f"{part}_mask"))),
                    skip_special_tokens=False,
                )
                assert target_text == "".join(
                    (text or "") + END for role, text in turns if role == "assistant"
                )


def test_handles_duplicate_and_null_turn_numbers_and_empty_input(spark):
    turns = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, "system", "c")]
    (row,) = format_preferences(
        create_turns_df(spark, turns, turns), tokenizer_file(TOKENIZER_FILE)
    ).collect()
    assert row.prompt == render_turns([("system", "c"), ("user", "a"), ("user", "b")])
    assert (
        format_preferences(
            create_turns_df(spark, [], []), tokenizer_file(TOKENIZER_FILE)
        ).count()
        == 0
    )
