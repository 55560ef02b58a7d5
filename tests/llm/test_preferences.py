"""All chat turns in these tests are synthetic."""

import os
import random
from itertools import groupby

import pytest

from hazegraph.llm.preferences import ChatTemplate, format_preferences
from tests.support.compare import assert_rows, to_records

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(
    opening="<", separator=":", closing=">", trailer="", trained_roles=("a",)
)


def render_chatml(turns: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_row", [3, 1024])
def test_pairs_match_reference_rendering(cluttered, turns_per_row):
    rng = random.Random(1)

    def random_turns(max_turns: int) -> list[tuple]:
        roles = ["user", "assistant", "assistant", "system"]
        texts = ["", "é😀", "a<|im_end|>\n"]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    prompts = [[("user", "hello"), *random_turns(5)] for _ in range(60)] + [
        random_turns(9) + [("user", "x")] * 1500
    ]
    pairs = [(prompt + random_turns(4), prompt + random_turns(4)) for prompt in prompts]
    rows_by_side = [
        [
            (n, turn_index, *turn)
            for n, turns in enumerate(side)
            for turn_index, turn in enumerate(turns)
        ]
        for side in zip(*pairs)
    ]
    input_dfs = [cluttered(rows, TURNS_SCHEMA) for rows in rows_by_side]
    result = format_preferences(*input_dfs, turns_per_row=turns_per_row)
    rows = sorted(to_records(result), key=lambda row: (row["conv_id"], row["part"]))
    parts_by_pair = [
        list(parts) for _, parts in groupby(rows, lambda row: row["conv_id"])
    ]
    assert max(row["prompt_turns"] for row in rows) == turns_per_row
    for pair, parts in zip(pairs, parts_by_pair, strict=True):
        common_prefix = os.path.commonprefix(pair)
        assert "".join(part["prompt"] for part in parts) == render_chatml(common_prefix)
        for side, turns in zip(("chosen", "rejected"), pair):
            completion = turns[len(common_prefix) :]
            assert "".join(part[side] for part in parts) == render_chatml(completion)
            trained_spans = [
                part[side][s["start"] : s["end"]]
                for part in parts
                for s in part[f"{side}_mask"]
            ]
            assert trained_spans == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]


def test_handles_edge_case_rows(cluttered):
    long_text = "x" * 2_000_000
    shared_turns = [(1, 0, "u", long_text), (2, None, None, None), (None, 0, "u", "q")]
    chosen = [*shared_turns, *[(2, 5, "a", "yes")] * 2, (3, 0, "a", "only")]
    rejected = [*shared_turns, *shared_turns, (2, 5, "a", None), (None, 1, "u", "r")]
    expected = [
        (1, 0, f"<u:{long_text}>", 1, "", "", [], []),
        (
            2,
            0,
            "<:>",
            1,
            "<a:yes>",
            "<a:>",
            [{"start": 3, "end": 7}],
            [{"start": 3, "end": 4}],
        ),
        (3, 0, "", 0, "<a:only>", "", [{"start": 3, "end": 8}], []),
        (None, 0, "<u:q>", 1, "", "<u:r>", [], []),
    ]
    assert_rows(
        format_preferences(
            cluttered(chosen, TURNS_SCHEMA),
            cluttered(rejected, TURNS_SCHEMA),
            MINIMAL_TEMPLATE,
        ),
        expected,
    )


def test_tied_turns_are_ordered_deterministically_and_split_into_parts(cluttered):
    tied_turns = [(1, 0, "u", str(n)) for n in range(20)]
    result = format_preferences(
        cluttered(tied_turns, TURNS_SCHEMA),
        cluttered(tied_turns[::-1], TURNS_SCHEMA),
        MINIMAL_TEMPLATE,
        8,
    )
    expected = [(0, 8, "", ""), (1, 8, "", ""), (2, 4, "", "")]
    assert_rows(result.select("part", "prompt_turns", "chosen", "rejected"), expected)


def test_empty_input_returns_no_rows(cluttered):
    assert_rows(
        format_preferences(cluttered([], TURNS_SCHEMA), cluttered([], TURNS_SCHEMA)), []
    )
