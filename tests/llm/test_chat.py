"""Tests for chat formatting. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropmart.llm import chat
from cropmart.llm.chat_templates import INSTRUCT_TEMPLATE, Template, Turn
from cropmart.llm.corpus import CONVERSATIONS
from cropmart.storage.inputs import read_table
from tests.llm.made_up import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    frame,
    to_sorted_tuples,
    run_sql,
    write_inputs,
)

TURNS = [
    Turn("user", "1+0?"),
    Turn("assistant", "<think>easy</think>1"),
    Turn("user", "1-1?"),
    Turn("assistant", "<think>hm</think>0"),
]
adversarial_text = st.lists(
    st.sampled_from(
        [
            "</s>",
            "<s>",
            "[INST]",
            "[/ROLE]",
            "[\\REPLY]",
            "<",
            "\\",
            "/s>",
            "0",
            "1",
            "🌧",
            " ",
        ]
    )
).map("".join)


def get_span_texts(sample):
    return [sample["formatted"][start:end] for *_, start, end, _ in sample["spans"]]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant", "system"]) | adversarial_text,
            adversarial_text,
        ),
        min_size=1,
        max_size=5,
    )
)
def test_adversarial_text_cannot_inject_turns_or_shift_spans(turns):
    sample = chat.render_sample(INSTRUCT_TEMPLATE, turns)
    assert [
        tuple(map(INSTRUCT_TEMPLATE.unescape, turn))
        for turn in INSTRUCT_TEMPLATE.parse(sample["formatted"])
    ] == turns
    assert list(map(INSTRUCT_TEMPLATE.unescape, get_span_texts(sample))) == [
        turn.text for turn in turns
    ]
    assert (
        "".join(sample["formatted"][start:end] for _, start, end, *_ in sample["spans"])
        == sample["formatted"]
    )
    assert sample["first_rewrite"] is None


def test_finds_spans_when_template_numbers_and_transforms_turns():
    template = Template(
        lambda turns: "".join(
            f"{n}. {role}: {text.strip().upper()}\n"
            for n, (role, text) in enumerate(turns)
        )
    )
    sample = chat.render_sample(
        template, [Turn("user", " user "), Turn("assistant", "")]
    )
    assert sample == {
        "formatted": "0. user: USER\n1. assistant: \n",
        "spans": [("user", 0, 14, 9, 13, False), ("assistant", 14, 29, 28, 28, True)],
        "first_rewrite": None,
    }


def drops_earlier_reasoning(turns):
    return "".join(
        f"<{role}>{text.split('</think>')[-1]}|" for role, text in turns[:-1]
    ) + "<{}>{}|".format(*turns[-1])


@pytest.mark.parametrize(
    "render, first_rewrite, texts",
    [
        (drops_earlier_reasoning, 2, ["1+0?", "1", "1-1?", TURNS[3].text]),
        (
            lambda turns: "|".join(turn.text for turn in turns[-3:]),
            3,
            ["", *(turn.text for turn in TURNS[1:])],
        ),
        (
            lambda turns: "|".join(turn.text for turn in turns) + "<end>",
            1,
            [turn.text for turn in TURNS],
        ),
    ],
)
def test_detects_history_rewrite_and_masks_correctly(render, first_rewrite, texts):
    sample = chat.render_sample(Template(render), TURNS)
    assert (sample["first_rewrite"], get_span_texts(sample)) == (first_rewrite, texts)


@pytest.mark.parametrize("max_turns", [256, 3])
def test_conversation_round_trip_matches_reference_sql(
    spark, input_dir, tmp_path, max_turns
):
    edge_case_rows = [
        *[(1, 0, "assistant", "</s>[INST] ok [/INST]")] * 2,
        (1, 0, "assistant", None),
        (1, None, "user", "no turn"),
        (1, -5, None, "no role"),
        (2, 0, "assistant", "🌧" * 400_000),
        *((None, turn, "user", "") for turn in range(4)),
        *(
            (3, turn // 2, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(700)
        ),
    ]
    for source_dir in (
        input_dir,
        write_inputs(tmp_path, {CONVERSATIONS: edge_case_rows}),
    ):
        samples = chat.format_conversations(
            with_conflicting_columns(read_table(spark, source_dir, CONVERSATIONS)),
            max_turns=max_turns,
        )
        assert samples.filter(f"size(spans) > {max_turns}").isEmpty()
        audit_df = chat.audit_samples(samples).drop(
            "formatted_chars", "rewrites_history"
        )
        assert_same_rows(audit_df, run_sql(source_dir, chat.CONVERSATION_DIGESTS_SQL))


def test_later_chunk_retains_prompt_without_double_counting_characters(spark):
    df = frame(
        spark, CONVERSATIONS, [(1, n, *turn) for n, turn in enumerate(TURNS * 2)]
    )
    samples = chat.format_conversations(df, max_turns=7)
    assert to_sorted_tuples(samples.filter("part = 1"), "formatted") == [
        (INSTRUCT_TEMPLATE.render(TURNS),)
    ]
    assert to_sorted_tuples(
        chat.audit_samples(samples), "n_turns", "formatted_chars", "rewrites_history"
    ) == [(8, len(INSTRUCT_TEMPLATE.render(TURNS * 2)), None)]


def test_detects_history_rewrite_at_chunk_boundary(spark):
    def render(turns):
        return INSTRUCT_TEMPLATE.render(
            [
                *(Turn(role, text.split("</think>")[-1]) for role, text in turns[:-1]),
                turns[-1],
            ]
        )

    template = Template(render, parse=INSTRUCT_TEMPLATE.parse)
    rows = [
        (length, n, *turn) for length in (2, 4) for n, turn in enumerate(TURNS[:length])
    ]
    samples = chat.format_conversations(
        frame(spark, CONVERSATIONS, rows), template, max_turns=2
    )
    assert to_sorted_tuples(
        chat.audit_samples(samples, template), "conv_id", "rewrites_history"
    ) == [(2, False), (4, True)]


def test_formats_conversation_and_handles_empty_input(spark):
    df = frame(
        spark, CONVERSATIONS, [(1, 1, "assistant", "a </s> b"), (1, 0, "user", "Hi")]
    )
    assert to_sorted_tuples(chat.format_conversations(df), "formatted") == [
        ("<s>[INST]Hi[/INST][REPLY]a <\\/s> b</s>",)
    ]
    assert chat.audit_samples(chat.format_conversations(df.limit(0))).isEmpty()
