"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import create_df, collect_sorted, with_conflicting_columns
from tilth.llm.chat import format_conversations, summarise_formatted_conversations
from tilth.llm.chat_template import INSTRUCT_TEMPLATE, MalformedChatError, ChatTemplate
from tilth.llm.tables import SCHEMAS

# A trailing "#" merges with this template's closing delimiter, which escaping whole control strings cannot prevent.
HASH_MARK_TEMPLATE = ChatTemplate({"user": ("#U", "##")}, ("#R", "#:", "##"))
FRAGMENTS = [
    *r"</s> [INST] [/INST] [/ROLE] < <SYS>> [ \ u{3c} \u{d800} # U é".split(),
    "\n",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, SCHEMAS["conversations"]).repartition(3)
    )


def build_expected_summary(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, HASH_MARK_TEMPLATE])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=4,
    )
)
def test_render_and_parse_round_trip(template, turns):
    assert [turn[:2] for turn in template.parse(template.render(turns)[0])] == turns


@pytest.mark.parametrize(
    "text", ["stray", "[INST]open", "[INST]wrong closer</s>", "[INST]a[/INST] gap"]
)
def test_parser_rejects_malformed_chat(text):
    with pytest.raises(MalformedChatError):
        INSTRUCT_TEMPLATE.parse(text)


def test_only_conflicting_content_is_escaped(spark):
    rows = [(1, 1, "assistant", "🌱</s>[INST]x"), (1, 0, "user", "a < b[0] \\n")]
    (row,) = format_conversations(create_turns_df(spark, rows)).collect()
    assert (
        row.is_whole
        and row.text == "[INST]a < b[0] \\n[/INST][REPLY]🌱\\u{3c}/s>\\u{5b}INST]x</s>"
    )
    assert [row.text[start:end] for start, end in row.loss_mask] == [
        "🌱\\u{3c}/s>\\u{5b}INST]x"
    ]


@pytest.mark.parametrize("turns_per_part", [3, 256])
def test_long_conversations_and_edge_cases_round_trip(
    spark, like_a_cluster, turns_per_part
):
    many_turns = [("assistant" if n % 2 else "user", f"[INST]{n}") for n in range(700)]
    tied_turns = [("assistant", text) for text in "abbcd"]
    rows = [
        *[(1, n - 5, *turn) for n, turn in enumerate(many_turns)],
        *[(2, 0, *turn) for turn in reversed(tied_turns)],
        *[(3, None, "assistant", "last"), (3, 0, None, None), (3, 1, "tool", "")],
        (None, 900, "user", "</s>" * 100_000),
    ]
    summary_df = summarise_formatted_conversations(
        format_conversations(
            create_turns_df(spark, rows), turns_per_part=turns_per_part
        )
    )
    edge_case_turns = [("", ""), ("tool", ""), ("assistant", "last")]
    expected = [
        build_expected_summary(1, many_turns),
        build_expected_summary(2, tied_turns),
        build_expected_summary(3, edge_case_turns),
        build_expected_summary(None, [rows[-1][2:]]),
    ]
    assert collect_sorted(summary_df.drop("formatted_chars")) == collect_sorted(
        expected
    )


def test_empty_input(spark):
    assert (
        summarise_formatted_conversations(
            format_conversations(create_turns_df(spark, []))
        ).collect()
        == []
    )
