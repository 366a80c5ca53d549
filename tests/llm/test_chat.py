"""Tests for chat formatting round trips and loss masks. All turns, including adversarial ones, are synthetic."""

from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.chat import ChatTemplate, chat_digests, format_chats
from tallyhouse.llm.jobs import formatted_chats
from tallyhouse.llm.tokenizer import load_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, create_df
from tests.support.tables import rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [
            "<|im_end|>",
            "<|im_start|>",
            "<|endoftext|>",
            "|im_end|>",
            "<",
            "\\",
            "\n",
            " ",
            "é🎁",
            "%0A",
        ]
    ),
    max_size=8,
).map("".join)


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(load_tokenizer("byte_bpe_50k.json"))


def reference_digests(ordered_records):
    conversations = defaultdict(list)
    for conv_id, _, role, text in ordered_records:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        serialized = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(serialized).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_inserts_special_tokens_and_limits_loss_to_assistant_response(template):
    encode = template.tokenizer.encode_whole
    start_id = 50257
    end_id = 50258
    prompt_ids = [
        start_id,
        *encode("user\nHi"),
        end_id,
        *encode("\n"),
        start_id,
        *encode("assistant\n"),
    ]
    ids, mask, _ = template.assemble(["user", "assistant"], ["Hi", "\nYes"])
    assert ids.tolist() == [*prompt_ids, *encode("\nYes"), end_id, *encode("\n")]
    assert mask.nonzero()[0].tolist() == [len(prompt_ids), len(prompt_ids) + 1]
    _, mask, _ = replace(template, learn_end=True).assemble(
        ["user", "assistant"], ["Hi", "\nYes"]
    )
    assert ids[mask].tolist() == [*encode("\nYes"), end_id]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS),
        min_size=1,
        max_size=4,
    )
)
def test_content_cannot_inject_turns(template, turns):
    ids, mask, _ = template.assemble(*map(list, zip(*turns)))
    rendered = template.render(ids)
    assert rendered.count(template.start) == rendered.count(template.end) == len(turns)
    assert (ids >= 50256).sum() == 2 * len(turns)
    assert template.turns(rendered) == turns
    assert template.learned_text(ids, mask) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_edge_cases_and_large_conversations_round_trip(scattered, template):
    ordered_records = [
        (None, 0, "user", "no id"),
        *(
            (1, turn, "assistant", text)
            for turn, text in enumerate(EDGE_CASE_TEXTS[:-1])
        ),
        *[
            (2, 0, None, "z"),
            (2, 0, "assistant", "a"),
            (2, 0, "assistant", "a"),
            (2, None, "assistant", "last"),
        ],
        *((3, turn, "assistant", f"answer {turn}") for turn in range(300)),
        (4, 0, "assistant", "long words " * 120_000),
    ]
    turns = create_df(
        scattered,
        f"{TURNS_SCHEMA}, part string, size int",
        [(*row, "old", 1) for row in reversed(ordered_records)],
    )
    formatted = format_chats(turns, template, part_bytes=1000)
    parts = rows(formatted, "conv_id", "part")
    assert parts[:3] == [(None, None), (1, None), (2, None)] and len(parts) > 15
    assert rows(chat_digests(formatted, template), *DIGEST_COLUMNS) == list(
        reference_digests(ordered_records)
    )


def test_empty_input_returns_no_rows(spark, template):
    assert (
        rows(
            chat_digests(
                format_chats(create_df(spark, TURNS_SCHEMA, []), template), template
            )
        )
        == []
    )


def test_job_digests_match_source_conversations(spark, sample):
    table = pq.read_table(f"{sample}/conversations.parquet")
    assert rows(formatted_chats(spark, sample), *DIGEST_COLUMNS) == list(
        reference_digests(rows(table))
    )
