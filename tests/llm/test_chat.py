"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from feedsieve.llm import chat
from feedsieve.llm.jobs import compute_chat_digests
from feedsieve.operators.summary import create_small_dataframe
from tests.llm.corpora import prose, words_of
from tests.support import to_multiset, get_query_plan, collect_dicts

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "</s>",
    "<s>",
    "<|",
    "|>",
    "[INST]",
    "[/INST]",
    *"<|>[\\\n/",
    "s>",
    "INST]",
    "é🙂",
]


def tokens(turns):
    return sum(len(words_of(text)) + 2 for _, text in turns)


def digests(conversations):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        targets = "".join(text for role, text in turns if role == "assistant")
        expected[
            conv_id, len(turns), sha256(transcript), len(targets), sha256(targets)
        ] += 1
    return expected


def test_windows_match_hand_computed_example(spark):
    messages = [
        ("system", "be brief"),
        ("user", "a b"),
        ("assistant", "c"),
        ("user", "d e f"),
    ]
    turns_df = create_small_dataframe(
        spark, [(1, *turn) for turn in zip(range(4), *zip(*messages))], TURNS_SCHEMA
    )
    system_prompt = "<|system|>\nbe brief</s>\n"
    assert collect_dicts(
        chat.format_chats(turns_df, budget=12, history=4).orderBy("token_offset")
    ) == [
        {
            "conv_id": 1,
            "token_offset": 0,
            "text": f"{system_prompt}<|user|>\na b</s>\n<|assistant|>\nc</s>\n",
            "tokens": 11,
            "n_repeated": 0,
            "loss_spans": [{"start": 55, "end": 56}],
        },
        {
            "conv_id": 1,
            "token_offset": 11,
            "text": f"{system_prompt}<|assistant|>\nc</s>\n<|user|>\nd e f</s>\n",
            "tokens": 12,
            "n_repeated": 2,
            "loss_spans": [],
        },
    ]


def test_long_conversations_respect_budget_and_keep_system_turn_and_history(spark):
    rng, conversations = random.Random(0), {}
    for conv_id, num_turns in enumerate([0, 1, 5, 40, 41, 3000]):
        word_counts = rng.choices(
            [0, 3, 10, 25, 70, 5000], [5, 40, 40, 20, 4, 0.2], k=num_turns
        )
        turns = [
            (("user", "assistant")[i % 2], prose(rng, n))
            for i, n in enumerate(word_counts)
        ]
        conversations[conv_id] = [("system", "stay polite")] * (conv_id != 3) + turns
    rows = [
        (n, 3 * i, *turn)
        for n, messages in conversations.items()
        for i, turn in enumerate(messages)
    ]
    turns = create_small_dataframe(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    windows_df = chat.format_chats(turns, 50, 15).withColumn(
        "read", chat.parse_turns(col("text"))
    )
    assert "Python" not in get_query_plan(windows_df)

    reconstructed = defaultdict(list)
    for window in windows_df.orderBy("token_offset").collect():
        parsed_turns, previous_turns = (
            list(map(tuple, window.read)),
            reconstructed[window.conv_id],
        )
        repeated_turns = parsed_turns[: window.n_repeated]
        new_turns = parsed_turns[window.n_repeated :]
        system_turns = [turn for turn in previous_turns[:1] if turn[0] == "system"]
        history_budget = min(15, 50 - tokens(system_turns + new_turns[:1]))
        history = previous_turns[len(system_turns) :][-8:]
        while history and tokens(history) > history_budget:
            del history[0]
        assert repeated_turns == system_turns + history
        assert window.tokens == tokens(parsed_turns) and (
            window.tokens <= 50 or len(new_turns) == 1
        )
        previous_turns += new_turns
    assert reconstructed == conversations
    digests_df = compute_chat_digests(turns, 50, 15).drop(
        "formatted_chars", "n_windows"
    )
    assert to_multiset(digests_df) == digests(conversations)


def test_escaping_removes_control_strings_and_is_reversible(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 7)))
        for _ in range(3000)
    ]
    df = create_small_dataframe(spark, zip([*texts, r"a < b[0] \| c\n"]), "text string")
    escaped_col = chat.escape(col("text"))
    rows = df.select("text", escaped_col, chat.unescape(escaped_col)).collect()
    for text, escaped_text, unescaped_text in rows:
        assert unescaped_text == text and not re.search(
            r"</?s>|<\||\|>|\[/?INST\]", escaped_text
        )
    assert rows[-1][1] == rows[-1][0]

    conversations = {
        i: [(texts[-i], text), ("assistant", text)] for i, text in enumerate(texts)
    }
    rows = [
        (n, i, *turn)
        for n, messages in conversations.items()
        for i, turn in enumerate(messages)
    ]
    digests_df = compute_chat_digests(
        create_small_dataframe(spark, rows, TURNS_SCHEMA)
    ).drop("formatted_chars", "n_windows")
    assert to_multiset(digests_df) == digests(conversations)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 0, None, "tie"),
        (1, 1, "assistant", "again"),
        (1, 1, "assistant", "again"),
        (1, -5000, "assistant", long_text),
        (None, 0, "system", ""),
        (None, 1, "system", "second"),
    ]
    colliding_columns = ", tokens string, turns string, section string, body string"
    turns_df = create_small_dataframe(
        spark, [(*row, *"abcd") for row in rows], TURNS_SCHEMA + colliding_columns
    )
    leading_turns = [
        ("assistant", long_text),
        ("", "tie"),
        ("user", ""),
        *[("assistant", "again")] * 2,
    ]
    expected = {
        1: [*leading_turns, ("user", "last")],
        None: [("system", ""), ("system", "second")],
    }
    assert to_multiset(
        compute_chat_digests(turns_df).drop("formatted_chars", "n_windows")
    ) == digests(expected)


def test_handles_empty_input(spark):
    assert compute_chat_digests(
        create_small_dataframe(spark, [], TURNS_SCHEMA)
    ).isEmpty()
