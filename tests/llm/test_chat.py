"""Test that chat windows round-trip, fit the token budget and give each response one loss span."""

from collections import defaultdict
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm.chat import ChatTemplate, WindowBudget, chat_windows
from matinee.llm.queries import compute_conversation_digests
from tests.llm.support import library_ids, generate_text, with_conflicting_columns
from tests.support import create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = [
    "\\",
    "#",
    "###",
    "### ",
    ":",
    "\n",
    "</turn>",
    "</turn>\n",
    "<|end|>",
    "<",
    "a",
    "😀",
]
control_token_texts = st.lists(st.sampled_from(CONTROL_TOKENS)).map("".join)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(control_token_texts, control_token_texts)))
def test_template_escapes_control_tokens(turns):
    formatted = "".join(ChatTemplate(["<|end|>"]).render(*turn) for turn in turns)
    assert ChatTemplate.parse(formatted) == turns
    assert formatted.count("###") == formatted.count("</turn>") == len(turns)
    assert "<|end|>" not in formatted


def test_window_spans_match_expected_values():
    budget = WindowBudget(max_tokens=12, history_turns=2, history_tokens=4)
    spans = list(budget.spans([3, 3, 3, 2, 2, 9, 30, 1], first=0, reserved=2))
    assert spans == [(0, 0, 3), (2, 3, 5), (5, 5, 6), (6, 6, 7), (7, 7, 8)]


def test_windows_handle_long_and_edge_case_conversations(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr("matinee.llm.chat.SEGMENT_TURNS", 16)

    def generate_conversation(conv_id, turn_numbers):
        roles = ("assistant", "user")
        turns = enumerate(turn_numbers, 1)
        return [(conv_id, n, roles[i % 2], generate_text(i % 5, i)) for i, n in turns]

    # All turns are synthetic.
    rows = [
        (1, -1, "system", "Be brief."),
        *generate_conversation(1, range(100)),
        *generate_conversation(2, range(0, 50_000, 1000)),
        *generate_conversation(3, [7] * 40),
        (4, 0, "system", "Alone."),
        *[(5, 0, None, None), (5, None, "assistant", ""), (5, 1, "assistant", "x")] * 2,
        (6, 0, "user", "Go on."),
        (6, 1, "assistant", generate_text(30_000, 0)),
        (None, 0, "assistant", r"\### user: </turn> <|endoftext|>"),
    ]
    budget = WindowBudget(max_tokens=100, history_turns=2, history_tokens=50)
    result = chat_windows(
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows[::-1])),
        budget=budget,
    )
    windows = result.orderBy("segment", "window").collect()

    turns_by_conv = defaultdict(list)
    targets_by_conv = defaultdict(list)
    for window in windows:
        turns, prior_turns = (
            ChatTemplate.parse(window.text),
            turns_by_conv[window.conv_id],
        )
        assert window.n_tokens == len(library_ids(window.text))
        assert window.n_tokens <= 100 or len(turns) == 1
        history = turns[window.conv_id == 1 : window.n_repeated]
        assert (
            len(history) <= 2
            and history == prior_turns[len(prior_turns) - len(history) :]
        )
        if window.conv_id == 1:
            assert turns[0] == ("system", "Be brief.") and (history or not prior_turns)
        prior_turns += turns[window.n_repeated :]
        targets = (window.text[start:end] for start, end in window.loss_spans)
        targets_by_conv[window.conv_id] += map(ChatTemplate.unescape, targets)

    expected = defaultdict(list)
    for conv_id, turn, role, text in rows:
        expected[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    assert turns_by_conv == {
        key: [turn[2:] for turn in sorted(turns)] for key, turns in expected.items()
    }
    for conv_id, turns in turns_by_conv.items():
        assert targets_by_conv[conv_id] == [
            text for role, text in turns if role == "assistant"
        ]
    assert len({window.segment for window in windows if window.conv_id == 1}) > 5


def test_computes_one_digest_per_conversation_regardless_of_length(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr("matinee.llm.chat.SEGMENT_TURNS", 16)
    rows, expected = [], {}
    for conv_id, n_turns in {1: 1, 2: 16, 3: 17, 4: 90, None: 40}.items():
        # All turns are synthetic.
        turns = [
            (("user", "assistant")[n % 2], generate_text(40, n)) for n in range(n_turns)
        ]
        rows += [(conv_id, 5 * n, *turn) for n, turn in enumerate(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for _, text in turns[1::2])
        transcript_digest, target_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, target_text)
        )
        expected[conv_id] = (
            n_turns,
            transcript_digest,
            len(target_text),
            target_digest,
        )

    result = compute_conversation_digests(
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows[::-1]))
    ).collect()
    assert len(result) == len(expected)
    assert {row.conv_id: row[1:5] for row in result} == expected


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(create_df(spark, TURNS_SCHEMA, [])).isEmpty()
    assert chat_windows(create_df(spark, TURNS_SCHEMA, [])).isEmpty()
