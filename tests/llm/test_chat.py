"""Test chat windowing against a reference implementation and check lossless round trips. Inline turns are synthetic."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from spendlake.llm.chat import TURN_OVERHEAD_TOKENS, format_windows, parse_windows
from spendlake.llm.chat_template import CHAT_ML, ChatTemplate
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_table_rows
from tests.support import assert_rows, get_final_plan, make_df, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_windows(
    turns: list[tuple[str, str]],
    max_tokens: int,
    history_tokens: int,
    section_tokens: int,
) -> list[tuple]:
    """Return (text, token count, repeated turn count, loss spans) per window, counting one token per character."""
    token_counts = [len(text) + TURN_OVERHEAD_TOKENS for _, text in turns]
    section_ids = [
        start // section_tokens for start in accumulate(token_counts, initial=0)
    ]
    system_turns = [0] if turns[0][0] == "system" else []
    windows = []

    def count_tokens(indices: list[int]) -> int:
        return sum(token_counts[i] for i in {*system_turns, *indices})

    for i, (role, _) in enumerate(turns):
        required_turns = [i]
        if role != "assistant" and [role for role, _ in turns[i + 1 : i + 2]] == [
            "assistant"
        ]:
            if (
                section_ids[i + 1] == section_ids[i]
                and count_tokens([i, i + 1]) <= max_tokens
            ):
                required_turns.append(i + 1)
        if windows and section_ids[i - 1] == section_ids[i]:
            if (
                count_tokens(sum(windows[-1], required_turns)) <= max_tokens
                or windows[-1][1] == system_turns
            ):
                windows[-1][1].append(i)
                continue
        history_start = i
        while (
            history_start > len(system_turns)
            and sum(token_counts[history_start - 1 : i]) <= history_tokens
        ):
            if (
                count_tokens([*range(history_start - 1, i), *required_turns])
                > max_tokens
            ):
                break
            history_start -= 1
        windows.append(([*system_turns[:i], *range(history_start, i)], [i]))

    rendered = []
    for repeated_turns, new_turns in windows:
        text, loss_spans = "", []
        for i in repeated_turns + new_turns:
            text += f"<|{turns[i][0]}|>\n"
            if i in new_turns and turns[i][0] == "assistant":
                loss_spans.append((len(text), len(text) + len(turns[i][1])))
            text += f"{turns[i][1]}</s>\n"
        rendered.append(
            (
                text,
                count_tokens(repeated_turns + new_turns),
                len(repeated_turns),
                loss_spans,
            )
        )
    return rendered


def assert_round_trip(
    spark, rows: list[tuple], template: ChatTemplate = ChatTemplate(), **options
) -> None:
    conflicting_columns = dict.fromkeys(
        ["tokens", "section", "end", "turns", "window", "system"], F.lit("extra")
    )
    turns_df = (
        make_df(spark, TURNS_SCHEMA, rows)
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    sections_df = parse_windows(
        format_windows(turns_df, template=template, **options), template
    )
    actual = collect_rows(sections_df.select("conv_id", "section", "turns", "targets"))
    normalized = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    expected = [
        (row[0], *row[3:])
        for row in sorted(normalized, key=lambda row: (row[0] is not None, *row))
    ]
    assert [(row[0], *turn) for row in actual for turn in row[2]] == expected
    expected_targets = [
        (conv_id, text) for conv_id, role, text in expected if role == "assistant"
    ]
    assert [(row[0], target) for row in actual for target in row[3]] == expected_targets


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("history", "section_windows"), [(25, 1000), (25, 3), (0, 1), (200, 2)]
)
def test_windows_match_reference(spark, history, section_windows):
    rng, chats = Random(31), []
    for n_turns in [1, 2, 3, 400, *range(4, 30)]:
        roles = rng.choices(
            ["user", "assistant", "tool", "system"], [9, 9, 1, 1], k=n_turns
        )
        roles[0] = rng.choice(["system", roles[0]])
        sizes = rng.choices(
            [0, 3, 8, 15, 30, 70, 400], [2, 9, 9, 9, 4, 1, 0.3], k=n_turns
        )
        chats.append(
            [
                (role, "".join(rng.choices("ab 🙂é", k=size)))
                for role, size in zip(roles, sizes)
            ]
        )
    rows = [
        (conv_id, 2 * i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    turns_df = make_df(spark, TURNS_SCHEMA, rows).repartition(3)
    windows_df = format_windows(
        turns_df,
        60,
        history,
        text_tokens=F.length("text"),
        section_windows=section_windows,
    )
    expected = [
        (conv_id, *window)
        for conv_id, chat in enumerate(chats)
        for window in reference_windows(chat, 60, history, 60 * section_windows)
    ]
    assert all(
        n_tokens <= 60 or text.count("</s>") <= 2 for _, text, n_tokens, *_ in expected
    )
    assert_rows(
        windows_df.select("conv_id", "text", "n_tokens", "n_repeated", "loss_spans"),
        expected,
    )


@pytest.mark.parametrize("template", [ChatTemplate(), CHAT_ML])
def test_escaping_prevents_control_token_injection(spark, template):
    rng = Random(32)
    fragments = [
        *template.controls,
        template.end,
        template.after_role,
        *"\\<|>/s[\n$1",
        "\\\\",
        "🙂",
        "\r",
        "\u2028",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(2000)]
    escaped_df = make_df(spark, "text string", zip(texts)).select(
        template.escape(F.col("text"))
    )
    assert not any(
        control in text
        for (text,) in collect_rows(escaped_df)
        for control in template.controls
    )
    rows = [
        (i % 7, i, rng.choice(["assistant", texts[-i]]), text)
        for i, text in enumerate(texts)
    ]
    assert_round_trip(
        spark, rows, template, max_tokens=200, history_tokens=50, section_windows=8
    )


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    rows = [(1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, 0, "system", "be brief"),
        (2, None, "user", "last"),
        (2, 1, None, None),
        (2, 1, "user", "tie"),
    ]
    rows += [(2, 2, "assistant", "twice")] * 2 + [
        (None, 0, "assistant", "no id"),
        (3, 0, "system", "alone"),
    ]
    rows += [
        (4, i, role, generate_text(Random(i), 60_000))
        for i, role in enumerate(["system", "assistant"])
    ]
    rows += [(5, 0, "assistant", "again")] * 3000
    assert_round_trip(spark, rows, section_windows=2)
    assert_round_trip(spark, [])


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_round_trip(spark, rows, max_tokens=1024)


def test_unsplit_conversations_use_one_shuffle_and_no_python_udfs(spark, sample_dir):
    windows_df = format_windows(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    plan = get_final_plan(parse_windows(windows_df).filter("NOT is_split"))
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Python" not in plan
        and "Arrow" not in plan
    )


@pytest.mark.parametrize(
    "marks",
    [{"end": "###"}, {"start": "<"}, {"reserved": ("\\n",)}, {"after_role": "x"}],
)
def test_rejects_unparseable_templates(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)
