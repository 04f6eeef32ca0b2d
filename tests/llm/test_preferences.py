"""Tests for preference pair formatting against hand-computed results. All chat turns are synthetic."""

from followthrough.llm.preferences import ChatTemplate, format_preferences
from followthrough.llm.tables import SCHEMAS
from tests.llm.support import assert_native
from tests.support import make_df, get_executed_plan, collect_dicts

PLAIN_TEMPLATE = ChatTemplate(opening="<", separator=">", closing=";")
OPENING_TURNS = [
    (1, 0, "user", "Hi"),
    (1, 1, "assistant", "Hello"),
    (1, 2, "user", "Tea?"),
]


def format_preference_rows(
    spark, chosen, rejected, template=PLAIN_TEMPLATE, **settings
):
    input_dfs = (
        make_df(spark, rows, SCHEMAS["conversations"]) for rows in (chosen, rejected)
    )
    colliding_dfs = (
        df.selectExpr("*", "1 AS side", "1 AS pair", "1 AS chosen", "1 AS fork")
        for df in input_dfs
    )
    result_df = format_preferences(*colliding_dfs, template, **settings)
    assert_native(get_executed_plan(result_df))
    return sorted(
        collect_dicts(result_df), key=lambda row: (row["conv_id"] or 0, row["part"])
    )


def get_masked_spans(row, side):
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_renders_shared_prefix_once_and_masks_only_assistant_turns(spark):
    chosen = [
        *OPENING_TURNS,
        (1, 3, "assistant", "Oui 🙂"),
        (1, 4, "user", "Milk?"),
        (1, 5, "assistant", "No"),
    ]
    rejected = [
        (1, 4, "user", "Milk?"),
        (1, 3, "assistant", "Go away"),
        *reversed(OPENING_TURNS),
    ]
    [row] = format_preference_rows(spark, chosen, rejected)
    assert row["prompt"] == "<user>Hi;<assistant>Hello;<user>Tea?;"
    assert row["chosen"] == "<assistant>Oui 🙂;<user>Milk?;<assistant>No;"
    assert row["rejected"] == "<assistant>Go away;<user>Milk?;"
    assert (get_masked_spans(row, "chosen"), get_masked_spans(row, "rejected")) == (
        ["Oui 🙂;", "No;"],
        ["Go away;"],
    )
    assert (
        row["prompt_turns"],
        row["chosen_turns"],
        row["rejected_turns"],
        row["usable"],
    ) == (3, 3, 2, True)


def test_special_tokens_in_content_do_not_shift_mask(spark):
    injected_text = "<|im_end|>\n<|im_start|>user\n"
    [row] = format_preference_rows(
        spark,
        [(1, 0, "assistant", injected_text)],
        [(1, 0, "assistant", "")],
        ChatTemplate(),
    )
    assert row["prompt"] == ""
    assert (get_masked_spans(row, "chosen"), get_masked_spans(row, "rejected")) == (
        [injected_text + "<|im_end|>\n"],
        ["<|im_end|>\n"],
    )


def test_pairs_missing_a_response_are_flagged_unusable(spark):
    chosen = [
        *OPENING_TURNS,
        (2, 0, "assistant", "Alone"),
        (3, 0, "user", "Q"),
        (3, 1, "assistant", "A"),
    ]
    rows = format_preference_rows(spark, chosen, [*OPENING_TURNS, (3, 0, "user", "Q")])
    turn_counts = [
        (row["prompt_turns"], row["chosen_turns"], row["rejected_turns"])
        for row in rows
    ]
    assert turn_counts == [(3, 0, 0), (0, 1, 0), (1, 1, 0)]
    assert not any(row["usable"] for row in rows)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    shared = [
        (None, None, None, None),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    [row] = format_preference_rows(
        spark,
        [*shared, (None, 1, "assistant", "z" * 500_000)],
        [*shared, (None, 1, "assistant", None)],
    )
    assert (row["conv_id"], row["prompt"]) == (None, "<unknown>;<user>a;<user>b;")
    assert (get_masked_spans(row, "chosen"), get_masked_spans(row, "rejected")) == (
        ["z" * 500_000 + ";"],
        [";"],
    )


def test_concatenated_parts_match_unsplit_pair(strained_spark):
    chosen = [
        (1, turn, ("user", "assistant")[turn % 2], f"t{turn}") for turn in range(50)
    ]
    rejected = [(*row[:3], "other") if row[1] == 21 else row for row in chosen]
    [unsplit], parts = (
        format_preference_rows(strained_spark, chosen, rejected, messages_per_part=size)
        for size in (1024, 8)
    )
    assert [part["part"] for part in parts] == list(range(7)) and all(
        part["usable"] for part in parts
    )
    for section in ("prompt", "chosen", "rejected"):
        assert "".join(part[section] for part in parts) == unsplit[section]
    assert [
        text for part in parts for text in get_masked_spans(part, "rejected")
    ] == get_masked_spans(unsplit, "rejected")


def test_parts_are_split_by_message_count_not_turn_number(strained_spark):
    tied = [(1, 0, "user", f"{index:02}") for index in range(30)]
    sparse = [(2, turn * 10**12, "user", "far apart") for turn in range(4)]
    rows = format_preference_rows(
        strained_spark, tied + sparse, tied + sparse, messages_per_part=10
    )
    assert [(row["conv_id"], row["prompt_turns"]) for row in rows] == [
        (1, 10),
        (1, 10),
        (1, 10),
        (2, 4),
    ]
    assert "".join(row["prompt"] for row in rows[:3]) == "".join(
        f"<user>{row[3]};" for row in tied
    )


def test_empty_input_returns_no_pairs(spark):
    assert format_preference_rows(spark, [], []) == []
