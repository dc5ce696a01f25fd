"""Tests for preference pair formatting. All chat turns are synthetic."""

from tests.llm.corpora import with_conflicting_columns
from tierflow.llm.preferences import ChatTemplate, format_preferences

SHORT_TEMPLATE = ChatTemplate("[", "]", ".", " ")
PROMPT_TURNS = [(0, "system", "be brief"), (1, "user", "héllo 🙂")]


def formatted(spark, chosen, rejected, template=SHORT_TEMPLATE, **options):
    schema = "conv_id long, turn long, role string, text string"
    input_dfs = [
        with_conflicting_columns(
            spark.createDataFrame([(i, *t) for i in side for t in side[i]], schema)
        )
        for side in (chosen, rejected)
    ]
    return format_preferences(*input_dfs, template, **options)


def get_loss_mask_texts(row, column):
    return [row[column][span.start : span.end] for span in row[f"{column}_mask"]]


def test_shared_prefix_becomes_prompt_and_loss_mask_covers_only_assistant_turns(spark):
    follow_up_turns = [(3, "user", "more"), (4, "assistant", "same <|im_end|> again")]
    chosen = {1: [*follow_up_turns, (2, "assistant", "güt 🙂"), *PROMPT_TURNS]}
    rejected = {1: [*PROMPT_TURNS, (2, "assistant", "bad"), *follow_up_turns]}
    result_df = formatted(spark, chosen, rejected, ChatTemplate())
    [row] = result_df.collect()
    assert (row.prompt_turns, row.usable) == (2, True)
    assert row.prompt == (
        "<|im_start|>system\nbe brief<|im_end|>\n<|im_start|>user\nhéllo 🙂<|im_end|>\n"
    )
    assert row.rejected.startswith(
        "<|im_start|>assistant\nbad<|im_end|>\n<|im_start|>user\nmore"
    )
    assert get_loss_mask_texts(row, "chosen") == [
        "güt 🙂<|im_end|>",
        "same <|im_end|> again<|im_end|>",
    ]
    assert get_loss_mask_texts(row, "rejected") == [
        "bad<|im_end|>",
        "same <|im_end|> again<|im_end|>",
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node_name in plan for node_name in ("EvalPython", "InArrow", "InPandas")
    )


def test_handles_edge_case_pairs(spark):
    long_text = "x" * 2_000_000
    chosen = {
        1: PROMPT_TURNS * 3,
        2: [(0, "assistant", "alone")],
        3: [*PROMPT_TURNS, (2, "assistant", long_text)],
        4: [(None, None, None), (0, "assistant", "a"), (0, "assistant", "b")],
        5: [(0, "user", "same text")],
        None: PROMPT_TURNS,
    }
    rejected = {
        1: PROMPT_TURNS,
        3: PROMPT_TURNS,
        4: [(None, None, ""), (0, "assistant", None)],
        5: [(0, "assistant", "same text")],
    }
    result_df = formatted(spark, chosen, rejected).orderBy("conv_id")
    prompt = "[system]be brief. [user]héllo 🙂. "
    assert result_df.select("prompt", "chosen", "rejected", "usable").collect() == [
        (prompt, "", "", False),
        ("", "[assistant]alone. ", "", False),
        (prompt, f"[assistant]{long_text}. ", "", False),
        ("[unknown]. ", "[assistant]b. ", "[assistant]. ", True),
        ("", "[user]same text. ", "[assistant]same text. ", False),
    ]
    assert formatted(spark, {}, {}).isEmpty()


def test_splits_long_conversation_across_multiple_rows(spark):
    chosen = {1: [(turn, "assistant", str(turn)) for turn in range(25)]}
    rejected = {
        1: [
            (turn, role, "no" if turn == 13 else text) for turn, role, text in chosen[1]
        ]
    }
    [unsplit_row] = formatted(spark, chosen, rejected).collect()
    parts = (
        formatted(spark, chosen, rejected, turns_per_row=10).orderBy("part").collect()
    )
    assert [part.prompt_turns for part in parts] == [10, 3, 0]
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(part[column] for part in parts) == unsplit_row[column]
    assert [
        text for part in parts for text in get_loss_mask_texts(part, "chosen")
    ] == get_loss_mask_texts(unsplit_row, "chosen")
