"""Chat formatting: round trips, masks and templates that rewrite history. All turns are made up."""

from hypothesis import given
from hypothesis import strategies as st

from rivulet.llm import chat
from rivulet.llm.queries import formatted_conversations

MARKUP = st.lists(st.sampled_from(["</s>", "[INST]", "[/INST]", "\\", "<", "/s>", "[", "ok", "\n", "é"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), MARKUP), MARKUP), max_size=5))
def test_turns_and_masks_can_be_read_back(turns):
    text, spans = chat.locate_turns(turns)
    assert chat.parse(text) == turns
    assert [chat.unescape(text[a:b]) for _, _, a, b in spans] == [t for _, t in turns]
    assert [s[0] for s in spans] == [0, *(s[1] for s in spans)][: len(spans)]


def drops_old_notes(turns):
    """Renders only the last assistant turn with its notes."""
    shown = [(r, t if i == len(turns) - 1 else t.split("##")[0]) for i, (r, t) in enumerate(turns)]
    return chat.render(shown)


def test_rewritten_history_is_marked(spark):
    rows = [(1, 0, "user", "hi", 0), (1, 1, "assistant", "note##hello", 0), (1, 2, "user", "more", 0), (2, 0, "user", "hi", 0),
            (2, 1, "assistant", "a##b", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted int")
    got = {r.conv_id: r for r in chat.format_conversations(turns, drops_old_notes).collect()}
    assert got[1].rewrites_history and got[1].loss_spans == []
    assert not got[2].rewrites_history
    assert [got[2].formatted[a:b] for a, b in got[2].loss_spans] == ["a##b"]


def test_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (None, None, None, None), (2, None, "assistant", "x"),
            (2**53 + 1, 0, "user", "big id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").coalesce(1)
    got = {r.conv_id: r for r in formatted_conversations(turns).collect()}
    assert (got[1].n_turns, got[1].loss_chars) == (3, 2)
    assert (got[None].n_turns, got[None].loss_chars, got[2].loss_chars) == (1, 0, 1)
    assert got[2**53 + 1].n_turns == 1
    assert formatted_conversations(turns.limit(0)).count() == 0


def test_long_conversation(spark):
    turns = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], f"text {i} " * 20) for i in range(600)], "conv_id long, turn int, role string, text string")
    row = formatted_conversations(turns).first()
    assert row.n_turns == 600 and row.loss_chars == sum(len(f"text {i} " * 20) for i in range(1, 600, 2))
