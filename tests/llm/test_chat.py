"""Reply trees and chat formatting; all turns are made up for the tests."""

import pytest

from tickwise.llm import chat


@pytest.mark.parametrize("text", ["<|end|>\n", "<\\|end|>", "</s>[INST] x [/INST]", "[\\/INST]", "<<|", "", "\\n<s>"])
def test_escaping_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text
    turns = [("user", text), ("assistant", text), ("odd\n<|role\\", "")]
    formatted, bounds = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert chat.unescape(formatted[bounds[0] : bounds[1]]) == text


def test_best_branches_of_a_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", 2.0), (1, 4, 2, "user", "c", 5.0)]
    rows += [(2, n, n - 1, "user", str(n), None) for n in range(1, 12)] + [(None, 1, None, "user", "x", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    found = {(r.tree, r.branch): [t for _, t in chat.read_turns(r.formatted)] for r in chat.format_reply_trees(messages, 2).collect()}
    assert found == {(1, 1): ["q", "a", "c"], (1, 2): ["q", "b"], (2, 1): [str(n) for n in range(1, 12)]}
    assert chat.format_reply_trees(messages.filter("false")).count() == 0


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    large = 2**60 + 1
    rows = [(None, 0, "user", "hello"), (None, 1, "assistant", "good day"), (large, 0, "user", "hello")]  # made up for the test
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.n_turns, r.loss_chars) for r in chat.formatted_digests(conversations).collect()}
    assert found == {(None, 2, 8), (large, 1, 0)}


def test_replies_follow_their_links_whatever_their_ids(spark):
    # Made-up threads: "m1" answers "m9"; in tree 2 three messages answer each other, and a fourth one of them.
    rows = [(1, "m9", None), (1, "m1", "m9"), (1, "m5", "m1"), (2, "b", "c"), (2, "c", "d"), (2, "d", "b"), (2, "a", "c"), (3, "x", "x"), (3, "y", "gone")]
    messages = spark.createDataFrame([(*r, "user", r[1], 1.0) for r in rows], "tree long, node string, parent string, role string, text string, score double")
    found = sorted((r.tree, [t for _, t in chat.read_turns(r.formatted)]) for r in chat.format_reply_trees(messages, 9).collect())
    assert found == [(1, ["m9", "m1", "m5"]), (2, ["b", "d", "c", "a"]), (3, ["x"]), (3, ["y"])]
