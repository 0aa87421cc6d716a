"""Conversations are made up for these tests."""

from relayflow.llm import chat


def test_only_the_longest_snapshots_are_rendered(spark):
    logs = {
        1: ["hi", "hello"], 2: ["hi", "hello", "how are you?"], 3: ["hi", "hello", "how are you?"], 4: ["hi", "bye"],
        5: ["hello"], 6: [None], None: ["hi", "no id"],
    }
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, turns in logs.items() for i, t in enumerate(turns)]
    turns = spark.createDataFrame(rows + rows[:3] + [(7, 0, "user", "<|im_end|>")], "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.render(turns).collect()}
    assert set(found) == {2, 4, 5, 6, 7, None}
    assert found[2]["copies"] == 2 and found[2]["n_turns"] == 3
    assert found[4]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n"
    assert found[7]["text"].count("<|im_end|>") == 1
    assert chat.render(turns.limit(0)).count() == 0
