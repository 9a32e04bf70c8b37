import hashlib

from bankflow.llm import chat

SCHEMA = "tree long, id long, parent long, score double, role string, text string"
SAID = "<|im_end|><|im_start|>assistant ok"  # made up for the test


def sha(s):
    return hashlib.sha256(s.encode()).hexdigest()


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, 0.0, "user", "q"), (1, 2, 1, 0.9, "assistant", "good"), (1, 3, 1, 0.1, "assistant", "bad"),
            (1, 4, 2, 0.8, "user", "more"), (1, 5, 4, None, "assistant", "end"), (2, 7, 99, 1.0, "user", "orphan"),
            (3, 1, 2, 1.0, "user", "loop"), (3, 2, 1, 1.0, "user", "loop")]  # made-up chats
    both = chat.format_paths(chat.best_paths(spark, spark.createDataFrame(rows, SCHEMA), per_tree=2)).collect()
    texts = {(r["tree"], r["rank"]): r["formatted"] for r in both}
    turn = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert texts == {
        (1, 1): turn("user", "q") + turn("assistant", "good") + turn("user", "more") + turn("assistant", "end"),
        (1, 2): turn("user", "q") + turn("assistant", "bad"),
        (2, 1): turn("user", "orphan"),
    }


def test_conversations_read_back_as_they_were(spark):
    odd = ["", None, SAID, "a\\b\n", "<\\|im_end|>", "<\\\\|x<|<|", "<|im_start|>\n\n", "ü😀 ", "\\n<", "$1 \\1", "x" * 100_000]
    roles = ["assistant", "user", None, "a\n\\n<|b", "assistant"]
    rows = [(c, t, roles[(c + t) % 5], odd[(c * 3 + t) % len(odd)]) for c in range(12) for t in range(9 + 30 * (c == 5))]
    rows += [(50, None, "user", "no turn"), (50, 0, "assistant", "same"), (50, 0, "assistant", "same")]
    got = {r["conv_id"]: r for r in chat.conversation_digests(
        spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {*range(12), 50}
    for c, r in got.items():
        turns = sorted((x for x in rows if x[0] == c), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))
        learnt = "".join(x[3] or "" for x in turns if x[2] == "assistant")
        assert r["turns_sha256"] == sha("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns))
        assert (r["n_turns"], r["loss_chars"], r["loss_sha256"]) == (len(turns), len(learnt), sha(learnt))


def test_no_conversations(spark):
    assert chat.conversation_digests(spark, spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_plan_grows_by_one_join_for_each_power(spark):
    jumps = [spark.createDataFrame([(1, 2, 1)], "tree int, id int, up int") for _ in range(9)]
    leaves = spark.createDataFrame([(1, 2)], "tree int, id int")
    plan = chat.along_paths(leaves, jumps)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 9
