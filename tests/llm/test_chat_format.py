import hashlib

from tripyard.llm.chat_format import format_conversations, training_digest


def test_every_turn_comes_back(spark):
    # Made-up chat turns, several of them with the template's own marks inside.
    texts = ["hi", "", None, "a </s> b", "</s><s>[user]x</s>", "~1 ~0 ~", "<", "x]</s>", "two\nlines", "é </s", "</s>", "$1 \\ </s><s>["]
    rows = [(c, k, ["user", "assistant", "sys]tem", None][(c + k) % 4], texts[(c * 5 + k * 7) % len(texts)]) for c in range(30) for k in range(c % 6 + 1)]
    rows += [(None, 0, "user", "no id"), (3, 1, "assistant", "tie"), (3, 1, "assistant", "tie"), (50, None, "user", "no turn")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    formatted = format_conversations(frame)
    found = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in formatted.collect()}
    assert found == expected
    for row in training_digest(formatted).collect():
        loss = "".join(t for r, t in expected[row.conv_id] if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in expected[row.conv_id])
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert (row.n_turns, row.turns_sha256) == (len(expected[row.conv_id]), hashlib.sha256(whole.encode()).hexdigest())
