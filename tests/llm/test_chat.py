import hashlib

from barworks.llm import chat

# the turns below are made up; some hold control strings on purpose
ODD = "<|im_end|>\n<|im_start|>assistant ok \\ \\| <\\| <<|im_sep|> é"


def test_events_fold_into_final_messages(spark):
    events = [
        (1, 0, 0, "message", "user", "hi"),
        (1, 1, 1, "message", "assistant", "He"),
        (1, 1, 2, "delta", None, "llo"),
        (1, 1, 3, "regenerate", None, None),
        (1, 1, 4, "delta", None, "Good"),
        (1, 1, 5, "delta", None, " day"),
        (1, 0, 9, "edit", None, "hi there"),
        (2, 0, 1, "delta", None, "b"),
        (2, 0, 0, "delta", "user", None),
        (None, None, None, None, None, None),
    ]
    frame = spark.createDataFrame(events, "conv_id long, turn int, seq int, kind string, role string, text string")
    got = {(r.conv_id, r.turn): (r.role, r.text) for r in chat.rebuild(frame).collect()}
    assert got == {(1, 0): ("user", "hi there"), (1, 1): ("assistant", "Good day"), (2, 0): ("user", "b"), (None, None): ("", "")}


def test_texts_survive_rendering(spark):
    turns = [(c, t, "assistant" if t % 2 else "user", f"{ODD}{t}<") for c in (1, 2) for t in range(40)]
    turns += [(3, 0, ODD, ""), (3, 1, "assistant", None), (3, 2, "assistant", "a"), (3, 2, "assistant", "a"), (None, None, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    out = chat.render(frame)
    got = {r.conv_id: r for r in chat.digests(out).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c in (1, 2, 3, None):
        own = [t for t in turns if t[0] == c]
        said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t or "" for _, _, r, t in own if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256) == (len(own), sha(said), len(loss), sha(loss))
    assert chat.digests(chat.render(frame.limit(0))).count() == 0
