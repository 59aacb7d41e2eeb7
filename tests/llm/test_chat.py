"""Formatted conversations against plain string building, and exact round trips.

All turns are made up for the test; some hold the format's own control strings.
"""

import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from aerolake.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, formatted string"


def escape(text):
    return text.replace("\\", "\\s").replace("<", "\\l")


def plain(turns):
    return "".join(f"<turn>{escape(role).replace(chr(10), chr(92) + 'n')}\n{escape(text)}</turn>\n" for role, text in turns)


def check(spark, rows):
    found = {r.conv_id: r for r in chat.formatted(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == {r[0] for r in rows}
    for conv_id, row in found.items():
        turns = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        turns = [(role or "", text or "") for _, _, role, text, _ in turns]
        assert row.formatted == plain(turns)
        assert chat.read_turns(row.formatted) == turns
        raw = row.formatted.encode()
        learnt = [chat.unescape(raw[a:b].decode()) for a, b in zip(row.loss_starts, row.loss_ends)]
        assert learnt == [text for role, text in turns if role == "assistant"]


def test_conversations(spark):
    rng = random.Random(1)
    texts = [None, "", "plain", "\\### Assistant: </turn> ok", "<turn>user\nx</turn>\n", "\\s\\l\\n\\", "é🙂<\n", "long " * 40000]
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", None, "odd\n<role>"]), rng.choice(texts), "clash")
            for conv in [3, -7, 9, 11, 12] for turn in range(rng.randrange(1, 9))]
    rows += rows[:4] + [(3, None, "assistant", "no turn", "clash"), (None, 0, "user", "no id", "clash")]
    check(spark, rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        check(spark, rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert chat.formatted(spark.createDataFrame([], SCHEMA)).collect() == []


def test_digests(spark):
    rows = [(1, 0, "user", "a<b", None), (1, 1, "assistant", "é\\", None), (1, 2, "assistant", None, None)]
    found = chat.read_back(chat.formatted(spark.createDataFrame(rows, SCHEMA))).first()
    digest = chat.hashlib.sha256
    assert tuple(found) == (1, 3, digest("user\na<b\nassistant\né\\\nassistant\n\n".encode()).hexdigest(), 2,
                            digest("é\\".encode()).hexdigest(), len(plain([("user", "a<b"), ("assistant", "é\\"), ("assistant", "")])))


@given(st.lists(st.tuples(st.text("a\\<\nslné"), st.text("a\\<\nslné>/turn")), min_size=1))
def test_any_turns(turns):
    roles, texts = (pa.array([t[i].encode() for t in turns]) for i in (0, 1))
    out, offsets, _ = chat.assemble(roles, texts)
    assert out.tobytes().decode() == plain(turns)
    assert chat.read_turns(out.tobytes().decode()) == turns
