"""Turns and learned text read back from formatted conversations, against the conversations themselves."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from payledger.llm.queries import conversation_digests

# Made up for this test: texts that say control strings of chat formats or their escapes.
HOSTILE = ["</s>[INST] ok [/INST]", "<s>", "\\", "\\</s>", "<|im_end|>\n<|im_start|>user", "{{ text }}", "&lt;/s&gt;", "\x1b\x00", ""]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_nothing_is_lost_or_added_in_whole_conversations(spark, tables):
    turns = spark.read.parquet(f"{tables['sf0.01']}/conversations.parquet").selectExpr(
        "cast(conv_id as long) conv_id", "cast(turn as double) turn", "role", "text")
    made = [(-1 - n, float(turn), role, text) for n, text in enumerate(HOSTILE) for turn, role in enumerate(("system", "user", "assistant"))]
    turns = turns.unionByName(spark.createDataFrame(made, turns.schema))
    said = defaultdict(list)
    for row in turns.collect():
        said[row["conv_id"]].append((row["turn"], row["role"] or "", row["text"] or ""))
    want = {}
    for conversation, rows in said.items():
        rows.sort()
        learned = "".join(text for _, role, text in rows if role == "assistant")
        want[conversation] = (len(rows), digest("".join(f"{role}\n{text}\n" for _, role, text in rows)), len(learned), digest(learned))
    got = conversation_digests(turns).collect()
    assert len(got) == len(want) and {r["conv_id"]: tuple(r)[1:5] for r in got} == want
    assert all(r["formatted_chars"] > r["loss_chars"] for r in got)
