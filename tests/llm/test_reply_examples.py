"""Training examples from conversations, read back and compared with the conversations themselves."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from starweave.llm.reply_examples import CLOSE, OPEN, conversation_digests, reply_examples, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, example string, whole long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def conversations() -> list[tuple]:
    """Made-up turns: control strings inside texts and roles, NULLs, repeated rows, no replies, one long conversation."""
    rng = random.Random(3)
    parts = ["<turn>", "</turn>", "\\", "<\\turn>", "<\\/turn>", "\n", "<\\n>", "é💡", "", "hello ", "assistant", "<", ">"]
    noise = lambda: "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
    rows = [(c, t, rng.choice(["user", "assistant", "system", noise()]), noise()) for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(100, None, None, None), (100, 1, "assistant", None), (100, 1, "assistant", None), (101, 0, "user", "no reply"), (None, 0, "assistant", "no id")]
    rows += [(102, t, ("user", "assistant")[t % 2], f"turn {t} {'x' * 50}") for t in range(300)]
    return [(*r, "own", 1) for r in rows]


def test_examples_hold_every_turn_and_train_each_reply_once(spark):
    rows, by = conversations(), defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by[conv].append(((turn is not None, turn), (role is not None, (role or "").encode()), (text is not None, (text or "").encode()), role, text))
    examples = reply_examples(spark.createDataFrame(rows, SCHEMA)).cache()
    want = set()
    for conv, turns in by.items():
        turns = [(role, text or "") for *_, role, text in sorted(turns, key=lambda t: t[:3])]
        loss = "".join(text for role, text in turns if role == "assistant")
        want.add((conv, len(turns), sha("".join(f"{role or ''}\n{text}\n" for role, text in turns)), len(loss), sha(loss)))
    assert {tuple(r)[:5] for r in conversation_digests(examples).collect()} == want

    long = sorted(examples.filter("conv_id = 102").collect(), key=lambda r: r.example)
    assert len(long) == 150
    for k, r in enumerate(long):
        assert r.text[r.loss_start : r.loss_start + r.loss_chars] == f"turn {2 * k + 1} {'x' * 50}"
        assert r.text.count(OPEN) == r.text.count(CLOSE) == 2 * k + 2 and long[-1].text.startswith(r.text)
    assert [(r.loss_start, r.loss_chars) for r in examples.filter("conv_id = 101").collect()] == [(None, None)]


def test_no_conversations_and_plain_text(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert reply_examples(empty).count() == conversation_digests(reply_examples(empty)).count() == 0
    one = spark.createDataFrame([(1, 0, "assistant", "a < b \\ c", "own", 1)], SCHEMA)
    example = reply_examples(one)
    assert example.select(unescaped(example["text"])).first()[0] == "<turn>assistant\na < b \\ c</turn>\n"


def test_python_takes_no_part(spark):
    plan = conversation_digests(reply_examples(spark.createDataFrame([], SCHEMA)))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and plan.split("== Physical Plan ==")[1].count("Exchange hashpartitioning") == 1
