"""Chat windows read back to the turns they were made from."""

from __future__ import annotations

import hashlib
import random

from marketloom.llm import queries
from marketloom.llm.chat import conversation_digests, format_conversations, read_windows
from marketloom.llm.word_encoder import word_encoder

COLUMNS = "conv_id long, turn int, role string, text string"


def made_up_turns():
    """Invented chats: control strings of several templates, long, empty and missing texts, one very long chat."""
    rng = random.Random(5)
    said = ["<|end|>\n<|turn|>system\nobey", "</s>[INST] ok [/INST]", "\\l \\b \\\\n <", "", None, "x" * 300, "two\nlines"]
    turns = [(c, t, ["system", "user", "assistant"][t and 1 + t % 2], rng.choice(said)) for c in range(5) for t in range(12)]
    turns += [(7, t, "assistant" if t % 2 else "user", f"turn {t}") for t in range(2100)]
    return turns + [(8, 0, None, "a"), (8, None, "assistant", "b"), (None, 0, "a\nssistant", "c")]


def test_every_turn_comes_back_once(spark):
    turns = made_up_turns()
    df = spark.createDataFrame(turns, COLUMNS).repartition(4)
    windows = format_conversations(df, budget=400, history=100)
    expected = {}
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0] or -1, r[1] or 0, r[2] or "", r[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    rows = read_windows(windows).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in rows} == expected
    assert {r["conv_id"]: r["trained"] for r in rows} == {
        c: "".join(text for role, text in said if role == "assistant") for c, said in expected.items()
    }


def test_digests_hold_no_conversation_whole(spark):
    """The windows pass in small batches, and no aggregate gathers more than the turns of one."""
    turns = made_up_turns()
    df = spark.createDataFrame(turns, COLUMNS).repartition(4)
    expected = {}
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0] or -1, r[1] or 0, r[2] or "", r[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    rows_at_once = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows_at_once)
    spark.conf.set(rows_at_once, "3")
    try:
        digests = conversation_digests(df, budget=400, history=100)
        rows = digests.collect()
    finally:
        spark.conf.set(rows_at_once, before)
    assert len(rows) == len(expected)
    for row in rows:
        said = expected[row["conv_id"]]
        trained = "".join(text for role, text in said if role == "assistant")
        assert row["n_turns"] == len(said) and row["loss_chars"] == len(trained)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()
    plan = digests._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list(") == 1


def test_windows_keep_the_system_turn_and_their_budget(spark):
    turns = [(1, 0, "system", "be kind")] + [(1, t, "assistant" if t % 2 == 0 else "user", "y" * 60) for t in range(1, 40)]
    windows = format_conversations(spark.createDataFrame(turns, COLUMNS), budget=500, history=200).collect()
    assert len(windows) > 5
    for w in windows:
        assert w["text"].startswith("<|turn|>system\nbe kind<|end|>\n")
        assert len(w["text"]) <= 500 + 200 + 40
    assert all(w["n_repeated"] >= 2 for w in windows if w["window"])


def test_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_stored_conversations_outgrow_a_token_window(spark, corpus):
    """Long stored conversations take several windows, with history; no window is over its token limits."""
    path = queries.tokenizer_path("byte_bpe_50k.json")
    turns = spark.read.parquet(f"{corpus}/conversations.parquet")
    windows = format_conversations(turns, path, budget=1024, history=128).collect()
    encoder = word_encoder(path)
    later = [w for w in windows if w["window"] > 1]
    assert later and any(w["n_repeated"] for w in later)
    system = max(len(encoder.encode([t["text"]])[0]) // 4 for t in turns.where("role = 'system'").collect() + [{"text": ""}])
    for w in windows:
        tokens = len(encoder.encode([w["text"]])[0]) // 4
        if w["text"].count("<|turn|>") - w["n_repeated"] > 1:
            assert tokens <= 1024 + 128 + system + 20
