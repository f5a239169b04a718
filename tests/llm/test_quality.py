"""Quality measures against plain Python, and the hosts' verdicts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketloom.llm import quality, queries


def measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = len(words)
    return (
        n,
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        n < 50 or 100 * len(repeated) > 50 * n,
    )


def test_stored_documents(spark, corpus, corpus_texts):
    rows = queries.document_quality(spark, corpus).collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in rows} == {k: measure(t) for k, t in corpus_texts.items()}
    # Every source is mixed: their junk has far too many symbols, and nothing else has any.
    assert all(r["kept"] == (not r["base_failed"] and 10 * r["n_symbols"] <= r["n_words"]) for r in rows)


def test_odd_rows(odd_docs):
    judged = quality.judge_documents(odd_docs)
    rows = judged.select("text", "__quality.*").collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert tuple(row)[1:] == measure(row["text"]), row["text"][:80]
    assert quality.drop_poor_documents(odd_docs).columns == odd_docs.columns
    assert quality.drop_poor_documents(odd_docs.where("false")).count() == 0


def test_bad_host_loses_all_its_documents(spark):
    """The host's many failures outweigh its good documents; a small host is shrunk to the others."""
    good = " ".join(f"w{i}" for i in range(60))
    rows = [("bad", good if i < 5 else "short") for i in range(200)]
    rows += [("fine", "short" if i < 20 else good) for i in range(200)]
    rows += [("small", "short"), ("small", good), (None, good)]
    docs = spark.createDataFrame(rows, "source string, text string")
    kept = {r["source"]: r["n"] for r in quality.drop_poor_documents(docs).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert kept == {"fine": 180, "small": 1, None: 1}


def test_own_failures_weigh_with_those_of_the_host(spark):
    """Junk goes from mixed hosts and clean documents stay; a slight excess is forgiven where little else fails."""
    good = " ".join(f"w{i}" for i in range(60))
    symbols = " ".join(f"#w{i}" for i in range(60))
    lines = "\n".join([good] + [f"same {i % 2}" for i in range(20)])
    slight = good + " #######"
    rows = [("mixed", symbols if i < 30 else lines if i < 40 else good) for i in range(200)]
    rows += [("clean", slight if i < 2 else good) for i in range(200)]
    rows += [("junk", symbols if i < 195 else good) for i in range(200)]
    docs = spark.createDataFrame(rows, "source string, text string")
    kept = quality.drop_poor_documents(docs).groupBy("source", "text").count().collect()
    assert {tuple(r) for r in kept} == {("mixed", good, 160), ("clean", good, 198), ("clean", slight, 2)}


def test_prior_of_equal_hosts_is_bounded(spark):
    hosts = spark.createDataFrame([("a", 10, 5), ("b", 10, 5)], "host string, n_docs long, n_failed long")
    assert quality.beta_prior(hosts) == pytest.approx((50, 50))
