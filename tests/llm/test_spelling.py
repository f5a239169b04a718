"""Spelling variants against a plain search for words one letter apart."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from marketloom.llm.spelling import document_words, spelling_variants


def plain_variants(words: list[str], min_length: int, min_count: int, times: int) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= min_length and c >= min_count}
    near = defaultdict(set)
    for w in n:
        for i in range(len(w)):
            shorter = w[:i] + w[i + 1 :]
            near[shorter, len(w) - 1].add(w)
            near[w[:i], w[i + 1 :]].add(w)
    links = defaultdict(set)
    for key, group in near.items():
        if isinstance(key[1], int):
            if key[0] in n:
                links[key[0]] |= group
                for w in group:
                    links[w].add(key[0])
        else:
            for w in group:
                links[w] |= group - {w}
    form = {}
    for w in n:
        best = min(links[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(links[w]), n.get(form[w])) for w in n}


def test_variants_equal_a_plain_search(spark):
    """Made-up words over a small alphabet, so that many are near, and of very different counts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcé", k=rng.randint(3, 7))) for _ in range(700)]
    words += [w for w in words[:250] for _ in range(rng.choice([3, 30, 300]))] + [None, "", None]
    table = spark.createDataFrame([(w,) for w in words], "word string").repartition(5)
    got = {r.word: tuple(r)[1:] for r in spelling_variants(table, min_length=4, min_count=1, times=5).collect()}
    expected = plain_variants([w for w in words if w], 4, 1, 5)
    assert got == expected
    assert any(form and root != form for form, root, *_ in expected.values())


def test_words_of_odd_documents(spark, odd_docs):
    words = document_words(odd_docs, min_length=5, carry=("id",))
    assert words.columns == ["id", "word"]
    found = Counter(r.word for r in words.collect())
    assert found["first"] == 1 and found["x" * 20000] == 1 and "one" not in found
    assert document_words(spark.createDataFrame([("ÀbÇ-DÉf×g 7h",)], "text string")).collect() == [
        ("ÀbÇ",), ("dÉf×g",), ("h",)
    ]
    assert spelling_variants(words.where("false").select("word")).count() == 0
