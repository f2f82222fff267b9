"""Near-duplicate classes against exact comparison of all pairs, on made-up
families of texts that are hard to tell apart."""

from __future__ import annotations

import random
import re
from collections import Counter

from millwright.llm import near_duplicates


def _words(pick: random.Random, n: int) -> list[str]:
    return ["".join(pick.choice("abcdeilnorst") for _ in range(pick.randint(3, 7))) for _ in range(n)]


def _runs(text: str) -> Counter:
    words = re.findall(r"[0-9a-z]+", text.lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def test_classes_equal_exact_comparison(spark, monkeypatch):
    joins, join = [], near_duplicates.connected_components
    monkeypatch.setattr(near_duplicates, "connected_components", lambda *a: joins.append(1) or join(*a))
    pick = random.Random(11)
    texts = []
    for _ in range(3):
        base = _words(pick, 160)
        for _ in range(110):  # similar to the base, and to each other at about 0.5 to 0.9
            words = list(base)
            for _ in range(pick.choice([1, 2, 3, 5, 8])):
                words[pick.randrange(len(words))] = _words(pick, 1)[0]
            texts.append(" ".join(words[: pick.randint(130, 160)] + _words(pick, pick.randint(0, 12))))
    runs = [_runs(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j in range(i):
            shared = (a & runs[j]).total()
            if shared >= 0.8 * (a.total() + runs[j].total() - shared) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert 20 < len(set(group)) < 250
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(df).collect()}
    assert [found[i] for i in range(len(texts))] == group
    assert len(joins) <= 3  # every round costs the driver memory, so crowded texts must not need many


def test_texts_of_one_form_are_not_met_in_all_pairs(spark, monkeypatch):
    """Made-up letters share a form. Those with a short passage of their own are
    of one class; those with a longer one just miss it, at a similarity of 0.797."""
    met, pairs = [], near_duplicates._pairs
    monkeypatch.setattr(near_duplicates, "_pairs", lambda rows: met.append(rows.count()) or pairs(rows))
    pick = random.Random(5)
    form = _words(pick, 153)
    texts = [" ".join(form[:60] + _words(pick, 9 if i < 40 else 20) + form[60:]) for i in range(80)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(df).collect()}
    assert found == {i: 0 if i < 40 else i for i in range(80)}
    assert len(met) > 1 and sum(met[1:]) <= len(texts)
