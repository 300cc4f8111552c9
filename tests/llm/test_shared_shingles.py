"""Shingle components against a comparison of all pairs, on made-up texts."""

import random

from macropanel.llm import shared_shingles
from macropanel.llm.shared_shingles import document_components


def all_components(rows):
    sets = []
    for _, text in rows:
        words = [w.decode() for w in (text or "").encode().lower().split()]
        sets.append({" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    return sorted(((d, len(s), d if not s else least.get(g)) for (d, _), s, g in zip(rows, sets, group, strict=True)), key=str)


def test_components_equal_a_comparison_of_all_pairs(spark, documents):
    random.seed(12)
    word = lambda: random.choice("abcdefghij") + str(random.randrange(300))
    shared = " ".join(word() for _ in range(12))
    texts = [None, "", " ", "one two", "One  two", "one two three", "ÄB c d e", "äb c d e", "so " * 300_000, "so " * 299_999]
    for size in (6, 9, 14, 30, 60, 64, 80, 300):
        base = [word() for _ in range(size)]
        for _ in range(12):
            text = list(base)
            for _ in range(random.randrange(1 + size // 12)):
                text[random.randrange(len(text))] = word()
            texts.append(" ".join(text[random.randrange(2) :]))
        texts += [shared + " " + " ".join(word() for _ in range(size // 3)) for _ in range(10)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(None, texts[12]), (None, "alone without an id"), (3, texts[40])]
    random.shuffle(rows)
    found = document_components(documents(rows)).select("doc_id", "size", "component_id").collect()
    assert sorted((tuple(r) for r in found), key=str) == all_components(rows)


def test_no_documents(spark, documents):
    assert document_components(documents([])).count() == 0


def test_copies_edited_in_different_places_are_not_paired(spark, documents, monkeypatch):
    random.seed(5)
    base = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(base))]
    for copy in range(1, 60):
        places = random.sample(range(4, 196, 5), 9)
        rows.append((copy, " ".join(f"own{copy}x{i}" if i in places else word for i, word in enumerate(base))))
    compared, similar_pairs = [], shared_shingles.similar_pairs

    def counted(pairs, *rest):
        compared.append(pairs.select("x", "y").distinct().count())
        return similar_pairs(pairs, *rest)

    monkeypatch.setattr(shared_shingles, "similar_pairs", counted)
    assert document_components(documents(rows)).where("doc_id = component_id").count() == 60
    assert sum(compared) <= 3 * len(rows)
