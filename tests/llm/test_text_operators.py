"""Small made-up texts, compared with brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from macropanel.llm import decontaminate, fingerprints, licenses, near_duplicates, pii, repeated_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
random.seed(11)
VOCABULARY = ["alpha", "Beta", "gamma", "délta", "x1", "of", "the", "łódź"]


def words(n):
    return " ".join(random.choice(VOCABULARY) for _ in range(n))


ITEM = words(14)
SHORT_ITEM = "only five words in here"
ODD = [
    (1, None),
    (2, ""),
    (3, "  \n"),
    (4, f"{words(30)}. {ITEM} {words(9)}"),
    (5, f"{words(20)}, {SHORT_ITEM}! {words(3)}"),
    (6, words(4000)),
    (7, ITEM),
    (7, ITEM),
    (None, f"{ITEM}\n{words(5)}"),
    (8, "word " * 20),
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_hits(text, items, size=10):
    have, hit, found = WORD.findall(lower(text)), set(), set()
    for name, item in items:
        want = WORD.findall(lower(item))
        n = min(size, len(want))
        for i in range(len(want) - n + 1 if n else 0):
            for at in range(len(have) - n + 1):
                if have[at : at + n] == want[i : i + n]:
                    hit |= set(range(at, at + n))
                    found.add(name)
    return len(have), len(hit), sorted(found)


@pytest.mark.parametrize("max_windows", [decontaminate.MAX_WINDOWS, 1])
def test_benchmark_passages_match_brute_force(spark, documents, max_windows):
    items = [("10", ITEM), ("9", SHORT_ITEM), ("8", ""), ("7", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.find_benchmark_text(documents(ODD), benchmark, max_windows=max_windows)
    got = sorted((str(r.row.doc_id), r.hits.n_words, r.hits.n_hit, r.hits["items"]) for r in found.collect())
    assert got == sorted((str(i), *expected_hits(t, items)) for i, t in ODD)
    clean = decontaminate.remove_benchmark_text(documents(ODD), benchmark)
    assert clean.columns == documents([]).columns
    assert decontaminate.find_benchmark_text(clean, benchmark).where("hits.n_hit > 0").count() == 0
    left = {r.doc_id: r for r in clean.collect()}
    assert 7 not in left and left[6].text == ODD[5][1] and left[4].n_chars == len(left[4].text)


def test_empty_tables(spark, documents):
    none = documents([])
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.remove_benchmark_text(none, benchmark).count() == 0
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert fingerprints.with_next_text(none).count() == 0


def test_near_duplicates_match_brute_force(spark, documents):
    base = words(60)
    rows = [*ODD, *((20 + i, base + " tail" * i) for i in range(6)), *((40 + i, words(12)) for i in range(30))]
    prints = [near_duplicates.fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:  # smallest index reachable
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= near_duplicates.RADIUS:
                    root[i] = min(root[i], root[j])
    got = near_duplicates.document_components(documents(rows)).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.root, []).append(str(r.doc_id))
    expected = {}
    for (i, _), r in zip(rows, root, strict=True):
        expected.setdefault(r, []).append(str(i))
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))
    kept = near_duplicates.drop_near_duplicates(documents(rows))
    assert kept.columns == documents([]).columns and kept.count() == len(expected)


def test_dense_group_of_fingerprints_is_one_component(spark):
    center = 0x0123456789ABCDEF
    near = {center} | {center ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)}
    values = spark.createDataFrame([(v,) for v in near], "fingerprint long")
    assert near_duplicates.fingerprint_components(values).select("root").distinct().count() == 1


def test_suffix_array_orders_all_suffixes():
    for size in (0, 1, 7, 80):
        text = np.array([random.choice([1, 2, 3]) for _ in range(size)] + [0], np.uint8)
        raw = text.tobytes()
        order = repeated_text.suffix_array(text, repeated_text.byte_words(text))
        assert [raw[i:] for i in order] == sorted(raw[i:] for i in range(len(raw)))


def test_repeated_text_matches_brute_force(spark, documents):
    passage = words(40)
    rows = [*ODD, (30, f"{words(9)} {passage} {words(9)}"), (31, f"ü{passage[7:]}"), (32, "aé" * 200), (33, "é" + "aé" * 90)]
    size, owner = repeated_text.MATCH_BYTES, lambda i: repeated_text.LAST_ID if i is None else i
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - size + 1):
            first[data[at : at + size]] = min(first.get(data[at : at + size], repeated_text.LAST_ID), owner(i))
    expected = []
    for i, text in rows:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - size + 1):
            if first[data[at : at + size]] < owner(i):
                gone |= set(range(at, at + size))
        expected.append((str(i), bytes(b for at, b in enumerate(data) if at not in gone)))
    got = repeated_text.find_repeats(documents(rows)).collect()
    assert sorted((str(r.row.doc_id), repeated_text.kept_bytes(r.row.text, r.repeats)[0]) for r in got) == sorted(expected)


def test_license_phrases_and_notices(spark, documents):
    rows = [
        *ODD,
        (50, "Under the GNU General-Public License, version 3. MIT License"),
        (51, "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and documentation files"),
        (52, "apache; the license"),
    ]
    labels = [label for label, _ in [*licenses.PHRASES, *licenses.NOTICES]]
    found = {r.row.doc_id: [(labels[s.template], s.start) for s in r.found.spans] for r in licenses.find_licenses(documents(rows)).collect()}
    assert sorted(found[50]) == [("gpl", 2), ("gpl-3.0", 2), ("mit", 8)]
    assert [label for label, _ in found[51]] == ["mit"]
    assert not any(found[i] for i, _ in ODD) and not found[52]


def test_next_text_and_radius_search(spark, documents):
    rows = [(i, f"text {i}") for i in random.sample(range(1000), 60)]
    fingerprints.RANGE_ROWS, kept = 7, fingerprints.RANGE_ROWS
    try:
        got = {r.doc_id: r.next_text for r in fingerprints.with_next_text(documents(rows)).collect()}
    finally:
        fingerprints.RANGE_ROWS = kept
    order = sorted(rows, reverse=True)
    assert got == {i: order[(at + 1) % len(order)][1] for at, (i, _) in enumerate(order)}
    values = [random.getrandbits(63) for _ in range(50)]
    values += [v ^ (1 << random.randrange(63)) ^ (1 << random.randrange(63)) for v in values]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    pairs = {(r.query, r.fingerprint) for r in fingerprints.within_radius(table, table, 3).collect()}
    assert pairs == {(a, b) for a in values for b in values if (a ^ b).bit_count() <= 3}


def test_personal_data_spans_and_redaction(spark, documents):
    # All addresses and numbers are made up for the test.
    rows = [
        *ODD,
        (60, "é joe.x@mail.example.org_b@c.d, 10.0.0.255 and 10.0.0.256"),
        (61, "card 4111 1111 1111 1111 not 4111 1111 1111 1112; +1 (555) 010-9999"),
        (62, "Call me at 555-123-4567, order 1234567, on 2023-05-17."),
        (63, "1.1.1.1." * 300),
    ]
    found = {r.row.doc_id: r for r in pii.find_personal_data(documents(rows)).collect()}
    assert [tuple(s) for s in found[60].exact] == [("email", 2, 24), ("email", 24, 30), ("ip", 32, 42)]
    assert [(s.kind, s.start) for s in found[61].exact] == [("card", 5), ("phone", 50)]
    assert [tuple(s) for s in found[62].scored] == [("number", 11, 23)]
    assert len(found[63].exact) == 300
    redacted = {r.doc_id: r.text for r in pii.redact_personal_data(documents(rows)).collect()}
    assert redacted[62] == "Call me at [NUMBER], order 1234567, on 2023-05-17."
    assert redacted[61].startswith("card [CARD] not 4111") and redacted[61].endswith("[PHONE]")
    assert redacted[1] is None and redacted[6] == ODD[5][1]


def test_neighbouring_numbers_are_judged_apart(spark, documents):
    # All numbers are made up for the test.
    rows = [
        (1, "call 10.0.0.1 555-123-4567"),
        (2, "call 2024-05-17 555-123-4567 now"),
        (3, "phone: 555-123-4567 555-123-4568"),
        (4, "card 4111 1111 1111 1111 (555) 123-4567"),
        (5, "ssn 123-45-6789 987-65-4322"),
        (6, "phone: 555 123 4567"),
    ]
    redacted = {r.doc_id: r.text for r in pii.redact_personal_data(documents(rows)).collect()}
    assert redacted == {
        1: "call [IP] [NUMBER]",
        2: "call 2024-05-17 [NUMBER] now",
        3: "phone: [NUMBER] [NUMBER]",
        4: "card [CARD] [NUMBER]",
        5: "ssn [NUMBER] [NUMBER]",
        6: "phone: [NUMBER]",
    }


def test_texts_under_one_id_are_all_kept(spark, documents):
    texts = ["one two three four five six", "red green blue white black grey"]
    rows = documents([(1, texts[0]), (1, texts[1]), (2, texts[1]), (1, texts[0])])
    assert sorted(r.text for r in near_duplicates.drop_near_duplicates(rows).collect()) == texts


def test_repeats_across_a_very_long_text(spark, documents):
    long = "".join(random.choice("abcdefgh ") for _ in range(1_300_000))
    passage = "x" * 3 + long[1_200_000:1_200_070] + "y" * 9
    rows = [(1, long), (2, passage), (3, long[:60] + "é" + long[50:99]), (4, None), (5, long[-50:])]
    left = {r.doc_id: r.text for r in repeated_text.remove_repeats(documents(rows)).collect()}
    assert left == {1: long, 2: "x" * 3 + "y" * 9, 3: "é" + long[50:99], 4: None, 5: ""}


def test_different_pieces_with_one_digest_are_compared():
    names = ["key", "digest", "check", "owner", "uid", "place"]
    rows = [(5, 7, 1, 1, 11, 1), (5, 7, 2, 2, 12, 1), (5, 7, 2, 3, 13, 1)]
    batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)
    judged = [(r["uid"], r["repeated"]) for b in repeated_text._judge(iter([batch])) for r in b.to_pylist()]
    assert sorted(judged) == [(11, False), (12, False), (13, True)]


def test_notices_with_a_word_inserted_anywhere(spark, documents):
    """Long notices are found with one made-up word more, wherever it stands."""
    rows, wanted = [], []
    for label, notice in licenses.NOTICES:
        told = notice.split()
        for at in range(1, len(told)) if len(told) >= 20 else ():
            rows.append((len(rows), " ".join(["Some text.", *told[:at], "indeed", *told[at:], "More text."])))
            wanted.append(label)
    labels = [label for label, _ in [*licenses.PHRASES, *licenses.NOTICES]]
    found = licenses.find_licenses(documents(rows)).collect()
    missing = [r.row.text for r in found if wanted[r.row.doc_id] not in {labels[s.template] for s in r.found.spans}]
    assert len(found) == len(rows) > 60 and missing == []
