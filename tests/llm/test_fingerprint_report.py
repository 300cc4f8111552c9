"""The whole fingerprint report against plain Python, on made-up texts."""

import hashlib
import random
import tempfile

from macropanel.llm import fingerprints


def test_report_equals_plain_python(spark, documents, monkeypatch):
    random.seed(5)
    text = lambda n: " ".join(random.choice("abcdefgh") * random.randrange(1, 9) for _ in range(n))
    base = text(400)
    rows = [(0, None), (50, ""), (51, "ż" * 10), (52, text(200_000)), (100, base), (101, base), (102, base + " z"), (150, text(300))]
    rows += [(200 + n, text(random.randrange(60))) for n in range(30)]
    folder = tempfile.mkdtemp(prefix="texts-", dir="/tmp")
    documents(rows).write.parquet(f"{folder}/documents.parquet")
    texts = {i: t or "" for i, t in rows}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, [*order[1:], order[0]], strict=True))
    for broadcast in (fingerprints.BROADCAST_QUERIES, 0):
        monkeypatch.setattr(fingerprints, "BROADCAST_QUERIES", broadcast)
        got = {r.doc_id: r for r in fingerprints.fingerprint_stability(spark, folder).collect()}
        assert got.keys() == texts.keys()
        value = {i: int(r.fingerprint, 16) for i, r in got.items()}
        same = lambda a, b: 1 - (a ^ b).bit_count() / 64
        for i, r in got.items():
            own, after = texts[i], texts[following[i]]
            cut = len(own) // 3
            edited = own[: len(own) - cut] + after[:cut]
            assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
            assert r.near_next == same(value[i], value[following[i]])
            assert r.near_edited == same(value[i], int(r.edited_fingerprint, 16))
            near = sum((value[i] ^ v).bit_count() <= fingerprints.RADIUS for v in value.values())
            assert r.n_near == (near if i % 50 == 0 else None)
        assert got[100].n_near >= 2 and value[100] == value[101]
