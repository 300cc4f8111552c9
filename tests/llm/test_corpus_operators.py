"""Toxicity, mixing, page text, archives and the pipeline on small made-up rows."""

import gzip
import random

import pytest

from macropanel.llm import html_text, mixing, toxicity, warc


def test_toxicity_learns_held_out_labels(spark, documents):
    # Invented insults stand in for real ones.
    random.seed(2)
    plain = [f"w{i}" for i in range(60)]
    rows, labels = [], []
    for i in range(900):
        text = random.sample(plain, 12)
        toxic = i % 4 == 0
        if toxic:
            text[3] = random.choice(["blarg", "snorf", "grubblet"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    rows += [(None, None), (2000, "")]
    known = spark.createDataFrame([x for x in labels if x[0] < 600] + [(1, None), (9999, 1)], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(documents(rows), known).collect()}
    wrong = [i for i, toxic in labels if i >= 600 and (i in kept) == bool(toxic)]
    assert len(wrong) <= 3 and {None, 2000} <= kept
    assert toxicity.drop_toxic(documents(rows), known.limit(0)).count() == len(rows)


def test_capped_shares_meet_all_words():
    assert mixing.capped_shares([100, 100], [1, 3]) == [50, 150]
    assert mixing.capped_shares([10, 990], [3, 1]) == [30, 970]
    assert mixing.capped_shares([0, 10], [1, 1]) == [0, 10]
    assert mixing.capped_shares([], []) == []


def test_mix_takes_targets_and_repeats_itself(spark, documents):
    rows = documents([(i, "a b\tc " * (i % 50)) for i in range(200)], "big").union(
        documents([(500 + i, "x y z") for i in range(20)] + [(None, None), (7, "p q"), (7, "p q")], None)
    )
    first = sorted(map(str, mixing.mix_sources(rows, block_words=16).collect()))
    assert first == sorted(map(str, mixing.mix_sources(rows, block_words=16).collect()))
    mixed = mixing.mix_sources(rows, block_words=16).collect()
    assert all(len(r.text.split()) == r.n_words <= 16 for r in mixed)
    sizes = {"big": sum(3 * (i % 50) for i in range(200)), None: 64}
    targets = dict(zip(["big", None], mixing.capped_shares(list(sizes.values()), [1, 2]), strict=True))
    for source, target in targets.items():
        assert abs(sum(r.n_words for r in mixed if r.source == source) - target) <= 16
    assert mixing.mix_sources(documents([])).count() == 0


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy &amp; save</div>
<article><h1>Caf&eacute;  news</h1><p><b>First part,<br>same block.<p>Second &lt;part&gt; of it is longer than the rest.
<div class="comments"><p>I disagree with a very long reader comment that must not be here.</div></article>
<form><p>Subscribe</p></form><footer>&copy; me</footer></body></html>"""


def test_main_text_of_pages():
    assert html_text.main_text(PAGE) == "Café news\nFirst part, same block.\nSecond <part> of it is longer than the rest."
    for odd in (None, "", "<", "<!-- open", "</p></p>", "<div>" * 3000):
        assert isinstance(html_text.main_text(odd), str)
    assert html_text.main_text("plain text") == "plain text"


def test_whole_pages_in_forms_and_without_end_of_head():
    told = "".join(f"<p>Part {i} of the story is told at some length, with a reason and a place.</p>" for i in range(5))
    text = "\n".join(f"Part {i} of the story is told at some length, with a reason and a place." for i in range(5))
    login = "<form><label>Name</label><input><button>Send</button></form>"
    for page in (
        f"<html><head><title>T</title></head><body><form action='/'>{told}<input><button>Go</button></form></body></html>",
        f"<html><head><title>T</title><meta charset=utf-8><body>{told}{login}</body></html>",
        f"<head><title>T</title><div>{told}</div>{login}",
        f"<body><div>{told}</div><div>© 2024 The Daily Made-up</div><div>Subscribe now for 3 a month!</div></body>",
        f"<body>{told}<div>Copyright 2024, all rights reserved.</div></body>",
    ):
        assert html_text.main_text(page) == text


def test_pages_as_a_table(spark):
    schema = "page_id long, html string, text int"
    rows = [(1, "<p>one</p>", 0), (1, "<p>one</p>", 0), (None, None, None)]
    pages = spark.createDataFrame(rows, schema)
    assert [r[0] for r in pages.select(html_text.page_text("html")).collect()] == ["one", "one", ""]
    assert pages.limit(0).select(html_text.page_text("html")).count() == 0


def test_main_text_without_telling_markup():
    links = "<ul>" + "".join(f'<li><a href="/{i}">Topic number {i}</a></li>' for i in range(4)) + "</ul>"
    parts = [f"Part {i} of the story is told at some length, with a reason, a place and a time for it." * 3 for i in range(6)]
    told = [f"<p>{part}</p>" for part in parts]
    notice = "<div><div>Log in</div><div>Help</div></div>"
    whole = f"<body><div>{links}</div>{notice}<div><h1>Story</h1>{''.join(told)}</div><div>{links}</div></body>"
    assert html_text.main_text(whole) == "\n".join(["Story", *parts])
    split = f"<body>{links}<h1>Story</h1><div>{''.join(told[:3])}</div><div>{''.join(told[3:])}</div>{notice}{links}</body>"
    assert html_text.main_text(split) == "\n".join(["Story", *parts])
    bare = f"<body>{links}<div>{'<br>'.join(parts)}</div>{notice}{links}</body>"
    assert html_text.main_text(bare) == " ".join(parts)
    assert html_text.main_text(f"<body>{links}{''.join(told)}{links}</body>") == "\n".join(parts)


@pytest.mark.parametrize("name", ["content with-sidebar", "no-sidebar", "page-header-widget"])
@pytest.mark.parametrize("tag", ["div", "span", "x-page"])
def test_telling_names_on_what_wraps_the_page(name, tag):
    story = "<p>The <span>story</span> is long enough to be most of the page.</p><p>It has a second part as well.</p>"
    text = "The story is long enough to be most of the page.\nIt has a second part as well."
    side = '<div class="sidebar">Other things to read</div><span class="share">Share</span>'
    assert html_text.main_text(f'<body><{tag} class="{name}"><div>{story}</div>{side}</{tag}></body>') == text
    cards = '<div class="related"><article>Another story</article></div>'
    assert html_text.main_text(f'<body><{tag} id="{name}"><article>{story}</article>{side}</{tag}>{cards}</body>') == text


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archive_round_trip(spark, scratch, compression):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (None, "u", "x" * 100_000)]
    path = f"{scratch}/warc-{compression}"
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path, compression)
    rows = warc.read_warc(spark, path).collect()
    assert all(r.problem is None for r in rows)
    kinds = {r.headers["warc-record-id"]: (r.headers["warc-type"], r.headers.get("warc-refers-to"), r.payload_bytes) for r in rows}
    assert kinds == {
        "<urn:page:1>": ("revisit", "<urn:page:2>", 9),
        "<urn:page:2>": ("response", None, 9),
        "<urn:page:3>": ("revisit", "<urn:page:4>", 0),
        "<urn:page:4>": ("response", None, 0),
        "<urn:page:>": ("response", None, 100_000),
    }


def record(text):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + text
    return b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)


def test_salvage_goes_on_after_damage():
    # Deliberately damaged files: a wrong length in the plain one, broken bytes in a compressed member.
    plain = record(b"one") + record(b"two").replace(b"Length: 22", b"Length: 99") + record(b"three")
    found = list(warc.salvage(plain))
    assert [f[5] for f in found if not f[2]] == [b"one", b"three"]
    assert [(f[0], f[1]) for f in found if f[2]] == [(len(record(b"one")), len(record(b"two")))]
    members = [gzip.compress(record(t), mtime=0) for t in (b"one", b"two" * 50, b"three")]
    members[1] = members[1][:20] + b"\xff" * 12 + members[1][32:]
    found = list(warc.salvage(b"".join(members)))
    assert [f[5] for f in found if not f[2]] == [b"one", b"three"] and any(f[2] for f in found)


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_salvage_of_written_files(spark, scratch, compression):
    # The written file is damaged on purpose: at its start, and in the middle of a record.
    random.seed(4)
    pages = [(i, "u", f"page {i} " + " ".join(str(random.random()) for _ in range(200))) for i in range(20)]
    path = f"{scratch}/warc-damaged-{compression}"
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path, compression)
    files = [bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect()]
    stored = [[f[5] for f in warc.salvage(data)] for data in files]
    assert sorted(page for of in stored for page in of) == sorted(p[2].encode() for p in pages)
    for data, of in zip(files, stored, strict=True):
        found = list(warc.salvage(b"\xff\xff\xff" + data[3:]))
        assert [f[5] for f in found if not f[2]] == of[1:] and found[0][2]
        middle = len(data) // 2
        found = [f[5] for f in warc.salvage(data[:middle] + b"\xff" * 600 + data[middle + 600 :]) if not f[2]]
        assert len(found) >= len(of) - 2 and set(found) < set(of)


def test_salvage_keeps_all_before_damage():
    # A member of many records, damaged on purpose near its end.
    random.seed(5)
    texts = [random.randbytes(300).hex().encode() for _ in range(60)]
    packed = gzip.compress(b"".join(map(record, texts)), mtime=0)
    found = [f[5] for f in warc.salvage(packed[:-900] + b"\xff" * 900) if not f[2]]
    assert len(found) >= 50 and found == texts[: len(found)]


def test_pipeline_runs_all_stages(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf0001).columns == columns, name
    mixed = corpus_pipeline.run(spark, sf0001)
    assert mixed.count() > 0 and {"source", "doc_ids", "text"} <= set(mixed.columns)
