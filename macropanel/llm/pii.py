"""Find and redact personal data with exact patterns and boosted trees, all inside the JVM.

Four kinds have exact rules and are always reported: e-mail addresses, IPv4
addresses, payment card numbers that pass Luhn's check, and international phone
numbers. High-recall generators then propose further, overlapping spans: every run of
up to ``RUN_PIECES`` neighbouring numbers, and spelled-out e-mail addresses. Those that
an exact span covers in part are dropped. Gradient-boosted trees score the others by
their format and by the words before them. Of the spans above their kind's calibrated
threshold, the best-scoring ones that do not overlap are reported too.

The trees are fitted on labelled examples that are made here by rule (``EXAMPLES``):
no labelled personal data is needed or kept. They become one SQL expression, so
documents are scanned in place without a shuffle. Each threshold is the lowest score
at which the held-out examples of its kind reach ``PRECISION``.

Offsets count code points from 0, end exclusive. Null and empty texts have no spans.
Patterns use possessive quantifiers and start only at the start of a run, which keeps
the matches of the plain patterns but takes linear time on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.decontaminate import with_text
from macropanel.llm.text import cut_spans

_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Wide patterns whose matches the trees judge.
GENERATORS = {
    "number": r"(?<![A-Za-z0-9+.,@_/-])\(?[0-9]++(?:[()./-]++[0-9]++)*+(?![A-Za-z0-9@_])[\x20)./-]*+",
    "spelled_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,64}(?:\x20?[(\[]dot[)\]]\x20?[A-Za-z0-9-]{1,64}){1,4}",
}
#: Most neighbouring matches of the number pattern in one span, and the span's length.
RUN_PIECES = 6
RUN_CHARS = (6, 26)
CONTACT = r"(?i)(?:tel|phone|call|mobile|fax|card|visa|ssn|social|mail|contact|reach)[^\n]{0,16}$"
COUNTING = r"(?i)(?:version|page|order|isbn|total|item|no\.?|nr\.?|date|since|from|between|id)[^\n]{0,8}$"
CONTEXT_CHARS = 24
FEATURES = ["digits", "groups", "first", "last", "parens", "dots", "luhn", "year", "contact", "counting", "spelled"]
PRECISION = 0.99
#: Made-up labelled examples: kind, format (each 9 a random digit), words before it, whether it is personal.
EXAMPLES = [
    ("number", "(999) 999-9999", "call me at ", 1),
    ("number", "999-999-9999", "phone: ", 1),
    ("number", "999 999 9999", "mobile ", 1),
    ("number", "999.999.9999", "fax ", 1),
    ("number", "(999) 999-9999", "and then ", 1),
    ("number", "999-99-9999", "ssn ", 1),
    ("number", "999-99-9999", "social security ", 1),
    ("number", "0999 9999999", "tel. ", 1),
    ("number", "2099-19-29", "date ", 0),
    ("number", "2099-19-29", "call ", 0),
    ("number", "1999-2099", "between ", 0),
    ("number", "19.09.2099", "on ", 0),
    ("number", "999 999 999", "a total of ", 0),
    ("number", "9999999", "order ", 0),
    ("number", "9999999999", "and then ", 0),
    ("number", "999-9-99-999999-9", "isbn ", 0),
    ("number", "9.99999999", "about ", 0),
    ("number", "99.9.999", "version ", 0),
    ("number", "999999999999999", "item ", 0),
    ("number", "999 999-9999", "page ", 0),
    ("number", "999-999-9999", "order no. ", 0),
    ("number", "999-999-9999 999-999-9999", "phone: ", 0),
    ("number", "2099-19-29 999-999-9999", "call ", 0),
    ("number", "999-99-9999 999-99-9999", "ssn ", 0),
    ("spelled_email", "ab99 (at) host9 (dot) org", "write to ", 1),
    ("spelled_email", "joe (at) mail (dot) com", "or ", 1),
    ("spelled_email", "ab99[at]host9[dot]org", "mail ", 1),
]
EXAMPLE_COPIES = 120
PART_MATCHES = 128


def find_all(text: Column, pattern: str) -> Column:
    """All matches from left to right as structs of ``start``, ``end`` and ``value``."""
    gaps = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    def add(seen: Column, pair: Column) -> Column:
        start = seen["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        one = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        more = F.when(pair["value"].isNull(), seen["of"]).otherwise(F.concat(seen["of"], F.array(one)))
        return F.struct(end.alias("at"), more.alias("of"))

    def located(part: Column, begin: Column) -> Column:
        return F.aggregate(part, F.struct(begin.alias("at"), none.alias("of")), add)["of"]

    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value:string>>")
    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    # Sums run over parts of the matches, so that very many matches in one text stay cheap.
    firsts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(PART_MATCHES))
    parts = F.transform(firsts, lambda first: F.slice(pairs, first, PART_MATCHES))
    length = lambda pair: pair["gap"] + F.coalesce(F.length(pair["value"]), F.lit(0))
    lengths = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda n, pair: n + length(pair)))
    begins = F.aggregate(
        lengths, F.array(F.lit(0)), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n))
    )
    return F.flatten(F.zip_with(parts, F.slice(begins, 1, F.size(parts)), located))


def number_runs(pieces: Column) -> Column:
    """Every run of up to ``RUN_PIECES`` matches that follow each other without a gap, ending with a digit."""

    def run(at: Column, count: int) -> Column:
        of = F.slice(pieces, at, count)
        value = F.regexp_replace(F.array_join(F.transform(of, lambda m: m["value"]), ""), "[^0-9]+$", "")
        start = F.get(of, F.lit(0))["start"]
        whole = (F.size(of) == count) & (F.get(of, F.lit(count - 1))["end"] - start == F.aggregate(of, F.lit(0), lambda n, m: n + m["end"] - m["start"]))
        return F.when(whole, F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")))

    starts = F.when(F.size(pieces) > 0, F.sequence(F.lit(1), F.size(pieces)))
    runs = F.flatten(F.transform(starts, lambda at: F.array(*[run(at, count) for count in range(1, RUN_PIECES + 1)])))
    return F.filter(runs, lambda m: m.isNotNull() & (m["end"] - m["start"]).between(*RUN_CHARS))


def best_apart(spans: Column) -> Column:
    """Spans in order of falling ``score``, longer ones first, without those that overlap an earlier one."""
    ranked = F.array_sort(
        F.transform(
            spans,
            lambda m: F.struct((-m["score"]).alias("rank"), (m["start"] - m["end"]).alias("size"), m["start"].alias("start"), m["end"].alias("end")),
        )
    )
    none = F.from_json(F.lit("[]"), "array<struct<rank:double,size:int,start:int,end:int>>")
    free = lambda kept, m: ~F.exists(kept, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
    chosen = F.aggregate(ranked, none, lambda kept, m: F.when(free(kept, m), F.concat(kept, F.array(m))).otherwise(kept))
    return F.array_sort(F.transform(chosen, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def exact_spans(text: Column) -> dict[str, Column]:
    """The matches of the four exact kinds that pass their checks."""
    has = {
        "email": F.contains(text, F.lit("@")),
        "ip": text.rlike(r"[0-9]\.[0-9]"),
        "card": text.rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]"),
        "phone": F.contains(text, F.lit("+")),
    }
    count = lambda m: F.length(_digits(m["value"]))
    checks = {
        "email": lambda m: F.lit(True),
        "ip": lambda m: m["value"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": lambda m: count(m).between(16, 19) & F.call_function("luhn_check", _digits(m["value"])),
        "phone": lambda m: count(m).between(8, 15),
    }
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value:string>>")
    return {
        kind: F.when(has[kind], F.filter(find_all(text, pattern), checks[kind])).otherwise(none)
        for kind, pattern in PATTERNS.items()
    }


def span_features(value: Column, before: Column) -> list[Column]:
    """Format of a span and hints in the words before it, as numbers."""
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    count = lambda text: F.length(value) - F.length(F.replace(value, F.lit(text), F.lit("")))
    features = {
        "digits": F.length(_digits(value)),
        "groups": F.size(groups),
        "first": F.length(F.coalesce(F.get(groups, F.lit(0)), F.lit(""))),
        "last": F.length(F.coalesce(F.get(groups, F.size(groups) - 1), F.lit(""))),
        "parens": count("("),
        "dots": count("."),
        "luhn": F.coalesce(F.call_function("luhn_check", _digits(value)), F.lit(False)),
        "year": value.rlike(r"(?<![0-9])(?:19|20)[0-9][0-9](?![0-9])"),
        "contact": before.rlike(CONTACT),
        "counting": before.rlike(COUNTING),
        "spelled": value.rlike(r"[(\[]at[)\]]"),
    }
    return [features[name].cast("double").alias(name) for name in FEATURES]


def labelled_examples(spark: SparkSession) -> DataFrame:
    """``EXAMPLES`` written out with pseudorandom digits; every third copy is held out."""
    rows = spark.createDataFrame(EXAMPLES, "kind string, format string, before string, label int")
    copies = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(EXAMPLE_COPIES - 1))))
    digit = lambda c, i: F.when(c == "9", F.pmod(F.xxhash64("format", "before", "copy", i), F.lit(10)).cast("string"))
    value = F.array_join(F.transform(F.split("format", ""), lambda c, i: F.coalesce(digit(c, i), c)), "")
    return copies.select("kind", value.alias("value"), "before", "label", (F.col("copy") % 3 == 0).alias("held_out"))


def _tree_value(node, feature: Callable[[str], Column]) -> Column:
    """A fitted tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    test = feature(FEATURES[split.featureIndex()]) <= float(split.threshold())
    return F.when(test, _tree_value(node.leftChild(), feature)).otherwise(_tree_value(node.rightChild(), feature))


class SpanScorer:
    """Boosted trees as a column expression, with one threshold per kind of candidate."""

    def __init__(self, spark: SparkSession):
        examples = labelled_examples(spark)
        table = examples.select("kind", "held_out", "label", *span_features(F.col("value"), F.col("before")))
        table = VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(table).coalesce(1).cache()
        trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=5, maxDepth=3, stepSize=0.5, seed=5)
        model = trees.fit(table.where("not held_out"))
        self._trees = list(zip(model.treeWeights, [t._java_obj.rootNode() for t in model.trees], strict=True))
        scored = table.where("held_out").select("kind", "label", self.score(F.col).alias("score"))
        self.thresholds = {kind: self._threshold([r for r in scored.collect() if r.kind == kind]) for kind in GENERATORS}
        table.unpersist()

    @staticmethod
    def _threshold(rows: list) -> float:
        good = [
            r.score
            for r in rows
            if (above := [o.label for o in rows if o.score >= r.score]) and sum(above) >= PRECISION * len(above)
        ]
        return min(good, default=2.0)

    def score(self, feature: Callable[[str], Column]) -> Column:
        """Score from 0 to 1, given the column of each feature by name."""
        margin = sum((_tree_value(root, feature) * weight for weight, root in self._trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Every document as ``row`` with ``exact`` and ``scored``: arrays of ``kind``, ``start`` and ``end``."""
    scorer = SpanScorer(documents.sparkSession)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    found = documents.select(F.struct("*").alias("row"))
    found = found.withColumns({f"of_{kind}": spans for kind, spans in exact_spans(text).items()})
    named = lambda kind: F.transform(
        f"of_{kind}", lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    )
    wide = {
        "number": F.when(text.rlike("[0-9]"), find_all(text, GENERATORS["number"])),
        "spelled_email": F.when(text.rlike(r"[(\[]at[)\]]"), find_all(text, GENERATORS["spelled_email"])),
    }
    found = found.select("row", F.concat(*[named(kind) for kind in PATTERNS]).alias("exact"), *[c.alias(k) for k, c in wide.items()])
    found = found.withColumn("number", number_runs(F.col("number")))
    none = F.from_json(F.lit("[]"), "array<struct<kind:string,start:int,end:int>>")

    def selected(kind: str) -> Column:
        before = lambda m: F.substring(text, F.greatest(m["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT_CHARS)))
        free = lambda m: ~F.exists("exact", lambda e: (e["start"] < m["end"]) & (m["start"] < e["end"]))
        judged = F.transform(
            F.filter(kind, free), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), *span_features(m["value"], before(m)))
        )
        scored = F.transform(judged, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), scorer.score(m.getField).alias("score")))
        good = F.filter(scored, lambda m: m["score"] >= scorer.thresholds[kind])
        return F.coalesce(
            F.transform(best_apart(good), lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))),
            none,
        )

    return found.select("row", "exact", F.concat(*[selected(kind) for kind in GENERATORS]).alias("scored"))


def merged_spans(spans: Column) -> Column:
    """Spans in order of their start, overlapping ones joined under the first one's kind."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(seen: Column, span: Column) -> Column:
        last = F.get(seen, F.size(seen) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["kind"].alias("kind"))
        return F.when(last["end"] > span["start"], F.concat(F.slice(seen, 1, F.size(seen) - 1), F.array(joined))).otherwise(
            F.concat(seen, F.array(span))
        )

    return F.aggregate(ordered, F.from_json(F.lit("[]"), "array<struct<start:int,end:int,kind:string>>"), add)


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Documents with each span replaced by its kind in brackets, such as ``[EMAIL]``.

    Other columns stay as they are; ``n_chars``, where there is one, follows the text.
    """
    found = find_personal_data(documents).select("row", merged_spans(F.concat("exact", "scored")).alias("spans"))
    marks = F.transform("spans", lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
    return with_text(found, documents.columns, cut_spans(F.col("row.text"), F.col("spans"), marks), F.size("spans") > 0)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of the exact kinds, a digest of their places, and all spans."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = find_personal_data(documents)
    count = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "row.doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(written("exact"), 256).alias("base_sha256"), written(F.concat("exact", "scored")).alias("spans")
    )
