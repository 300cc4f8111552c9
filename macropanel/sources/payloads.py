"""Indicator service payloads: request manifest, parallel fetch, status and decoding.

A landed payload is one HTTP response for one ``(entity, code)`` request. Its
current version is the latest fetch. Bodies are parsed with Spark's JSON
functions, so decoding runs inside the JVM on the executors: only element 1
of the body (the records) is parsed, and only ``date`` and ``value`` of each
record, kept as text so that bad dates and values can be recognised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macropanel import catalog as C
from macropanel.sources import warehouse as WH
from macropanel.sources.registry import code_to_indicator, registered_entities

RECORD_SCHEMA = "struct<date:string,value:string>"

LANDED_TABLE = "api_payloads"

#: Answers that a fetching task holds before it passes them on.
ANSWERS_HELD = 128

# A transport takes a request (the manifest row, as a dict with its "url") and returns
# (http_status or None, body or None, error text or None).
Transport = Callable[[dict], tuple]


def request_manifest(
    economies: DataFrame,
    catalog: list[tuple[str, str]],
    base_url: str,
    start: int = C.WINDOW_START,
    end: int = C.WINDOW_END,
) -> DataFrame:
    """One request per distinct entity code and catalog indicator, with its URL.

    The catalog is a fixed list, so it is expanded per entity from a literal
    array rather than joined.
    """
    entries = F.array(
        *[F.struct(F.lit(code).alias("code"), F.lit(name).alias("indicator")) for code, name in catalog]
    )
    query = C.REQUEST_QUERY.format(start=start, end=end)
    requests = registered_entities(economies).select("entity", F.explode(entries).alias("_c"))
    return requests.select(
        "entity",
        F.col("_c.code").alias("code"),
        F.col("_c.indicator").alias("indicator"),
        F.concat(
            F.lit(base_url.rstrip("/") + "/"), F.col("entity"), F.lit("/indicator/"), F.col("_c.code"), F.lit(query)
        ).alias("url"),
    )


def http_transport(timeout: float = 15.0) -> Transport:
    """A transport over HTTP GET with a per-request timeout; failures are returned, not raised."""
    import urllib.error
    import urllib.request

    def get(request: dict) -> tuple:
        try:
            with urllib.request.urlopen(request["url"], timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace"), str(err)
        except Exception as err:
            return None, None, f"{type(err).__name__}: {err}"

    return get


FETCH_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def fetch_payloads(
    manifest: DataFrame,
    transport_factory: Callable[[], Transport] = http_transport,
    partitions: int | None = None,
    threads_per_task: int = 8,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Fetch every manifest request in parallel tasks and return api_payloads rows.

    Requests are spread over ``partitions`` tasks; each task opens its own
    transport and runs ``threads_per_task`` requests at a time, since the work
    is waiting on the network. Answers are stamped with ``fetched_at``, or with
    the moment each arrived. Every action on the result fetches again: use
    :func:`land_payloads` to fetch once and keep the answers.
    """
    requests = manifest.repartition(partitions) if partitions else manifest

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = transport_factory()

        def timed(request: dict) -> tuple:
            result = get(request)
            return fetched_at or datetime.now(timezone.utc), *result

        with ThreadPoolExecutor(max_workers=threads_per_task) as pool:
            for batch in batches:
                for first in range(0, len(batch), ANSWERS_HELD):
                    some = batch.slice(first, ANSWERS_HELD)
                    times, statuses, bodies, errors = zip(*pool.map(timed, some.to_pylist()), strict=True)
                    answers = {
                        "entity": some["entity"],
                        "code": some["code"],
                        "request_url": some["url"],
                        "fetched_at": pa.array(times, pa.timestamp("us", "UTC")),
                        "http_status": pa.array(statuses, pa.int32()),
                        "body": pa.array(bodies, pa.string()),
                        "error": pa.array(errors, pa.string()),
                    }
                    yield pa.RecordBatch.from_pydict(answers)

    landed = requests.mapInArrow(fetch, FETCH_SCHEMA)
    payload_id = F.xxhash64("entity", "code", "request_url", "fetched_at")
    return landed.withColumn("payload_id", payload_id).select(*C.PAYLOADS_SCHEMA.fieldNames())


def land_payloads(spark: SparkSession, fetched: DataFrame, warehouse: str) -> DataFrame:
    """Write fetched answers as a new version of the warehouse's raw payload table; returns what was written."""
    run_id = WH.publish(spark, warehouse, {LANDED_TABLE: fetched})
    return WH.read_version(spark, warehouse, LANDED_TABLE, run_id)


def refetch_manifest(
    manifest: DataFrame,
    payloads: DataFrame,
    catalog: list[tuple[str, str]],
    as_of: datetime,
    max_age: timedelta = timedelta(days=365),
) -> DataFrame:
    """The requests worth sending again, each with its reason.

    never_fetched: nothing landed. failed: the current payload is unusable.
    stale: it was fetched more than ``max_age`` before ``as_of``. An empty series
    that was fetched recently is left alone.
    """
    seen = (
        with_status(catalog_payloads(payloads, catalog))
        .groupBy("entity", "code")
        .agg(
            F.max(F.struct("fetched_at", "payload_id", "status")).alias("_current"),
            F.count(F.lit(1)).alias("n_attempts"),
        )
    )
    reason = (
        F.when(F.col("n_attempts").isNull(), "never_fetched")
        .when(F.col("_current.status") == C.STATUS_ERROR, "failed")
        .when(F.col("_current.fetched_at") < F.lit(as_of - max_age), "stale")
    )
    return (
        manifest.join(seen, ["entity", "code"], "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "entity",
            "code",
            "url",
            "reason",
            F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"),
            F.col("_current.fetched_at").alias("last_fetched_at"),
        )
    )


def catalog_payloads(payloads: DataFrame, catalog: list[tuple[str, str]]) -> DataFrame:
    """Landed responses whose code is in the catalog."""
    return payloads.where(F.col("code").isin([code for code, _ in catalog]))


def current_status(payloads: DataFrame, catalog: list[tuple[str, str]]) -> DataFrame:
    """Status and records of the latest fetch of every ``(entity, code)`` (ties: greater id).

    Bodies are parsed where they are read; only statuses and records are shuffled.
    """
    parsed = with_status(catalog_payloads(payloads, catalog))
    best = F.max(F.struct("fetched_at", "payload_id", "http_status", "status", "n_records", "_records"))
    return parsed.groupBy("entity", "code").agg(best.alias("_best")).select("entity", "code", "_best.*")


def _json_array(text: Column, element: str) -> Column:
    """The text as an array if it is one JSON array and nothing else, else null.

    Spark's parser stops at the end of the first value. Within an object, text after the
    array makes it fail, unless that text adds a key or closes the object; within an array
    just those two fail or count as more elements.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    parsed = F.from_json(F.concat(F.lit('{"a":'), text, F.lit("}")), f"a array<{element}>", {"allowSingleQuotes": "false"})
    return F.when(alone, parsed["a"])


def is_year(date: Column) -> Column:
    """Whether a record's date is digits that fit a year column."""
    return F.coalesce(date.rlike(r"^[0-9]+$") & date.try_cast("int").isNotNull(), F.lit(False))


def is_number(value: Column) -> Column:
    """Whether a record's value is written as a finite JSON number."""
    written = value.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
    return written & (F.abs(value.try_cast("double")) < float("inf"))


def with_status(current: DataFrame) -> DataFrame:
    """Add ``status`` (ok, empty or error), ``n_records`` and the parsed ``_records``.

    error: not HTTP 200, no body, not a JSON array, more than one page, element 1
    neither null nor a list, or a record with a value whose date is not a year in
    digits or whose value is not a finite number. empty: under two elements, element 1 null or
    empty, or every value null. Otherwise ok. ``_records`` (the records with a
    value) is null unless the series is ok.

    The body is parsed once into its top-level elements (kept as JSON text) and
    only element 1 is parsed again, into ``(date, value)`` records. Each parse
    sits in its own projection and is used several times above it, so the
    optimizer keeps it evaluated once per row. Callers should aggregate or
    explode on ``status`` rather than filter on it: a filter would be pushed
    below these projections and parse the body again.
    """
    parsed = current.withColumn("_elements", _json_array(F.col("body"), "string"))
    parts = parsed.withColumns(
        {
            "_length": F.size("_elements"),
            "_pages": F.get_json_object(F.try_element_at("_elements", F.lit(1)), "$.pages").try_cast("double"),
            "_element1": F.try_element_at("_elements", F.lit(2)),
        }
    )
    parts = parts.withColumn("_all_records", _json_array(F.col("_element1"), RECORD_SCHEMA))
    valued = parts.withColumn("_valued", F.filter("_all_records", lambda r: r["value"].isNotNull()))
    bad_record = F.exists(
        "_valued",
        lambda r: ~is_year(r["date"]) | ~is_number(r["value"]),
    )
    failed = F.coalesce(F.col("http_status") != 200, F.lit(True)) | F.col("body").isNull() | F.col("_elements").isNull()
    status = (
        F.when(failed, C.STATUS_ERROR)
        .when(F.coalesce(F.col("_pages") > 1, F.lit(False)), C.STATUS_ERROR)
        .when(F.col("_element1").isNotNull() & F.col("_all_records").isNull(), C.STATUS_ERROR)
        .when(F.coalesce(bad_record, F.lit(False)), C.STATUS_ERROR)
        .when((F.col("_length") < 2) | F.col("_element1").isNull() | (F.size("_valued") == 0), C.STATUS_EMPTY)
        .otherwise(C.STATUS_OK)
    )
    classified = valued.withColumn("status", status)
    ok = F.col("status") == C.STATUS_OK
    return classified.select(
        *current.columns,
        F.when(ok, F.col("_valued")).alias("_records"),
        "status",
        F.when(ok, F.size("_valued")).otherwise(0).cast("long").alias("n_records"),
    )


def source_status(payloads: DataFrame, catalog: list[tuple[str, str]]) -> DataFrame:
    """Per ``(entity, code)`` with a current payload: its status and non-null record count."""
    status = current_status(payloads, catalog)
    return status.select("entity", "code", "status", "n_records", "http_status", "fetched_at")


def decode_status(status: DataFrame, catalog: list[tuple[str, str]]) -> DataFrame:
    """Long observations ``(entity, code, indicator, year, value)`` of the ok series.

    ``_records`` is null unless the series is ok, so exploding it needs no filter.
    ``explode_outer`` and a filter on its output keep the optimizer from inferring
    a filter on ``_records`` and pushing it below the parse, which would parse
    every body again.
    """
    exploded = status.select("entity", "code", "fetched_at", F.explode_outer("_records").alias("_r"))
    rows = exploded.where(F.col("_r").isNotNull())
    return rows.select(
        "entity",
        "code",
        code_to_indicator(catalog)[F.col("code")].alias("indicator"),
        F.col("_r.date").cast("int").alias("year"),
        F.col("_r.value").cast("double").alias("value"),
        "fetched_at",
    )


def decode_payloads(payloads: DataFrame, catalog: list[tuple[str, str]]) -> DataFrame:
    """Decode the current ok payloads into one row per record with a non-null value."""
    decoded = decode_status(current_status(payloads, catalog), catalog)
    return decoded.drop("fetched_at")


def align_indicators(decoded: DataFrame) -> DataFrame:
    """One wide row per entity and year that any of its series has, like an outer join on year.

    A series listing a year k times contributes k values, so the year gets the
    product of those counts over the series, as an outer join would produce.
    Values are gathered per ``(entity, year)`` and expanded with ``explode_outer``.

    Observations are hash-partitioned on ``entity`` first: the ``(entity, year)``
    aggregate then needs no exchange of its own, and the partitioning carries
    through the fallback union into the transform's per-entity windows.
    """
    lists = decoded.repartition("entity").groupBy("entity", "year").agg(
        *[F.collect_list(F.when(F.col("indicator") == name, F.col("value"))).alias(name) for name in C.INDICATORS]
    )
    for name in C.INDICATORS:
        lists = lists.withColumn(name, F.explode_outer(name))
    return lists.select(*C.WIDE_SCHEMA.fieldNames())


def seed_fallback(
    aligned: DataFrame, status: DataFrame, wide_panel: DataFrame, economies: DataFrame
) -> DataFrame:
    """Aligned rows for entities with an ok series; wide_panel rows for registered entities without.

    An entity never mixes the two sources; ``from_fallback`` marks the stand-in rows.
    Both sides are hash-partitioned on ``entity`` (the aligned rows by
    :func:`align_indicators`), so the union keeps that partitioning for the
    per-entity windows that follow, whether or not the registry is broadcast.
    """
    registered = registered_entities(economies)
    ok_entities = (
        status.groupBy("entity")
        .agg(F.max(F.col("status") == C.STATUS_OK).alias("_ok"))
        .where(F.col("_ok"))
        .select("entity")
    )
    served = aligned.join(registered, "entity", "left_semi").withColumn("from_fallback", F.lit(False))
    stand_in = (
        wide_panel.select(*C.WIDE_SCHEMA.fieldNames())
        .repartition("entity")
        .join(registered, "entity", "left_semi")
        .join(ok_entities, "entity", "left_anti")
        .withColumn("from_fallback", F.lit(True))
    )
    return served.unionByName(stand_in)


def indicator_coverage(decoded: DataFrame) -> DataFrame:
    """Span and gaps of every decoded series: first and last year, years present and missing."""
    span = decoded.groupBy("entity", "indicator").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").cast("int").alias("n_years"),
    )
    return span.withColumn(
        "n_missing", (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("int")
    )


def fetch_failure_summary(payloads: DataFrame, status: DataFrame, catalog: list[tuple[str, str]]) -> DataFrame:
    """Per catalog code: landed requests, current series and their outcomes."""
    codes = [code for code, _ in catalog]
    requests = payloads.where(F.col("code").isin(codes)).groupBy("code").agg(F.count(F.lit(1)).alias("n_requests"))
    outcomes = status.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_series"),
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in (C.STATUS_OK, C.STATUS_EMPTY, C.STATUS_ERROR)],
    )
    return requests.join(outcomes, "code", "left").select(
        "code",
        "n_requests",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_series", "n_ok", "n_empty", "n_error")],
    )
