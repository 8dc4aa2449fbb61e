"""Assemble WARC records into one nested row per capture.

A crawler stores each fetch as response, request and metadata records linked by ``WARC-Concurrent-To``.
The link direction varies by crawler, and the records may be in different archives, so they are joined
by record id rather than by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.rows import aggregate_by_key
from logloom.storage import materialize

# Record types that hold the result of a fetch, and the companion types associated with them.
_RESPONSE_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per ``capture_id`` with its ``response``, ``request``, ``metadata`` and ``original``.

    ``records`` comes from :func:`~logloom.llm.warc.read_records` and must have ``record_type``,
    ``record_id``, ``concurrent_to`` and ``refers_to``. All input columns are nested in the output, so drop
    unneeded payloads first. ``metadata`` is an array sorted by record id. ``original`` is the capture that
    a revisit refers to, if it is present in the input.

    A request or metadata record is matched to a response if either references the other or, failing that,
    if it references a third record that only this response references. Ties are broken by the smallest id,
    including between multiple requests. Records without a matching response still produce a capture with
    a null ``response``. Records are deduplicated by id, and those with a null id or any other type are
    dropped. Empty input produces empty output.
    """
    is_eligible = F.isnotnull("record_id") & F.col("record_type").isin(
        *_RESPONSE_TYPES, *_COMPANION_TYPES
    )
    eligible = materialize(records.filter(is_eligible))
    is_response = F.col("record_type").isin(*_RESPONSE_TYPES)
    responses = eligible.filter(is_response)
    companions = _companions_by_capture(eligible.filter(~is_response), responses)
    captures = (
        responses.select(
            F.col("record_id").alias("capture_id"), F.struct("*").alias("response")
        )
        .dropDuplicates(["capture_id"])
        .join(companions, "capture_id", "full")
        .withColumn("metadata", F.coalesce("metadata", F.array()))
    )
    return _with_originals(materialize(captures, "captures"))


def _companions_by_capture(companions: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate companion records into ``request`` and ``metadata`` columns per ``capture_id``."""
    records = companions.select(
        "record_id", F.struct("*").alias("record")
    ).dropDuplicates(["record_id"])
    is_request = F.col("record.record_type") == "request"
    request = F.min_by("record", F.when(is_request, F.col("record_id")))
    metadata = F.array_sort(
        F.collect_list(F.when(~is_request, F.col("record"))),
        lambda a, b: F.when(a["record_id"] < b["record_id"], -1).otherwise(1),
    )
    resolved = records.join(_resolve_capture_ids(companions, responses), "record_id")
    return resolved.groupBy("capture_id").agg(
        request.alias("request"), metadata.alias("metadata")
    )


def _resolve_capture_ids(companions: DataFrame, responses: DataFrame) -> DataFrame:
    """Map each companion's ``record_id`` to a ``capture_id``, preferring the most direct link.

    Responses are pre-aggregated by join key (their own id and each id they reference). This prevents a
    heavily referenced record from causing a many-to-many join and lets Spark split the skewed partition
    on the companion side.
    """
    link = F.col("link")
    record_id = F.col("record_id")
    responses_by_link = aggregate_by_key(
        _explode_record_links(responses),
        "link",
        F.bool_or(link == record_id).alias("is_response"),
        F.min(record_id).alias("first_namer"),
        (F.min(record_id) == F.max(record_id)).alias("has_one_namer"),
    )
    candidates = [
        F.when(F.col("is_response"), link).when(
            link == record_id, F.col("first_namer")
        ),
        F.when(F.col("has_one_namer"), F.col("first_namer")),
        F.when(F.isnull("first_namer") & (link != record_id), link),
    ]
    linked = _explode_record_links(companions).join(responses_by_link, "link", "left")
    return linked.groupBy("record_id").agg(
        F.coalesce(*map(F.min, candidates), record_id).alias("capture_id")
    )


def _explode_record_links(records: DataFrame) -> DataFrame:
    """Return a ``(record_id, link)`` row for each record's own id and each id in its ``concurrent_to``."""
    linked_ids = F.array_compact(F.coalesce("concurrent_to", F.array()))
    return records.select(
        "record_id",
        F.explode(F.array_append(linked_ids, F.col("record_id"))).alias("link"),
    )


def _with_originals(captures: DataFrame) -> DataFrame:
    """Add the ``original`` capture that each revisit refers to.

    Only revisits are joined, and Spark's skew join handling splits up heavily referenced originals.
    """
    refers_to = F.col("response.refers_to")
    originals = captures.selectExpr(
        "capture_id AS referred", "struct(response, request, metadata) AS original"
    )
    revisits = captures.filter(refers_to.isNotNull()).join(
        originals, refers_to == F.col("referred"), "left"
    )
    return revisits.drop("referred").unionByName(
        captures.filter(refers_to.isNull()), allowMissingColumns=True
    )
