"""Resolve not-modified revisit records in a web archive.

A crawler that receives "304 Not Modified" stores a revisit record without a payload. The payload is
taken from the latest earlier full response for the same URL, provided that their validators match.
Its headers are updated according to the HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.columns import bind_once
from tallylake.operators.joins import join_groups
from tallylake.sources.workspace import materialize

_BLANK_LINE = "\r\n\r\n"
_HTTP_URL_PATTERN = (
    r"(?is)^(https?)://(?:[^/?#@]*+@)?([^/?#]*+)([^?#]*+)(?:\?([^#]*+))?"
)

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|$)"

# Hop-by-hop headers, which apply to a single connection and are never cached.
_CONNECTION_HEADERS = [
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
]

# Headers that describe the stored payload, which a response without a body cannot update.
_PAYLOAD_HEADERS = [
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
]


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an HTTP or HTTPS URL.

    The scheme, user info, `www.`, default port, fragment and tracking parameters are dropped. The
    host is lower-cased and the query parameters are sorted.
    """

    def normalise(trimmed_url: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(trimmed_url, _HTTP_URL_PATTERN, i) for i in range(1, 5)
        )
        default_port = F.when(F.lower(scheme) == "https", ":443$").otherwise(":80$")
        canonical_host = F.regexp_replace(
            F.regexp_replace(F.lower(host), default_port, ""), r"^www\.|\.$", ""
        )
        params = F.filter(
            F.split(query, "&"),
            lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
        )
        canonical_query = bind_once(
            F.array_join(F.sort_array(params), "&"),
            lambda joined: F.when(joined != "", joined),
        )
        base_url = F.concat(canonical_host, F.regexp_replace(path, "^$", "/"))
        return F.when(host != "", F.concat_ws("?", base_url, canonical_query))

    return bind_once(F.btrim(url, F.lit("<> \t")), normalise)


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the header with the given lower-case name."""
    return F.get(F.filter(headers, lambda field: field["name"] == name), 0)["value"]


def _extract_header_block(block: Column) -> Column:
    """Return the bytes before the first blank line as a string. The remainder may be binary."""
    return F.substring_index(block.cast("string"), _BLANK_LINE, 1)


def _extract_body(block: Column, header_block: Column) -> Column:
    return F.substring(
        block, F.octet_length(header_block) + len(_BLANK_LINE) + 1, F.length(block)
    )


def _fields(header_block: Column) -> Column:
    """Parse headers into structs of lower-cased `name` and `value`, unfolding continuation lines."""

    def parse_field(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.struct(F.lower(name).alias("name"), value.alias("value"))

    unfolded = F.regexp_replace(F.make_valid_utf8(header_block), r"\r\n[ \t]+", " ")
    return F.transform(
        F.regexp_extract_all(unfolded, F.lit(r"\n([^:\s]++:[^\r\n]*+)")), parse_field
    )


def parse_records(raw_records: DataFrame, record_column: str = "record") -> DataFrame:
    """Parse uncompressed WARC records, one per row.

    Returns `record_id`, `warc_type`, `target_uri`, `warc_date`, `profile`, `payload_digest`,
    `http_status`, `http_headers` and the `payload` bytes. Missing or malformed fields are null.
    """
    record = F.col("record")
    block = F.col("block")
    warc_headers = F.col("warc")
    content_length = get_header(warc_headers, "content-length").try_cast("int")
    content = _extract_body(record, F.col("warc_head"))
    http_head = F.col("http_head")
    return (
        raw_records.select(F.col(record_column).cast("binary").alias("record"))
        .withColumn("warc_head", _extract_header_block(record))
        .withColumn("warc", _fields(F.col("warc_head")))
        .withColumn(
            "block",
            F.substring(content, 1, F.coalesce(content_length, F.length(record))),
        )
        .withColumn(
            "http_head",
            F.when(F.startswith(block, F.lit(b"HTTP/")), _extract_header_block(block)),
        )
        .select(
            get_header(warc_headers, "warc-record-id").alias("record_id"),
            F.lower(get_header(warc_headers, "warc-type")).alias("warc_type"),
            get_header(warc_headers, "warc-target-uri").alias("target_uri"),
            get_header(warc_headers, "warc-date")
            .try_cast("timestamp")
            .alias("warc_date"),
            get_header(warc_headers, "warc-profile").alias("profile"),
            get_header(warc_headers, "warc-payload-digest").alias("payload_digest"),
            F.regexp_extract(http_head, r"^\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("http_status"),
            _fields(http_head).alias("http_headers"),
            F.coalesce(_extract_body(block, http_head), block).alias("payload"),
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match each not-modified revisit in the parsed records to its original response.

    A revisit qualifies if it has the server-not-modified profile or status 304. Its original is
    the latest strictly earlier response with status 200 for the same canonical URL. Ties are broken
    by the greatest record id.

    Returns `record_id`, `target_uri`, `canonical_url`, `warc_date`, `original_record_id`,
    `original_date` and `resolution`. The merged `http_headers` and the `payload` are populated only
    when the resolution is `resolved`. The other resolutions are:

    - `unplaceable`: the revisit has no timestamp or no valid URL;
    - `no_earlier_response`;
    - `validator_mismatch`: the records differ in their strongest shared validator. The order of
      precedence is payload digest, ETag (weak comparison), then Last-Modified;
    - `unverified`: the records have no validator in common.

    Duplicate records count once, and record ids may be null. Responses without a timestamp or URL,
    other records and extra columns are ignored. Empty input produces empty output.
    """
    warc_type = F.col("warc_type")
    status = F.col("http_status")
    is_full_response = (warc_type == "response") & (status == 200)
    is_revisit = (warc_type == "revisit") & (
        F.col("profile").endswith("/server-not-modified") | (status == 304)
    )
    headers = F.coalesce("http_headers", F.array())
    validators = F.struct(
        F.col("payload_digest").alias("digest"),
        F.regexp_replace(get_header(headers, "etag"), "^W/", "").alias("etag"),
        get_header(headers, "last-modified").alias("modified"),
    )
    capture = F.struct(
        "warc_date", "record_id", "target_uri", validators.alias("validators")
    )

    # Exclude payloads from the as-of join and fetch only the required ones afterwards.
    captures = materialize(
        records.where(is_full_response | is_revisit)
        .select(
            canonical_url(F.col("target_uri")).alias("canonical_url"),
            "warc_date",
            (warc_type == "response").alias("is_full"),
            capture.alias("capture"),
            F.when(warc_type == "revisit", headers).alias("new_headers"),
        )
        .distinct()
    )
    revisits = _with_latest_earlier_response(captures).withColumn(
        "resolution", _resolution_status()
    )
    stored_responses = (
        records.where(is_full_response)
        .groupBy(capture.alias("original"))
        .agg(F.max(F.struct("payload", headers.alias("headers"))).alias("stored"))
    )
    is_resolved = F.col("resolution") == "resolved"
    merged_headers = merge_headers(F.col("stored.headers"), F.col("new_headers"))
    return join_groups(revisits, stored_responses, ["original"], "left").select(
        "capture.record_id",
        "capture.target_uri",
        "canonical_url",
        "warc_date",
        F.col("original.record_id").alias("original_record_id"),
        F.col("original.warc_date").alias("original_date"),
        "resolution",
        F.when(is_resolved, merged_headers).alias("http_headers"),
        F.when(is_resolved, F.col("stored.payload")).alias("payload"),
    )


def _has_url_and_date() -> Column:
    return F.col("canonical_url").isNotNull() & F.col("warc_date").isNotNull()


def _with_latest_earlier_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to the capture of its `original` response.

    Captures are range-partitioned by URL and time, so a hot URL is spread across many tasks. Each
    range is searched locally, falling back to the latest response from the preceding ranges.
    """
    sort_columns = ["warc_date", "is_full", "capture"]
    partitioned = materialize(
        captures.where(_has_url_and_date() | ~F.col("is_full"))
        .repartitionByRange("canonical_url", *sort_columns)
        .withColumn(
            "range", F.struct("canonical_url", F.spark_partition_id().alias("part"))
        )
    )
    response = F.when(F.col("is_full"), F.col("capture"))
    prior_ranges_window = (
        Window.partitionBy("range.canonical_url")
        .orderBy("range.part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_responses = (
        partitioned.groupBy("range")
        .agg(F.max(response).alias("last"))
        .select("range", F.max("last").over(prior_ranges_window).alias("handed"))
        .where(F.col("handed").isNotNull())
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(prior_responses, "range", "left")
        .withColumn(
            "original", F.coalesce(F.max(response).over(running_window), "handed")
        )
        .where(~F.col("is_full"))
    )


def _resolution_status() -> Column:
    revisit = F.col("capture.validators")
    original = F.col("original.validators")
    validators_match = F.coalesce(
        *(revisit[name] == original[name] for name in ("digest", "etag", "modified"))
    )
    return (
        F.when(~_has_url_and_date(), "unplaceable")
        .when(F.col("original").isNull(), "no_earlier_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("unverified")
    )


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the retained stored headers, followed by the allowed updates from a 304 response.

    A new header replaces all stored headers with the same name. Hop-by-hop headers, including any
    listed in a `Connection` header, are dropped from both sides.
    """

    def drop_headers(headers: Column, names: Column) -> Column:
        return bind_once(
            names,
            lambda excluded: F.filter(
                headers, lambda h: ~F.array_contains(excluded, h["name"])
            ),
        )

    def drop_hop_by_hop(headers: Column) -> Column:
        options = F.filter(headers, lambda field: field["name"] == "connection")[
            "value"
        ]
        option_names = F.split(F.lower(F.array_join(options, ",")), r"\s*,\s*")
        return drop_headers(headers, F.concat(F.lit(_CONNECTION_HEADERS), option_names))

    return bind_once(
        drop_headers(drop_hop_by_hop(new_headers), F.lit(_PAYLOAD_HEADERS)),
        lambda updates: F.concat(
            drop_headers(drop_hop_by_hop(stored_headers), updates["name"]), updates
        ),
    )
