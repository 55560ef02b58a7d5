"""Resolve "not modified" revisit records in a web archive to their original payloads.

These revisits store no payload because the server reported the page as unchanged. An as-of join
finds the latest earlier full response for the same canonical URL. If the validators match, the
revisit gets that payload and the stored headers merged with its own (RFC 9111, 3.2 and 4.3.4).

The join is a running maximum over a single timeline of record metadata, split into blocks to handle
arbitrary URL skew. Payloads are shuffled only when a revisit needs them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegraph.llm.warc import get_header_field, parse_header_fields
from hazegraph.operators.ordered import with_running_aggregates_by_rank
from hazegraph.workspace import materialize, materialize_and_release

# Headers that a revisit cannot update: hop-by-hop fields and those describing the stored bytes.
PROTECTED_FIELDS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def canonical_url(uri: Column) -> Column:
    """Canonicalize a URL: lowercase the host, preserve the path and sort the query parameters.

    Strips the http or https scheme, credentials, a leading `www.`, ports 80 and 443, the fragment
    and `utm_` parameters. Other kinds of URI are only trimmed, and a blank URI becomes null.
    """
    pattern = (
        r"(?i)^\s*https?://(?:[^/?#]*@)?(?:www\.)?([^/?#\s]+)/?([^?#\s]*)\??([^#\s]*)"
    )
    host, path, query = (F.regexp_extract(uri, pattern, group) for group in (1, 2, 3))
    host = F.lower(F.regexp_replace(host, r"\.?(:80|:443|:)?$", ""))
    params = F.filter(
        F.split(query, "&"), lambda param: (param != "") & ~param.startswith("utm_")
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    normalized_url = F.concat_ws("?", F.concat(host, F.lit("/"), path), query)
    return F.when(host != "", normalized_url).otherwise(
        F.nullif(F.trim(uri), F.lit(""))
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit or 304 response in the output of `parse_records`.

    The columns are `record_id`, `url`, `captured_at`, `outcome`, `original_id`, `original_at`,
    `headers` and `payload`. Only the first two outcomes have headers and a payload:

    - `resolved`: the payload digests or validators present in both records match.
    - `unverified`: the records have none in common, so they are matched on URL and time alone.
    - `validator_mismatch`: the latest earlier response is a different version of the page.
    - `no_earlier_response`: no complete response with status 200 is strictly earlier.
    - `unplaced`: the revisit is missing its URL or timestamp.

    Responses with the same timestamp are tie-broken by the highest `record_id`. Duplicate responses
    count once, duplicate revisits each produce a row, and empty payloads are restored as empty.
    """
    is_full = (
        (F.col("record_type") == "response")
        & (F.col("status") == 200)
        & ~F.col("is_partial")
    )
    is_revisit = F.when(
        F.col("record_type") == "revisit",
        F.col("profile").endswith("/server-not-modified"),
    ).otherwise((F.col("record_type") == "response") & (F.col("status") == 304))
    content_hash = F.xxhash64("record_id", "captured_at", "http_head", "payload")
    source_key = F.struct("target_uri", content_hash.alias("content")).alias("source")

    metadata_df = records_df.select(
        canonical_url(F.col("target_uri")).alias("url"),
        F.when(is_revisit, False).when(is_full, True).alias("is_full"),
        "captured_at",
        "record_id",
        "payload_digest",
        "http_head",
        source_key,
    )
    matched_df = materialize_and_release(_match(materialize(metadata_df)))
    payloads_df = materialize_and_release(
        records_df.filter(is_full)
        .select(source_key, "payload")
        .join(matched_df.select("source").distinct(), "source", "left_semi")
        .dropDuplicates(["source"])
    )
    is_restorable = F.col("source").isNotNull()
    restored_df = matched_df.filter(is_restorable).join(payloads_df, "source")
    return restored_df.unionByName(
        matched_df.filter(~is_restorable), allowMissingColumns=True
    ).drop("source")


def _match(metadata_df: DataFrame) -> DataFrame:
    """As-of join revisits to responses, returning the `source` join key instead of the payload."""
    has_url_and_time = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    response = F.struct(
        "captured_at", "record_id", "source", "payload_digest", "http_head"
    )
    timeline_df = with_running_aggregates_by_rank(
        metadata_df.filter(F.col("is_full").isNotNull()),
        ["url"],
        ["captured_at", "is_full", "record_id"],
        original=(F.max, F.when(F.col("is_full") & has_url_and_time, response)),
    )
    original = F.col("original")
    is_same_version = F.least(
        _validators_match(F.col("http_head"), original["http_head"]),
        _digests_match(F.col("payload_digest"), original["payload_digest"]),
    )
    outcome = (
        F.when(~has_url_and_time, "unplaced")
        .when(original.isNull(), "no_earlier_response")
        .when(F.col("agrees"), "resolved")
        .when(~F.col("agrees"), "validator_mismatch")
        .otherwise("unverified")
    )
    is_restorable = F.col("outcome").isin("resolved", "unverified")
    return (
        timeline_df.filter(~F.col("is_full"))
        .withColumn("agrees", is_same_version)
        .withColumn("outcome", outcome)
        .withColumn("updates", _updatable_fields(F.col("http_head")))
        .select(
            "record_id",
            "url",
            "captured_at",
            "outcome",
            original["record_id"].alias("original_id"),
            original["captured_at"].alias("original_at"),
            F.when(
                is_restorable,
                _merge_header_fields(original["http_head"], F.col("updates")),
            ).alias("headers"),
            F.when(is_restorable, original["source"]).alias("source"),
        )
    )


def _validators_match(new_headers: Column, stored_headers: Column) -> Column:
    """Compare ETag, else Last-Modified, else return null. A new strong ETag must match exactly."""
    etag = get_header_field(new_headers, "ETag")
    stored_etag = get_header_field(stored_headers, "ETag")
    etags_match = etag.isin(stored_etag, F.concat(F.lit("W/"), stored_etag))
    return F.coalesce(
        etags_match,
        get_header_field(new_headers, "Last-Modified")
        == get_header_field(stored_headers, "Last-Modified"),
    )


def _digests_match(new_digest: Column, stored_digest: Column) -> Column:
    """Compare two digests, returning null unless both are present and use the same algorithm."""
    new_digest = F.lower(new_digest)
    stored_digest = F.lower(stored_digest)
    same_algorithm = F.substring_index(new_digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    return F.when(same_algorithm, new_digest == stored_digest)


def _updatable_fields(headers: Column) -> Column:
    """Return the header fields that are neither protected nor listed in the Connection header."""
    hop_by_hop_names = F.split(
        F.lower(F.coalesce(get_header_field(headers, "Connection"), F.lit(""))),
        r"\s*,\s*",
    )
    unprotected_fields = F.filter(
        parse_header_fields(headers),
        lambda field: ~F.lower(field["name"]).isin(*PROTECTED_FIELDS),
    )

    def drop_field(fields: Column, name: Column) -> Column:
        return F.filter(fields, lambda field: F.lower(field["name"]) != name)

    return F.aggregate(hop_by_hop_names, unprotected_fields, drop_field)


def _merge_header_fields(stored_headers: Column, updates: Column) -> Column:
    """Upsert header fields by name: keep stored fields with no update, then append the updates."""

    def has_no_update(field: Column) -> Column:
        return ~F.exists(
            updates, lambda update: F.lower(update["name"]) == F.lower(field["name"])
        )

    return F.concat(
        F.filter(parse_header_fields(stored_headers), has_no_update), updates
    )
