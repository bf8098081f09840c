"""Archive web pages as WARC records, deduplicating large payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    convert_timezone,
    count,
    create_map,
    date_format,
    equal_null,
    format_string,
    isnotnull,
    length,
    lit,
    localtimestamp,
    md5,
    regexp_replace,
    sha2,
    when,
)

from saleslens.llm.corpus import materialize
from saleslens.llm.warc import read_warc, write_warc
from saleslens.operators.joins import join_lookup

MIN_REVISIT_BYTES = 100

# The standard WARC profile for a revisit with the same payload as the record it refers to.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_ID_FIELD = "Page-ID"


def archive_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a WARC record with the current time.

    The payload is the UTF-8 encoded HTML, or empty if null. Among duplicate payloads of at least
    ``min_revisit_bytes``, the lowest page id gets a response record and the others get revisit
    records with no payload. Rows tied for the lowest id are all responses. A null id is the lowest
    only if all ids are null. A null URL is written as ``about:blank``, and empty input produces an
    empty archive.

    Only digests are aggregated, so a page with millions of duplicates does not cause skew.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = isnotnull("original") & ~equal_null("page_id", "original")
    now = convert_timezone(None, lit("UTC"), localtimestamp())
    records = join_lookup(hashed_pages, duplicate_digests, ["digest"]).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        lit("application/http; msgtype=response").alias("content_type"),
        create_map(lit(_PAGE_ID_FIELD), col("page_id").cast("string")).alias(
            "other_fields"
        ),
        format_string(_HTTP_HEADER, length("payload")).alias("http_header"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archived page, with the size and SHA-256 computed from its stored payload.

    Revisits inherit both from the referenced response, whose page id is in ``refers_to``. Revisits
    are listed from their headers only, and payloads are read once and never shuffled.
    """
    page_id = col("other_fields")[_PAGE_ID_FIELD.lower()].cast("long").alias("page_id")
    common_cols = [page_id, "record_type", col("target_uri").alias("url")]

    def read_records(record_type: str, *extra_cols: str) -> DataFrame:
        columns = ["record_type", "target_uri", "other_fields", *extra_cols]
        return read_warc(spark, path, col("record_type") == record_type, columns)

    response_metadata = read_records("response", "record_id", "payload").select(
        *common_cols,
        "record_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    responses = materialize(response_metadata, "responses")
    revisit_refs = read_records("revisit", "refers_to").select(
        *common_cols, col("refers_to").alias("record_id")
    )
    revisits = materialize(revisit_refs, "revisits")

    originals = (
        responses.join(revisits.select("record_id").distinct(), "record_id", "semi")
        .select(
            "record_id",
            col("page_id").alias("refers_to"),
            "payload_bytes",
            "payload_digest",
        )
        .distinct()
    )
    resolved = join_lookup(revisits, originals, ["record_id"])
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id(page_id_col: str) -> Column:
    """Build a UUID from the page id and payload digest, so it is stable across retries."""
    hex_digest = md5(concat_ws(":", page_id_col, "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
