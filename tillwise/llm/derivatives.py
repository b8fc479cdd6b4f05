"""Build web archive derivatives: a metadata record and a plain-text conversion record for each WARC response.

Both reference the source record in ``WARC-Refers-To`` and copy its URI, date and digests. The metadata record also
contains all source WARC and HTTP headers, and references the conversion record in ``WARC-Concurrent-To``. Record IDs
are derived deterministically from the source, so task retries produce identical bytes. No shuffle is required.
"""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tillwise.llm import frames
from tillwise.llm.warc import (
    RECORD_TERMINATOR,
    Message,
    digest,
    digest_matches,
    format_record,
)
from tillwise.llm.web_pages import Page, decode_content, parse_html

HTML_TYPES = ("text/html", "application/xhtml+xml")
# WARC-Date is mandatory, so fall back to this value when the source record has none.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_DERIVED_RECORDS_TYPE = """array<struct<warc_type: string, record_id: string, refers_to: string, target_uri: string,
    warc_date: string, source_payload_digest: string, problem: string, content_length: bigint, record: binary>>"""


class _DerivedRecord(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    warc_date: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    content_length: int | None = None
    record: bytes | None = None


def build_derivatives(records: DataFrame) -> DataFrame:
    """Replace each response in the binary ``record`` column with its derived records, ready for ``warc.write_warc``.

    Adds ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``warc_date``, ``source_payload_digest``,
    ``content_length`` and ``problem``. Every response produces a ``metadata`` row. HTML and plain-text responses of any
    length, including empty ones, also produce a ``conversion`` row with the full text. ``problem`` reports a source
    that is truncated, fails digest validation or cannot be decoded. Other record types are dropped. A null or non-WARC
    value produces one row with only ``problem`` set. Duplicate rows are not deduplicated.
    """
    derived_col = frames.unique_column_name(records, "derived")
    derived_record = explode(
        frames.apply_per_document(
            _derive_records, _DERIVED_RECORDS_TYPE, col("record").cast("binary")
        )
    )
    return frames.with_struct_fields(
        records.withColumn(derived_col, derived_record), col(derived_col)
    ).drop(derived_col)


def _derive_records(record: bytes | None) -> list[_DerivedRecord]:
    source = Message.parse(record or b"")
    if not source.first_line.startswith("WARC/"):
        return [_DerivedRecord(problem="not a WARC record")]
    if (source.get("WARC-Type") or "").lower() != "response":
        return []

    length = source.declared_length
    block = (
        source.body.removesuffix(RECORD_TERMINATOR)
        if length is None
        else source.body[:length]
    )
    response = (
        Message.parse(block) if block.startswith(b"HTTP/") else Message("", [], block)
    )
    block_digest, payload_digest = source.get("WARC-Block-Digest"), source.get(
        "WARC-Payload-Digest"
    )
    checks = {
        "no content length": length is None,
        "cut off": len(block) < (length or 0),
        "wrong block digest": digest_matches(block_digest, block) is False,
        "wrong payload digest": digest_matches(payload_digest, response.body) is False,
    }
    problems = [problem for problem, failed in checks.items() if failed]
    try:
        page = _parse_page(
            response, (response if response.first_line else source).get("Content-Type")
        )
    except ValueError as error:
        page = None
        problems.append(str(error))

    block_digest, payload_digest = block_digest or digest(
        block
    ), payload_digest or digest(response.body)
    uri = source.get("WARC-Target-URI")
    date = source.get("WARC-Date")
    source_id = source.get("WARC-Record-ID") or _make_record_id(uri, date, block_digest)

    def build_record(
        warc_type: str,
        content_type: str,
        content: str,
        concurrent_to: str | None = None,
    ) -> _DerivedRecord:
        record_id = _make_record_id(warc_type, source_id, block_digest)
        payload = content.encode(errors="replace")
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date or UNKNOWN_DATE,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Truncated": (
                source.get("WARC-Truncated") if warc_type == "conversion" else None
            ),
            "WARC-Source-Block-Digest": block_digest,
            "WARC-Source-Payload-Digest": payload_digest,
            "Content-Type": content_type,
        }
        problem = "; ".join(problems) or None
        record_bytes = format_record(headers.items(), payload)
        return _DerivedRecord(
            warc_type,
            record_id,
            source_id,
            uri,
            date,
            payload_digest,
            problem,
            len(payload),
            record_bytes,
        )

    metadata = {
        "warc_headers": source.fields,
        "http_status_line": response.first_line or None,
        "http_headers": response.fields,
        "payload_length": len(response.body),
        "problems": problems,
        **(
            {"title": page.title, "metas": page.metas, "links": page.links}
            if page
            else {}
        ),
    }
    conversions = (
        [build_record("conversion", "text/plain; charset=utf-8", page.text)]
        if page
        else []
    )
    conversion_ids = (conversion.record_id for conversion in conversions)
    return [
        build_record(
            "metadata",
            "application/json",
            json.dumps(metadata, ensure_ascii=False),
            *conversion_ids,
        ),
        *conversions,
    ]


def _parse_page(response: Message, content_type: str | None) -> Page | None:
    media_type = (content_type or "").partition(";")[0].strip().lower()
    if (
        media_type in HTML_TYPES
        or not media_type
        and response.body.lstrip().startswith(b"<")
    ):
        return parse_html(decode_content(response))
    return Page(decode_content(response)) if media_type == "text/plain" else None


def _make_record_id(*parts: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(part or '' for part in parts)).urn}>"
