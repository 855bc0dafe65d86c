"""Derive WARC metadata and plain-text conversion records from archived responses."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lower

from stakeline.llm import warc
from stakeline.llm.batches import map_rows
from stakeline.llm.web_pages import Page, Response, parse_response, read_page


def build_derivatives(
    records: DataFrame, max_decompressed_bytes: int = warc.MAX_BLOCK_BYTES
) -> DataFrame:
    """Build a ``metadata`` record for each response, plus a ``conversion`` record if it has a page.

    The output uses the ``read_warc`` schema and can be passed to ``write_warc``. No shuffle is
    needed. Both records reference the response by id and inherit its target URI, date and digests.
    The metadata record also links to the conversion via ``WARC-Concurrent-To``, and its JSON holds
    all WARC and HTTP headers in order, plus the page's title and links. Ids and dates derive from
    the response, so reruns and duplicate rows produce byte-identical records.

    Conversion is skipped for a response with an error status or a non-text body. It is also skipped
    for a null or unparseable block, a digest mismatch, or a body that decompresses to more than
    ``max_decompressed_bytes`` (by default Spark's 2 GiB limit per value); in these cases the
    metadata reports the ``problem``. A truncated or corrupt page is converted as far as possible,
    and both records report the problem. All other pages are converted in full, and an empty page
    yields empty text. Rows of other types or with a null header are skipped. Other columns are
    ignored, and empty input produces an empty result.
    """

    def derive_records(header: str, block: bytes | None) -> Iterator[tuple]:
        return _derive_records(header, block, max_decompressed_bytes)

    responses = records.filter((lower("warc_type") == "response") & isnotnull("header"))
    return map_rows(
        responses.select("header", "block"), derive_records, warc.RECORD_COLUMNS
    )


def _derive_records(
    header: str, block: bytes | None, max_decompressed_bytes: int
) -> Iterator[tuple]:
    fields = warc.parse_fields(header)
    block = block or b""
    warc_headers = warc.fields_to_dict(fields)
    response, page, problem = _try_parse_response(
        warc_headers, block, max_decompressed_bytes
    )

    source_id = warc_headers.get("warc-record-id")
    target_uri = warc_headers.get("warc-target-uri")
    block_digest = warc_headers.get("warc-block-digest") or warc.digest(block)
    payload_digest = (
        warc_headers.get("warc-payload-digest")
        or response
        and warc.digest(response.payload)
    )
    inherited_fields = [
        ("WARC-Date", warc_headers.get("warc-date")),
        ("WARC-Target-URI", target_uri),
        ("WARC-Refers-To", source_id),
        ("WARC-Source-Block-Digest", block_digest),
        ("WARC-Source-Payload-Digest", payload_digest),
    ]

    def make_record_id(record_type: str) -> str:
        name = f"{record_type} {source_id} {target_uri} {block_digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    conversion_id = (
        make_record_id("conversion") if page and 200 <= response.status < 300 else None
    )
    metadata = {
        "warc_headers": fields,
        "block_digest": block_digest,
        "payload_digest": payload_digest,
        "http": response
        and {"status_line": response.status_line, "headers": response.headers},
        "page": page and {"title": page.title, "links": page.links},
        "problem": problem,
    }
    yield warc.build_record(
        [
            ("WARC-Type", "metadata"),
            ("WARC-Record-ID", make_record_id("metadata")),
            *inherited_fields,
            ("WARC-Concurrent-To", conversion_id),
            ("Content-Type", "application/json"),
        ],
        json.dumps(metadata).encode(),
        problem,
    )
    if conversion_id:
        yield warc.build_record(
            [
                ("WARC-Type", "conversion"),
                ("WARC-Record-ID", conversion_id),
                *inherited_fields,
                (
                    "WARC-Truncated",
                    warc_headers.get("warc-truncated") or problem and "unspecified",
                ),
                ("Content-Type", "text/plain; charset=utf-8"),
            ],
            page.text.encode(),
            problem,
        )


def _try_parse_response(
    warc_headers: dict[str, str], block: bytes, max_decompressed_bytes: int
) -> tuple[Response | None, Page | None, str | None]:
    """Parse and validate a block. Return (response, page, error message); each may be ``None``."""
    response = None
    try:
        response = parse_response(block)
        if warc.is_digest_mismatch(warc_headers.get("warc-block-digest"), block):
            raise ValueError("the block does not match its digest")
        # Crawlers disagree on whether the payload digest is computed before dechunking or truncation.
        no_transfer_encoding = "transfer-encoding" not in warc.fields_to_dict(
            response.headers
        )
        if no_transfer_encoding and "warc-truncated" not in warc_headers:
            if warc.is_digest_mismatch(
                warc_headers.get("warc-payload-digest"), response.payload
            ):
                raise ValueError("the payload does not match its digest")
        page = read_page(response, max_decompressed_bytes)
        return response, page, "; ".join(page.flaws) if page and page.flaws else None
    except ValueError as error:
        return response, None, str(error)
