"""Read web archives (WARC, ISO 28500) into a DataFrame of captures."""

import gzip
import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    btrim,
    col,
    concat_ws,
    create_map,
    decode,
    get,
    instr,
    length,
    lit,
    map_concat,
    map_filter,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring,
    substring_index,
    trim,
    when,
)

from coldslate.llm.urls import lower_ascii

RECORD_BATCH_BYTES = 8 * 2**20

# A header section ends with a blank line. Many servers use bare LF line endings instead of CRLF.
HEADER_TERMINATORS = (b"\n\r\n", b"\n\n")
HEADER_END_PATTERN = r"(?<=\n\r\n|\n\n)"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under ``path`` into rows of ``file`` and raw ``record``.

    Each archive is processed by a single task and can be up to 2 GB. A truncated or malformed
    archive raises an error, so that no record is silently dropped.
    """

    def split_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                records, batch_bytes = [], 0
                for record in _split_archive(content.as_buffer(), file):
                    records.append(record)
                    if (batch_bytes := batch_bytes + len(record)) >= RECORD_BATCH_BYTES:
                        yield pa.record_batch(
                            {"file": [file] * len(records), "record": records}
                        )
                        records, batch_bytes = [], 0
                if records:
                    yield pa.record_batch(
                        {"file": [file] * len(records), "record": records}
                    )

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(split_archives, "file string, record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into a capture.

    A capture has ``record_id``, ``warc_type``, ``url``, ``captured_at``, ``profile``, the revisit
    references ``refers_to``, ``refers_to_date`` and ``warc_etag``, and ``truncated``.
    ``status``, ``headers`` and ``payload`` come from its HTTP message. Header names are lowercased,
    and the values of a repeated header are joined with commas. Lines may end in CRLF or LF.
    Missing or unparseable fields are null; a null record yields an all-null row.
    """
    # Latin-1 maps each byte to one character, so string offsets are also record byte offsets.
    parts = split(decode("record", "ISO-8859-1"), HEADER_END_PATTERN, 3)
    sections = records.select("record", parts.alias("parts")).select(
        "record", get("parts", 0).alias("warc"), get("parts", 1).alias("http")
    )

    def get_field(name: str) -> Column:
        return nullif(
            trim(regexp_extract("warc", f"(?i)\n{name}:([^\r\n]*)", 1)), lit("")
        )

    status = nullif(regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1), lit("")).cast(
        "int"
    )
    offset = length("warc") + length("http")
    size = get_field("Content-Length").try_cast("int") - length("http")
    is_truncated = get_field("WARC-Truncated").isNotNull() | (
        length("record") - offset < size
    )
    return sections.select(
        get_field("WARC-Record-ID").alias("record_id"),
        lower_ascii(get_field("WARC-Type")).alias("warc_type"),
        btrim(get_field("WARC-Target-URI"), lit("<>")).alias("url"),
        get_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        get_field("WARC-Profile").alias("profile"),
        get_field("WARC-Refers-To").alias("refers_to"),
        get_field("WARC-Refers-To-Date").try_cast("timestamp").alias("refers_to_date"),
        get_field("WARC-Etag").alias("warc_etag"),
        is_truncated.alias("truncated"),
        status.alias("status"),
        when(status.isNotNull(), _parse_headers(col("http"))).alias("headers"),
        when(status.isNotNull(), substring("record", offset + 1, size)).alias(
            "payload"
        ),
    )


def _parse_headers(raw_headers: Column) -> Column:
    unfolded = regexp_replace(raw_headers, "\r?\n[ \t]+", " ")
    lines = regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)"))

    def merge_header(headers: Column, line: Column) -> Column:
        name = lower_ascii(trim(substring_index(line, ":", 1)))
        value = concat_ws(", ", headers[name], trim(substr(line, instr(line, ":") + 1)))
        other_headers = map_filter(headers, lambda key, _: key != name)
        return map_concat(other_headers, create_map(name, value))

    return aggregate(lines, create_map().cast("map<string, string>"), merge_header)


def _split_archive(content: pa.Buffer, path: str) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        if header.isspace():
            continue
        while not header.endswith(HEADER_TERMINATORS) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\ncontent-length:\s*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not header.startswith(b"WARC/")
            or not length_match
            or len(block) < int(length_match[1])
        ):
            raise ValueError(f"{path} is cut off or is no web archive")
        yield header + block
