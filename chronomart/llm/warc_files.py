"""Read and write WARC 1.1 files. Tasks stream one record at a time, with one gzip member per record."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from chronomart.llm.tasks import Batches, as_batches, as_rows, map_batches
from chronomart.sources.files import HadoopFileSystem

# Maps column names to WARC header fields. Capture-ID is an extension field that other readers ignore.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "original_record_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
    "capture_id": "Capture-ID",
}
_CONTENT_FIELDS = {
    "payload_bytes": pa.int64(),
    "http_header": pa.binary(),
    "payload": pa.binary(),
}
_RECORD_SCHEMA = pa.schema(dict.fromkeys(HEADER_FIELDS, pa.string()) | _CONTENT_FIELDS)
_ESCAPED_CONTROLS = {code: f"%{code:02X}" for code in (*range(32), 127)}


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    uri = quote(path, safe=":/@")
    return FileSystem.from_uri(
        "s3" + uri.removeprefix("s3a") if uri.startswith("s3a:") else uri
    )


def _serialise_record(record: dict) -> bytes:
    block = (record["http_header"] or b"") + (record["payload"] or b"")
    fields = {
        name: record[column]
        for column, name in HEADER_FIELDS.items()
        if record[column] is not None
    }
    if record["payload"] is not None:
        fields[HEADER_FIELDS["payload_digest"]] = sha1_digest(record["payload"])
    fields |= {"WARC-Block-Digest": sha1_digest(block), "Content-Length": len(block)}
    header = "".join(
        f"{name}: {str(value).translate(_ESCAPED_CONTROLS)}\r\n"
        for name, value in fields.items()
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def _write_archive(folder: str, level: int, batches: Batches) -> Batches:
    """Write a partition to a temporary file and rename it when complete. Task retries overwrite earlier output."""
    records = as_rows(batches, "payload")
    if (first_record := next(records, None)) is None:
        return
    task_context = TaskContext.get()
    fs, root = _resolve_filesystem(folder)
    temp_path = f"{root}/.attempt-{task_context.taskAttemptId()}"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        for count, record in enumerate(chain([first_record], records), 1):
            archive.write(zlib.compress(_serialise_record(record), level, wbits=31))
    fs.move(temp_path, f"{root}/part-{task_context.partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [count]})


def write_records(records: DataFrame, folder: str, level: int = 1) -> int:
    """Write the `HEADER_FIELDS`, `http_header` and `payload` columns as WARC files and return the record count.

    Each non-empty partition produces one archive, gzip-compressed at `level`. `folder` must not already
    contain archives, and a `_SUCCESS` marker is written on completion. Content lengths and digests are
    computed from the stored data, and control characters in header fields are percent-encoded.
    """
    fs = HadoopFileSystem(records.sparkSession, folder)
    if fs.glob(f"{folder}/{{_SUCCESS,*.warc,*.warc.gz}}"):
        raise FileExistsError(f"{folder} already holds archives")
    fs.make_folder(folder)
    write_partition = partial(_write_archive, fs.absolute(folder), level)
    counts = map_batches(
        records.select(*HEADER_FIELDS, "http_header", "payload"),
        write_partition,
        "records long",
    )
    total = counts.selectExpr("zeroifnull(sum(records))").collect()[0][0]
    fs.write_text(f"{folder}/_SUCCESS", "")
    return total


def _read_header_fields(stream: io.BufferedReader) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _parse_archive(uri: str, with_payloads: bool) -> Iterator[dict]:
    fs, path = _resolve_filesystem(uri)
    with io.BufferedReader(fs.open_input_stream(path), 2**20) as stream:
        for version_line in filter(bytes.strip, stream):
            fields = _read_header_fields(stream)
            size = int(fields.get("content-length", -1))
            if (
                not version_line.startswith(b"WARC/")
                or size < 0
                or len(block := stream.read(size)) < size
            ):
                raise ValueError(f"{uri} is cut off or no WARC file")
            record = {
                column: fields.get(name.lower())
                for column, name in HEADER_FIELDS.items()
            }
            content, header_lines = io.BytesIO(block), []
            if (record["content_type"] or "").startswith("application/http"):
                while not header_lines or header_lines[-1].strip():
                    header_lines.append(content.readline())
            record["http_header"] = b"".join(header_lines)
            if record["record_type"] != "revisit":
                payload = content.read()
                record |= {
                    "payload_digest": sha1_digest(payload),
                    "payload_bytes": len(payload),
                }
                record["payload"] = payload if with_payloads else None
            yield record


def read_records(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Recursively read all `.warc` and `.warc.gz` files under `folder`. Corrupt files raise an error.

    Returns the `HEADER_FIELDS` columns plus `payload_bytes`, `http_header` and `payload`. The digest is
    computed from the payload. Revisit records have no payload, so their declared digest is returned.
    """

    def parse_archives(batches: Batches) -> Batches:
        records = (
            record
            for file in as_rows(batches, "path")
            for record in _parse_archive(file["path"], with_payloads)
        )
        return as_batches(records, _RECORD_SCHEMA, "payload")

    files_df = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return map_batches(files_df.select("path"), parse_archives, _RECORD_SCHEMA)
