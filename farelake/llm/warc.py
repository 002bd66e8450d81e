"""Web pages as WARC archives compressed with Zstandard, one frame per record.

An archive starts with a skippable frame that holds the dictionary for all
its records. Each record is a frame of its own, so a reader holds one record
in memory. Pages with the same payload are written once, as a response; the
others are revisit records that refer to it. The reader checks every record's
headers, lengths and digest and reports what is wrong instead of dropping it.
"""

import re
import string
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake import storage
from farelake.llm.common import materialise

DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
ZSTD_FRAME = (0xFD2FB528).to_bytes(4, "little")
#: Pages from which the dictionary is trained, at most, and its size in bytes.
SAMPLE_PAGES = 400
DICTIONARY_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 28
READ_BYTES = 1 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, problem string"
)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, or of a plain path, inside a task."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri)) if ":" in uri else (fs.LocalFileSystem(), uri)


def base32_sha1(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit without its payload if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def page_number(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def parse_record(data: bytes) -> tuple:
    """The columns of ``RECORD`` for one record; ``problem`` says what is wrong with it, if anything."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    headers = fields(lines)
    block, http_gap, payload = rest[:-4].partition(b"\r\n\r\n")
    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    length = fields(block).get("content-length", "")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"}.difference(headers)
    problem = None
    if not re.fullmatch(rb"WARC/1\.[01]", version) or not gap:
        problem = "not a WARC record"
    elif missing:
        problem = f"without {', '.join(sorted(missing))}"
    elif headers["content-length"] != str(len(rest) - 4) or not rest.endswith(b"\r\n\r\n"):
        problem = f"block of {len(rest) - 4} bytes, {headers['content-length']} announced"
    elif kind not in ("response", "revisit") or not http_gap or not length.isdigit():
        problem = "not an HTTP response or revisit"
    elif kind == "response" and (int(length) != len(payload) or digest != base32_sha1(payload)):
        problem = "payload differs from its length or digest"
    return (
        page_number(headers.get("warc-record-id")), headers.get("warc-target-uri"), payload,
        int(length) if length.isdigit() else None, digest or None, kind,
        page_number(headers.get("warc-refers-to")), problem,
    )


def read_archive(file) -> Iterator[tuple]:
    """The records of an open archive, one frame in memory at a time."""
    start = file.read(8)
    dictionary = None
    if start[:4] == DICTIONARY_FRAME:
        content, start = file.read(int.from_bytes(start[4:], "little")), b""
        if content[:4] == ZSTD_FRAME:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    opener = zstandard.ZstdDecompressor(dict_data=dictionary)
    waiting = start or file.read(READ_BYTES)
    while waiting:
        frame, parts = opener.decompressobj(), []
        try:
            while waiting and not frame.eof:
                parts.append(frame.decompress(waiting))
                waiting = frame.unused_data if frame.eof else file.read(READ_BYTES)
        except zstandard.ZstdError as error:
            yield (*[None] * 7, f"damaged frame: {error}")
            return
        yield parse_record(b"".join(parts)) if frame.eof else (*[None] * 7, "cut off")
        waiting = waiting or file.read(READ_BYTES)


def train_dictionary(pages: DataFrame) -> bytes | None:
    """A compression dictionary from a bounded sample of pages; None if they are too few to learn from."""
    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id")).limit(SAMPLE_PAGES)
    rows = pages.join(F.broadcast(chosen), "page_id").select(F.substring("html", 1, 1 << 15).alias("html"))
    samples = [r["html"].encode() for r in rows.limit(SAMPLE_PAGES).collect() if r["html"]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 16 else None
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write every page of ``pages`` (``page_id``, ``url``, ``html``) to archives in the new ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id is the response and the others refer to it. A null page is
    empty. Returns the archives' ``path`` and number of ``records``.
    """
    dictionary = train_dictionary(pages)

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = file_system(folder)
        files.create_dir(root)
        task = TaskContext.get()
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(dict_data=shared, write_content_size=True)
        rows = (row for part in parts for row in part.itertuples(index=False))
        row, number = next(rows, None), 0
        while row is not None:
            name = f"pages-{task.partitionId():06}-{number:04}.warc.zst"
            # Each attempt writes a file of its own, which takes the final name once it is whole.
            own, records, size = f"{root}/attempt-{task.taskAttemptId()}-{number}", 0, 0
            with files.open_output_stream(own, compression=None) as out:
                if dictionary:
                    out.write(DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary)
                while row is not None and size < ARCHIVE_BYTES:
                    page_id, refers_to = (None if pd.isna(v) else int(v) for v in (row.page_id, row.refers_to))
                    frame = packer.compress(record(page_id, row.url, row.payload, refers_to, date))
                    out.write(frame)
                    records, size, row = records + 1, size + len(frame), next(rows, None)
            files.move(own, f"{root}/{name}")
            number += 1
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})

    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    payloads = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    same = payloads.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
    same = same.agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).filter("pages > 1")
    # The id as text: pandas would turn long ids with nulls into inexact numbers.
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    rows = payloads.join(same, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "payload", refers_to.cast("string").alias("refers_to")
    )
    written = rows.sortWithinPartitions("page_id", "url").mapInPandas(write, "path string, records long")
    return materialise(written, "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives whose ``path`` stands in ``archives``, with the columns of ``RECORD``."""
    names = [f.split()[0] for f in RECORD.split(", ")]

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for part in parts for path in part["path"]):
            files, name = file_system(path)
            with files.open_input_stream(name, compression=None) as file:
                rows, size = [], 0
                for found in read_archive(file):
                    rows.append(found)
                    size += len(found[2] or b"")
                    if size > READ_BYTES:
                        yield frame_of(rows, names)
                        rows, size = [], 0
                yield frame_of(rows, names)

    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, RECORD)


def frame_of(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to fresh archives in the shared workspace and read them back, without payloads."""
    archives = write_archives(pages, storage.new_dir(pages.sparkSession, "warc"))
    return read_archives(archives).drop("payload", "url")
