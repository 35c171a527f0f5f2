"""WARC archives in seekable Zstandard bundles.

A bundle is a run of independent frames, each holding several records, followed by a
skippable frame with the seek table: the compressed and plain size of every frame and
a checksum flag, as the Zstandard seekable format lays it out. An index maps each
record's identifier to its bundle, frame and place inside the frame, so one record is
read by unpacking one frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.files import open_file, write_file

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 32 * 1024 * 1024
INDEX_SCHEMA = "record_id string, bundle string, frame int, place long, length long"


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in base 32, as the headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit names the response it equals and carries no payload."""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
    ]
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        payload = b""
    head.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + payload + b"\r\n\r\n"


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of every record in plain WARC bytes."""
    place = 0
    while place < len(data):
        end = data.index(b"\r\n\r\n", place)
        lines = data[place:end].decode("utf-8", "surrogatepass").split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        place = start + int(fields["Content-Length"])
        yield fields, data[start:place]
        place += 4


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The footer frame for frames of the given compressed and plain sizes."""
    entries = b"".join(struct.pack("<II", *s) for s in sizes)
    entries += struct.pack("<IBI", len(sizes), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries)) + entries


def read_seek_table(bundle) -> list[tuple[int, int, int]]:
    """Start, compressed size and plain size of every frame of an open bundle."""
    size = bundle.size()
    bundle.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    bundle.seek(size - 9 - 8 * count)
    frames, place = [], 0
    for packed, plain in struct.iter_unpack("<II", bundle.read(8 * count)):
        frames.append((place, packed, plain))
        place += packed
    return frames


def read_frame(bundle, frame: tuple[int, int, int]) -> bytes:
    """The plain bytes of one frame."""
    bundle.seek(frame[0])
    return zstd.ZstdDecompressor().decompress(bundle.read(frame[1]), max_output_size=frame[2])


def read_record(path: str, frame: int, place: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record by its index row; only its frame is read and unpacked."""
    with open_file(path) as bundle:
        data = read_frame(bundle, read_seek_table(bundle)[frame])
    return next(read_records(data[place : place + length]))


def _write_bundle(path: str, records: list[tuple[str, bytes]]) -> pd.DataFrame:
    """Write records as one bundle and return their index rows."""
    packer = zstd.ZstdCompressor(level=3)
    frames: list[bytes] = []
    sizes: list[tuple[int, int]] = []
    rows = []
    held: list[bytes] = []
    place = 0

    def close() -> None:
        nonlocal place
        plain = b"".join(held)
        frames.append(packer.compress(plain))
        sizes.append((len(frames[-1]), len(plain)))
        held.clear()
        place = 0

    for name, content in records:
        if held and place + len(content) > FRAME_BYTES:
            close()
        rows.append((name, path, len(frames), place, len(content)))
        held.append(content)
        place += len(content)
    close()
    write_file(path, b"".join(frames) + seek_table(sizes))
    return pd.DataFrame(rows, columns=["record_id", "bundle", "frame", "place", "length"])


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write every page as a record below ``folder`` and return the index table.

    Of pages with equal payloads the one with the largest id becomes the response and
    the others revisits of it. Null pages are empty payloads, null addresses are empty;
    rows without an id are left out, and a repeated id is written as often as it occurs.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    ).where("id is not null")
    digests = rows.select("id", F.sha1(F.encode("html", "UTF-8")).alias("digest"))
    # Only payloads that occur more than once need their response; that join moves ids alone.
    copied = (
        digests.groupBy("digest")
        .agg(F.max("id").alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = (
        digests.join(copied, "digest").where("id <> refers_to").select("id", "refers_to").distinct()
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[str, bytes]] = []
        size = 0

        def flush() -> pd.DataFrame:
            name = hashlib.sha1("\n".join(n for n, _ in held).encode()).hexdigest()
            return _write_bundle(f"{folder}/{name}.warc.zst", held)

        for batch in batches:
            for row in batch.itertuples(index=False):
                payload = row.html.encode("utf-8", "surrogatepass")
                digest = payload_digest(payload)
                refers_to = None if pd.isna(row.refers_to) else str(row.refers_to)
                content = record(str(row.id), row.url, payload, digest, refers_to)
                held.append((str(row.id), content))
                size += len(content)
                if size >= BUNDLE_BYTES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    # As text, so that a missing value cannot turn whole-number ids into floats.
    joined = rows.join(revisits.withColumn("refers_to", F.col("refers_to").cast("string")), "id", "left")
    joined.mapInPandas(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archive(index: DataFrame) -> DataFrame:
    """Every record of the bundles that ``index`` names, read from the files.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``url``, ``payload_digest``,
    ``payload_bytes`` and ``payload`` (null for revisits). A response whose payload differs
    from the digest or length in its header is an error.
    """
    frames = index.select("bundle", "frame").distinct()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, chosen in batch.groupby("bundle"):
                with open_file(path) as bundle:
                    table = read_seek_table(bundle)
                    for frame in sorted(chosen["frame"]):
                        yield pd.DataFrame(
                            [_fields(*r) for r in read_records(read_frame(bundle, table[frame]))]
                        )

    return frames.mapInPandas(
        read,
        "record_id string, record_type string, refers_to string, url string,"
        " payload_digest string, payload_bytes long, payload binary",
    )


def _fields(head: dict[str, str], payload: bytes) -> dict:
    revisit = head["WARC-Type"] == "revisit"
    digest, length = head["WARC-Payload-Digest"][5:], int(head["WARC-Payload-Length"])
    if not revisit:
        stated = digest, length
        digest, length = payload_digest(payload), len(payload)
        if (digest, length) != stated:
            raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
    return {
        "record_id": head["WARC-Record-ID"][10:-1],
        "record_type": head["WARC-Type"],
        "refers_to": head["WARC-Refers-To"][10:-1] if revisit else None,
        "url": head["WARC-Target-URI"],
        "payload_digest": digest,
        "payload_bytes": length,
        "payload": None if revisit else payload,
    }
