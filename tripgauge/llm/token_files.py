"""The token store file format, which training jobs can read without a Spark session.

``shards/*.ids``  raw token ids as little-endian integers, with documents stored contiguously.
``index/*.mph``   one file per hash bucket: a minimal perfect hash function, then one record per
                  key in slot order, with a fingerprint, shard, offset and length.
``manifest.json`` the token id dtype and the ordered lists of committed files. It is written last.

A lookup hashes the key to a bucket and a record, verifies the fingerprint, and reads the payload,
so the number of reads is independent of the store's size. Each task attempt writes to a unique file
name, so a failed or retried task never corrupts a file listed in the manifest.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem

from tripgauge.llm.perfect_hash import PerfectHash

MANIFEST_FILE = "manifest.json"
INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)

# Must match the seed of Spark's xxhash64 so that writers and readers agree on each key's bucket.
_BUCKET_SEED = 42
_READ_BYTES, _SKIP_BYTES = 2**22, 2**16


class TokenStore(NamedTuple):
    """Reader for a committed token store. ``starts`` holds each shard's global token offset."""

    uri: str
    id_type: str
    shards: list[str]
    starts: list[int]
    buckets: list[str | None]

    @classmethod
    def open(cls, uri: str) -> TokenStore:
        with open_file(uri, MANIFEST_FILE) as manifest:
            return cls(uri, **json.loads(manifest.read()))

    def get(self, doc_id: int | str | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. ``copy`` selects among duplicate ids."""
        if not self.buckets:
            return None
        key = (f"{copy}" if doc_id is None else f"{copy}:{doc_id}").encode()
        bucket_id = (
            xxhash.xxh64_intdigest(key, _BUCKET_SEED) % 2**63 % len(self.buckets)
        )
        _, records = self.locate(bucket_id, [key])
        if not len(records):
            return None
        (token_ids,) = self.payloads(
            records["shard"][0], records["offset"], records["n_tokens"]
        )
        return token_ids

    def locate(
        self, bucket_id: int, keys: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one bucket, returning the matches' positions in ``keys`` and their records."""
        if self.buckets[bucket_id] is None:
            return np.zeros(0, np.int64), np.zeros(0, INDEX_RECORD_DTYPE)
        hashes, fingerprints = _hash_keys(keys)
        with open_file(self.uri, self.buckets[bucket_id]) as file:
            slots = PerfectHash.read(file).numbers(hashes)
            candidate_idx = np.argsort(slots)[np.count_nonzero(slots < 0) :]
            starts = file.tell() + slots[candidate_idx] * INDEX_RECORD_DTYPE.itemsize
            record_bytes = b"".join(
                _read_ranges(file, starts, starts + INDEX_RECORD_DTYPE.itemsize)
            )
        records = np.frombuffer(record_bytes, INDEX_RECORD_DTYPE)
        is_match = records["fingerprint"] == fingerprints[candidate_idx]
        return candidate_idx[is_match], records[is_match]

    def payloads(
        self, shard_id: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the token ids at ascending offsets in a shard. Offsets and lengths are in tokens."""
        itemsize = np.dtype(self.id_type).itemsize
        with open_file(self.uri, self.shards[shard_id]) as file:
            for payload in _read_ranges(
                file, itemsize * offsets, itemsize * (offsets + lengths)
            ):
                yield np.frombuffer(payload, self.id_type)


def write_bucket(uri: str, bucket_id: int, entries: pa.Table) -> str:
    """Write a bucket's index file from ``key``, ``shard``, ``offset`` and ``n_tokens`` columns."""
    hashes, fingerprints = _hash_keys(entries["key"].to_pylist())
    perfect_hash = PerfectHash.build(hashes)
    fields = [
        fingerprints,
        *(entries[name].to_numpy() for name in INDEX_RECORD_DTYPE.names[1:]),
    ]
    records = np.rec.fromarrays(fields, INDEX_RECORD_DTYPE)[
        np.argsort(perfect_hash.numbers(hashes))
    ]
    file_name = make_unique_file_name("index", bucket_id, "mph")
    with create_file(uri, file_name) as file:
        file.write(perfect_hash.to_bytes() + records.tobytes())
    return file_name


def make_unique_file_name(folder: str, index: int, suffix: str) -> str:
    return f"{folder}/{index:07d}-{uuid.uuid4().hex[:12]}.{suffix}"


def create_file(uri: str, name: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(f"{uri}/{name}")
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None)


def open_file(uri: str, name: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(f"{uri}/{name}")
    return file_system.open_input_file(path)


def _hash_keys(keys: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes that determine each key's slot, and an independent fingerprint per key."""
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(
        -1, 2
    )
    return hashes, np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64)


def _read_ranges(
    file: pa.NativeFile, starts: np.ndarray, ends: np.ndarray
) -> Iterator[memoryview]:
    """Read byte ranges given in ascending order, coalescing nearby ranges into a single read."""
    if not len(starts):
        return
    needs_new_read = (starts[1:] - ends[:-1] > _SKIP_BYTES) | (
        np.diff(starts // _READ_BYTES) > 0
    )
    for ranges in np.split(
        np.column_stack([starts, ends]), np.flatnonzero(needs_new_read) + 1
    ):
        offset, size = int(ranges[0, 0]), int(ranges[-1, 1] - ranges[0, 0])
        if len(data := memoryview(file.read_at(size, offset))) < size:
            raise OSError("a file of the token store has been cut short")
        yield from (data[start:end] for start, end in (ranges - offset).tolist())
