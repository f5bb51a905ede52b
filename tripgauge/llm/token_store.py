"""Write a corpus as raw token ids with a key index, and read documents back by key.

See ``token_files`` for the file format. Tasks read and write the files through PyArrow, so the
folder must be accessible to both Spark and PyArrow: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from tripgauge.llm.encoding import Encoder
from tripgauge.llm.shipping import broadcast, limit_arrow_batch_bytes
from tripgauge.llm.texts import (
    batches,
    blocks,
    lengths_to_offsets,
    flatten,
    unflatten,
    sanitize_text,
)
from tripgauge.llm.token_files import (
    MANIFEST_FILE,
    TokenStore,
    create_file,
    make_unique_file_name,
    write_bucket,
)
from tripgauge.operators.lookups import lookup_join
from tripgauge.operators.summaries import from_records
from tripgauge.sources.folders import Folder
from tripgauge.sources.scratch import checkpoint

_ENCODE_BATCH_SIZE = 2**22
_IDS_PER_BATCH = 2**20


def write_token_store(
    docs: DataFrame,
    folder: Folder,
    tokenizer_file: str,
    *,
    end_id: int,
    keys_per_bucket: int = 100_000,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and store it in ascending ``doc_id`` order.

    Document ids are integers or strings; null ids sort last. A null text is stored as just
    ``end_id``. Rows with duplicate ids are all stored, ordered by text hash and distinguished by a
    zero-based ``copy`` number. Empty input produces an empty store. ``folder`` must not already
    contain a store. Each shuffle partition becomes one shard.
    """
    if folder.has(MANIFEST_FILE):
        raise FileExistsError(f"{folder} already holds a token store")
    spark = docs.sparkSession
    uri = folder.uri.replace("s3a://", "s3://", 1)
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    write_partition = partial(_write_shard, uri=uri, encoder=broadcast(encoder))
    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id_type}, file string, row long, offset long, n_tokens long"
    limit_arrow_batch_bytes()
    written_df = checkpoint(_sort_documents(docs).mapInArrow(write_partition, schema))

    # Safe to collect: there is only one row per shard, i.e. per task.
    shard_stats = (
        written_df.groupBy("file").agg(count("*"), F.sum("n_tokens")).collect()
    )
    files, row_counts, token_counts = (
        zip(*sorted(shard_stats)) if shard_stats else ((), (), ())
    )
    shard_records = [
        {"file": file, "shard": shard_id, "first_row": first_row}
        for shard_id, (file, first_row) in enumerate(
            zip(files, lengths_to_offsets(row_counts))
        )
    ]
    shards_df = from_records(
        spark, shard_records, "file string, shard int, first_row long"
    )
    locations_df = written_df.join(F.broadcast(shards_df), "file").withColumn(
        "row", expr("first_row + row")
    )
    entries_df = _with_copy_numbers(locations_df)

    folder.write_table("keys", entries_df.select("doc_id", "copy"))
    manifest = {
        "id_type": encoder.id_type.str,
        "shards": list(files),
        "starts": lengths_to_offsets(token_counts)[:-1].tolist(),
        "buckets": _write_index(
            entries_df, uri, math.ceil(sum(row_counts) / keys_per_bucket)
        ),
    }
    folder.write_json(MANIFEST_FILE, manifest)
    return TokenStore.open(uri)


def read_stored_keys(folder: Folder) -> DataFrame:
    """Return the ``doc_id`` and ``copy`` of every document in a store."""
    return folder.read_table("keys")


def read_tokens(store: TokenStore, keys_df: DataFrame) -> DataFrame:
    """Look up documents by key, returning ``doc_id``, ``copy``, ``start``, ``n_tokens`` and ``ids``.

    ``keys_df`` has the columns ``doc_id`` and ``copy``; keys missing from the store are dropped.
    ``start`` is the document's global token offset. ``ids`` is a binary column of token ids,
    including the end id, as little-endian uint32 regardless of their width on disk.
    """
    doc_id_type = keys_df.schema["doc_id"].dataType.simpleString()
    keys_df = keys_df.select("doc_id", col("copy").cast("long")).filter(
        lit(bool(store.buckets))
    )
    locations_df = (
        keys_df.select("*", _key(), _bucket_id(max(len(store.buckets), 1)))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_locate_keys, store=store),
            f"doc_id {doc_id_type}, copy long, shard int, offset long, n_tokens int",
        )
    )
    # Rows grow once their payloads are fetched, so set the partition count instead of relying on AQE.
    partitioned_df = locations_df.repartitionById(max(len(store.shards), 1), "shard")
    return partitioned_df.sortWithinPartitions("shard", "offset").mapInArrow(
        partial(_fetch_tokens, store=store),
        f"doc_id {doc_id_type}, copy long, start long, n_tokens long, ids binary",
    )


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Sort documents before tokenizing them, because range partitioning reads its input twice.

    The source partition id is the final tiebreaker, so even identical rows spread across partitions.
    """
    tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    sort_keys = [asc_nulls_last("doc_id"), *tiebreakers]
    keyed_df = docs.select("doc_id", "text").withColumns(tiebreakers)
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.select("doc_id", sanitize_text("text").alias("text"))


def _with_copy_numbers(entries_df: DataFrame) -> DataFrame:
    keyed_df = entries_df.withColumn("id", struct("doc_id"))
    first_rows_df = keyed_df.groupBy("id").agg(
        F.min("row").alias("first"), count("*").alias("rows")
    )
    joined_df = lookup_join(
        keyed_df, first_rows_df.filter("rows > 1").drop("rows"), "id"
    )
    return joined_df.withColumn("copy", col("row") - coalesce("first", "row"))


def _write_index(entries_df: DataFrame, uri: str, num_buckets: int) -> list[str | None]:
    """Write one index file per bucket and return the file names, with None for empty buckets."""

    def write_group(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
        return pa.table(
            {"bucket": list(key), "file": [write_bucket(uri, key[0].as_py(), entries)]}
        )

    bucketed_df = entries_df.select(
        _key(), _bucket_id(max(num_buckets, 1)), "shard", "offset", "n_tokens"
    )
    files = dict(
        bucketed_df.groupBy("bucket")
        .applyInArrow(write_group, "bucket long, file string")
        .collect()
    )
    return [files.get(bucket_id) for bucket_id in range(num_buckets)]


def _key() -> Column:
    parts = [col(name).cast("string") for name in ("copy", "doc_id")]
    return concat_ws(":", *parts).cast("binary").alias("key")


def _bucket_id(num_buckets: int) -> Column:
    return (xxhash64(_key()).bitwiseAND(2**63 - 1) % num_buckets).alias("bucket")


def _write_shard(
    arriving: Iterator[pa.RecordBatch], uri: str, encoder: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition into one shard file and yield each document's location.

    Workers reuse the broadcast encoder across tasks, which preserves its cache of encoded words.
    """
    if (first_batch := next(arriving, None)) is None:
        return
    file_name = make_unique_file_name("shards", TaskContext.get().partitionId(), "ids")
    rows_written = 0
    itemsize = encoder.value.id_type.itemsize
    with create_file(uri, file_name) as file:
        for batch in chain([first_batch], arriving):
            byte_offsets = [[file.tell()]]
            for texts in blocks(batch["text"], _ENCODE_BATCH_SIZE):
                payload, payload_offsets = flatten(encoder.value.encode(texts))
                byte_offsets.append(file.tell() + payload_offsets[1:])
                file.write(payload)
            token_offsets = np.concatenate(byte_offsets) // itemsize
            columns = {
                "doc_id": batch["doc_id"],
                "file": pa.repeat(file_name, len(batch)),
                "row": rows_written + np.arange(len(batch)),
                "offset": token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
            }
            yield pa.record_batch(columns)
            rows_written += len(batch)
    pa.default_memory_pool().release_unused()


def _locate_keys(
    arriving: Iterator[pa.RecordBatch], store: TokenStore
) -> Iterator[pa.RecordBatch]:
    for bucket_id, keys in _groups(arriving, "bucket"):
        matched_idx, records = store.locate(bucket_id, keys["key"].to_pylist())
        key_columns = {
            name: keys[name].take(matched_idx) for name in ("doc_id", "copy")
        }
        location_columns = {
            name: records[name].copy() for name in ("shard", "offset", "n_tokens")
        }
        yield pa.record_batch(key_columns | location_columns)


def _fetch_tokens(
    arriving: Iterator[pa.RecordBatch], store: TokenStore
) -> Iterator[pa.RecordBatch]:
    for shard_id, locations in _groups(arriving, "shard"):
        for chunk in batches(locations["n_tokens"].to_numpy(), _IDS_PER_BATCH):
            offsets, lengths = (
                locations[name][chunk].to_numpy() for name in ("offset", "n_tokens")
            )
            token_ids = np.concatenate(
                list(store.payloads(shard_id, offsets, lengths)), dtype="<u4"
            )
            columns = {
                "doc_id": locations["doc_id"][chunk],
                "copy": locations["copy"][chunk],
                "start": store.starts[shard_id] + offsets,
                "n_tokens": lengths.astype(np.int64),
                "ids": unflatten(
                    token_ids.view(np.uint8),
                    token_ids.itemsize * lengths_to_offsets(lengths),
                ),
            }
            yield pa.record_batch(columns)


def _groups(
    arriving: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in arriving:
        for value in batch[key_col].unique():
            yield value.as_py(), batch.filter(pc.equal(batch[key_col], value))
