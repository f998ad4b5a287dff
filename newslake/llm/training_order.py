"""Writing a corpus as token ids in training order.

Documents become a stream of token ids cut into sequences of one length.  A keyed
permutation gives every sequence its slot in the training order: a Feistel network
shuffles the smallest even-width bit range that holds all indices, and an index that
lands outside the table is sent through again until it lands inside.  The order needs
no sort keys and no memory, and anyone with the key can compute it forwards.

Slots are then cut into ranges, and each range is written as shard files of equally long
records.  Slot ``s`` is record ``s % per_shard`` of shard ``s // per_shard``, so a
trainer reads shards in sequence and resumes at any slot by arithmetic
(:func:`sequences_from`).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs as files
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.llm.tokens import byte_tokenizer, tokenizer_path
from newslake.llm.workers import prepare_workers
from newslake.session import new_run_folder, staged
from newslake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEQUENCES_PER_SHARD = 256
ROUNDS = 6
# Shards that one task writes: about 128 MB at the default sizes.
SHARDS_PER_TASK = 128

SHARDS = "shard long, first_slot long, sequences int, record_bytes int, path string"


def _file_system(folder: str) -> tuple[files.FileSystem, str]:
    """The file system of ``folder`` (a path or a URI) and the folder's path in it."""
    if folder.startswith("file:"):
        return files.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return files.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _shard_name(shard: int) -> str:
    return f"shard-{shard:09d}.bin"


def feistel_slots(index: np.ndarray, total: int, key: str) -> np.ndarray:
    """The slot of each index in 0..``total``-1 under the permutation that ``key`` names."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    digest = hashlib.sha256(key.encode()).digest() + hashlib.sha256(key.encode() + b"+").digest()
    round_keys = np.frombuffer(digest, "<u8")[:ROUNDS]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for round_key in round_keys:
            mixed = (right + round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return left << half | right

    slots = once(index.astype(np.uint64))
    while (outside := slots >= total).any():
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def _token_sequences(path: str, length: int):
    """A ``mapInPandas`` function that joins a task's documents and cuts the stream into sequences."""

    def sequences(batches):
        tokenizer = byte_tokenizer(path)
        end = np.array([tokenizer.end_of_text], "<u2").tobytes()
        part, count, stream = TaskContext.get().partitionId(), 0, bytearray()
        for batch in batches:
            for text in batch["text"]:
                stream += tokenizer.ids(text) + end
            full = len(stream) // (2 * length)
            cut = [bytes(stream[i * 2 * length : (i + 1) * 2 * length]) for i in range(full)]
            del stream[: full * 2 * length]
            yield pd.DataFrame({"part": part, "place": np.arange(count, count + full), "ids": cut})
            count += full
        if stream:
            tail = bytes(stream) + end * (length - len(stream) // 2)
            yield pd.DataFrame({"part": [part], "place": [count], "ids": [tail]})

    return sequences


def _shard_writer(folder: str, record_bytes: int, per_shard: int):
    """A ``mapInPandas`` function that writes a task's records, sorted by slot, as shard files.

    A file gets its name only once it is whole, and a repeated task writes the same bytes
    under the same name.
    """

    def write(batches):
        system, base = _file_system(folder)
        system.create_dir(base, recursive=True)
        codec = pa.Codec("zstd")
        records = (record for batch in batches for record in zip(batch["slot"], batch["ids"], strict=True))
        for shard, held in groupby(records, lambda record: record[0] // per_shard):
            unfinished, count = f"{base}/_{shard}-{uuid.uuid4().hex}", 0
            with system.open_output_stream(unfinished) as out:
                for _, ids in held:
                    out.write(codec.decompress(ids, decompressed_size=record_bytes))
                    count += 1
            system.move(unfinished, f"{base}/{_shard_name(shard)}")
            row = (shard, shard * per_shard, count, record_bytes, f"{folder}/{_shard_name(shard)}")
            yield pd.DataFrame([row], columns=[c.split()[0] for c in SHARDS.split(", ")])

    return write


def training_shards(
    docs: DataFrame,
    path: str,
    key: str,
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    per_shard: int = SEQUENCES_PER_SHARD,
    folder: str | None = None,
) -> DataFrame:
    """Write token shards of all documents in the training order that ``key`` names.

    Each document is its text's ids and one end-of-text id; a null or empty text is
    the end mark alone.  Documents follow each other without padding, but for the last
    sequence of each input split, which end marks fill up.  Repeated rows stay repeated,
    other columns are ignored, and an empty table gives no shards.

    Shards go to ``folder``, which all executors must reach and which should be new; by
    default it is one under the shared working folder.  Returns one row per shard: shard,
    first_slot, sequences (records it holds), record_bytes (bytes of each record) and path.
    A file holds its records in slot order as unsigned little-endian 16-bit ids.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    # The order needs the number of sequences, so token ids are staged once, compressed.
    sequences = staged(
        texts.mapInPandas(_token_sequences(path, sequence_tokens), "part int, place long, ids binary"),
        "sequences",
        compression="zstd",
    )
    # One row per input split, of which Spark's driver keeps track anyway.
    counts = {r.part: r.n for r in sequences.groupBy("part").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    starts = np.zeros(max(counts, default=0) + 2, np.int64)
    for part, n in counts.items():
        starts[part + 1] = n
    starts = starts.cumsum()

    def slotted(batches):
        codec = pa.Codec("zstd", compression_level=3)  # ids travel compressed
        for batch in batches:
            slots = feistel_slots(starts[batch["part"].to_numpy()] + batch["place"].to_numpy(), total, key)
            yield pd.DataFrame({"slot": slots, "ids": [codec.compress(ids, asbytes=True) for ids in batch["ids"]]})

    shard_count = -(-total // per_shard)
    tasks = max(1, -(-shard_count // SHARDS_PER_TASK), min(shard_count, spark.sparkContext.defaultParallelism))
    shard = F.floor(F.col("slot") / per_shard)
    written = (
        sequences.mapInPandas(slotted, "slot long, ids binary")
        .repartitionById(tasks, F.floor(shard * tasks / max(shard_count, 1)).cast("int"))
        .sortWithinPartitions("slot")
        .mapInPandas(_shard_writer(folder or new_run_folder(spark, "shards"), 2 * sequence_tokens, per_shard), SHARDS)
    )
    return staged(written, "shard-list")


def sequences_from(
    folder: str, slot: int, sequence_tokens: int = SEQUENCE_TOKENS, per_shard: int = SEQUENCES_PER_SHARD
) -> Iterator[np.ndarray]:
    """Token ids of every sequence in ``folder`` from ``slot`` on, in training order."""
    system, base = _file_system(folder)
    record = 2 * sequence_tokens
    shard, skip = divmod(slot, per_shard)
    while system.get_file_info(name := f"{base}/{_shard_name(shard)}").type == files.FileType.File:
        with system.open_input_file(name) as held:
            if skip * record < held.size():
                held.seek(skip * record)
                while ids := held.read(record):
                    yield np.frombuffer(ids, "<u2")
        shard, skip = shard + 1, 0


def document_training_shards(spark, data_dir: str) -> DataFrame:
    """All ``documents`` as token shards in one fixed training order."""
    return training_shards(
        read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"), key="epoch-0"
    )
