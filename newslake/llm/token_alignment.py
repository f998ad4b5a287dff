"""Which tokens of two tokenizers stand for the same stretch of text.

Each tokenizer gives a matrix of its tokens by the bytes they cover, held as compressed
rows.  The product of one matrix with the other's transpose links tokens that share
bytes; where such links break off, both tokenizers end a token, and a new group begins.
The product of the two matrices of tokens by groups links every pair of tokens in a
group.  Products are built row by row, by adding up the rows of the right matrix that a
row of the left one names.

Linked id pairs are then counted over all documents, which shows the usual counterpart
of each token and how well a document follows it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.tokens import byte_tokenizer, tokenizer_path
from newslake.llm.workers import prepare_workers
from newslake.session import staged
from newslake.sources.tables import read_table

# Characters of text that are aligned together, and that share a table of pair counts.
CHUNK_CHARACTERS, BLOCK_CHARACTERS = 1 << 18, 1 << 22
# Entries of a product that are held at a time; a single row may have more.
PRODUCT_ENTRIES = 1 << 21

ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_overlaps long, groups_sha256 string,"
    " pairs array<long>, links array<long>"
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, n_overlaps long"


class Rows(NamedTuple):
    """A sparse 0/1 matrix: the columns of row ``i`` are ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def transposed(matrix: Rows, width: int) -> Rows:
    """The transpose of a matrix with ``width`` columns."""
    rows = np.repeat(np.arange(len(matrix.starts) - 1, dtype=np.int32), np.diff(matrix.starts))
    if (np.diff(matrix.columns) < 0).any():
        rows = rows[np.argsort(matrix.columns, kind="stable")]
    return Rows(np.append(0, np.cumsum(np.bincount(matrix.columns, minlength=width))), rows)


def row_products(left: Rows, right: Rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (row, column) at which the product is not zero, in order, some whole rows at a time."""
    entries = np.diff(right.starts)[left.columns]
    before = np.append(0, np.cumsum(entries))
    row_ends = before[left.starts]
    first, rows = 0, len(left.starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(row_ends, row_ends[first] + PRODUCT_ENTRIES, side="right")) - 1)
        own = slice(left.starts[first], left.starts[last])
        row = np.repeat(np.repeat(np.arange(first, last), np.diff(left.starts[first : last + 1])), entries[own])
        shift = np.repeat(right.starts[left.columns[own]] - before[own], entries[own])
        column = right.columns[np.arange(before[own.start], before[own.stop]) + shift].astype(np.int64)
        place = row << 32 | column
        if (np.diff(place) < 0).any():
            place.sort()
        place = place[np.append(True, np.diff(place) > 0)] if len(place) else place
        yield place >> 32, place & 0xFFFFFFFF
        first = last


def _spans(lengths: np.ndarray) -> Rows:
    """Tokens by the bytes they cover, one after another."""
    starts = np.append(0, np.cumsum(lengths))
    return Rows(starts, np.arange(starts[-1], dtype=np.int32))


class Aligner:
    """Two vocabularies: a byte-level rank file and a sentencepiece model.

    Texts are encoded with a blank in front, as the second tokenizer adds one itself.
    """

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        self.bytes = byte_tokenizer(byte_path)
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        ids = range(self.pieces.get_piece_size())
        self.a_tokens = [self.bytes.encoding.decode_single_token_bytes(i) for i in range(self.bytes.end_of_text)]
        self.b_tokens = [
            bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.pieces.id_to_piece, ids), strict=True)
        ]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in tokens]) for tokens in (self.a_tokens, self.b_tokens))
        # A token as it is written within a group, and as it is written last.
        self.written = [b"%d%c" % (i, end) for size, ends in ((len(self.a_tokens), b",|"), (len(self.b_tokens), b",;")) for end in ends for i in range(size)]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids by both tokenizers; none if either does not give the text back exactly."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        whole = (" " + text).encode("utf-8", "replace")
        a = np.frombuffer(self.bytes.ids(" " + text), "<u2").astype(np.int64)
        b = np.array(self.pieces.encode(text), np.int64)
        same = b"".join(map(self.a_tokens.__getitem__, a.tolist())) == whole == b"".join(map(self.b_tokens.__getitem__, b.tolist()))
        return (a, b) if same else (none, none)

    def align(self, texts: list[str | None]) -> pd.DataFrame:
        """Counts, groups and linked id pairs of each text.

        Texts are aligned as one long text: both tokenizers end a token at the end of
        each, so no group reaches across.
        """
        encoded = [self.encode(text) for text in texts]
        a, b = (np.concatenate(ids) for ids in zip(*encoded, strict=True))
        n_a, n_b = (np.array([len(ids) for ids in side]) for side in zip(*encoded, strict=True))
        owner = np.repeat(np.arange(len(texts)), n_a)

        # Tokens that share bytes: the first and last partner of each.
        spans_a, spans_b = _spans(self.a_lengths[a]), _spans(self.b_lengths[b])
        low, high, overlaps = (np.zeros(len(a), np.int64) for _ in range(3))
        for row, column in row_products(spans_a, transposed(spans_b, len(spans_b.columns))):
            new = np.flatnonzero(np.append(True, np.diff(row) > 0))
            low[row[new]], high[row[new]] = column[new], column[np.append(new[1:], len(row)) - 1]
            overlaps[row[new]] = np.diff(np.append(new, len(row)))

        # A token that shares no partner with the one before it begins a group.
        begins = np.append(True, low[1:] > high[:-1])[: len(a)]
        group_a = np.cumsum(begins) - 1
        begins_b = np.zeros(len(b), np.int64)
        begins_b[low[begins]] = 1
        group_b = np.cumsum(begins_b) - 1
        groups = int(begins.sum())
        by_group_a, by_group_b = (transposed(Rows(np.arange(len(g) + 1), g), groups) for g in (group_a, group_b))

        size = len(self.b_tokens)
        span = len(self.a_tokens) * size
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for row, column in row_products(Rows(np.arange(len(a) + 1), group_a), by_group_b):
            found.append(np.unique(owner[row] * span + a[row] * size + b[column], return_counts=True))
        keys, at = np.unique(np.concatenate([keys for keys, _ in found]), return_inverse=True)
        links = np.zeros(len(keys), np.int64)
        np.add.at(links, at, np.concatenate([counts for _, counts in found]))
        cuts = np.searchsorted(keys, np.arange(1, len(texts)) * span)

        def total(of_a: np.ndarray) -> np.ndarray:
            return np.bincount(owner, of_a, minlength=len(texts)).astype(np.int64)

        return pd.DataFrame(
            {
                "n_a": n_a,
                "n_b": n_b,
                "n_groups": total(begins),
                "n_links": [int(own.sum()) for own in np.split(links, cuts)],
                "n_overlaps": total(overlaps),
                "groups_sha256": self._written_groups(a, b, group_a, group_b, by_group_a.starts, by_group_b.starts, n_a + n_b),
                "pairs": np.split(keys % span, cuts),
                "links": np.split(links, cuts),
            }
        )

    def _written_groups(self, a, b, group_a, group_b, starts_a, starts_b, sizes) -> list[str]:
        """Digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        tokens = np.zeros(len(a) + len(b), np.int64)
        at_a, at_b = np.arange(len(a)), np.arange(len(b))
        last_a, last_b = at_a + 1 == starts_a[group_a + 1], at_b + 1 == starts_b[group_b + 1]
        tokens[at_a + starts_b[group_a]] = a + last_a * len(self.a_tokens)
        tokens[at_b + starts_a[group_b + 1]] = b + last_b * len(self.b_tokens) + 2 * len(self.a_tokens)
        texts = (b"".join(map(self.written.__getitem__, own.tolist()))[:-1] for own in np.split(tokens, np.cumsum(sizes)[:-1]))
        return [hashlib.sha256(text).hexdigest() if text else "" for text in texts]


@lru_cache(maxsize=1)
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    """This worker's tokenizers; they outlive a task."""
    return Aligner(byte_path, piece_path)


def _chunks(texts: list[str | None]) -> Iterator[slice]:
    """Neighbouring texts of about ``CHUNK_CHARACTERS`` in all."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text or "") > CHUNK_CHARACTERS:
            yield slice(first, i)
            first, size = i, 0
        size += len(text or "")
    if texts:
        yield slice(first, len(texts))


def _align_documents(byte_path: str, piece_path: str):
    """A ``mapInPandas`` function; a task's documents are numbered in blocks of bounded size."""

    def aligned(batches):
        aligner = _aligner(byte_path, piece_path)
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = batch["text"].tolist()
            for chunk in _chunks(texts):
                found = aligner.align(texts[chunk])
                found.insert(0, "block", block)
                found.insert(1, "doc_id", batch["doc_id"].iloc[chunk].astype("Int64").array)
                yield found
                size += sum(len(text or "") for text in texts[chunk])
                if size > BLOCK_CHARACTERS:
                    block, size = block + 1, 0

    return aligned


def _weigh(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """The documents of a block with the corpus-wide counts of their links added up."""
    counts = counts.sort_values("pair")
    pairs, links = (np.concatenate(docs[c].to_list()).astype(np.int64) for c in ("pairs", "links"))
    ends = np.append(0, np.cumsum([len(own) for own in docs["pairs"]]))
    at = np.searchsorted(counts["pair"].to_numpy(), pairs)

    def total(weights: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(links * weights))[ends])

    docs = docs.assign(count_sum=total(counts["docs"].to_numpy()[at]), n_best=total(counts["best"].to_numpy()[at]))
    return docs[[column.split()[0] for column in RESULT.split(", ")]].astype({"doc_id": "Int64"})


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of a byte-level (A) and a sentencepiece vocabulary (B) correspond in each text.

    Texts are encoded with a blank in front and without special tokens.  Null and empty
    texts, and texts that either tokenizer does not give back byte for byte, have no
    tokens: their counts are 0 and their digest is ''.  Ids may be null or repeat; each
    row is a document of its own.  Other columns are ignored, and an empty table gives no
    rows.

    Returns doc_id; n_a, n_b, n_groups; n_links, pairs of tokens within a group; n_best,
    links whose id pair is linked in as many documents as any pair of its A id; count_sum,
    those numbers of documents added up over all links; groups_sha256, the digest of the
    groups written as ``a1,a2|b1;a3|b2,b3``; and n_overlaps, pairs of tokens that share bytes.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    aligned = staged(rows.mapInPandas(_align_documents(byte_path, piece_path), ALIGNED), "alignments")

    # A pair that every document holds is one row for each block from here on.
    held = staged(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("docs")), "block-pairs")
    counts = held.groupBy("pair").agg(F.sum("docs").alias("docs"))
    highest = F.max("docs").over(Window.partitionBy("a"))
    size = _piece_count(piece_path)
    counts = counts.withColumn("a", F.floor(F.col("pair") / size)).withColumn("best", (F.col("docs") == highest).cast("long")).drop("a")
    known = held.select("block", "pair").join(counts, "pair")
    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(_weigh, RESULT)


def _piece_count(path: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path).get_piece_size()


def document_token_alignment(spark, data_dir: str) -> DataFrame:
    """Alignment of two public vocabularies over all ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return align_tokenizers(docs, tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model"))
