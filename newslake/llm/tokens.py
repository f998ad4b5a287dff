"""Token ids of whole texts.

The word tokenizer never lets a token reach across a blank, so a text's ids are
the ids of its blank-separated chunks in a row.  Chunks repeat far more often
than texts do, and each Python worker keeps the ids of those it has met.  The byte
tokenizer is fast enough to encode every text afresh.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

# Distinct chunks a Python worker remembers (about 200 bytes each) before it starts afresh.
MAX_CACHED_CHUNKS = 400_000
LONGEST_CACHED_CHUNK = 48


def tokenizer_path(name: str) -> str:
    """Location of vocabulary file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _slices(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    data, width = ids.tobytes(), ids.itemsize
    return [data[a:b] for a, b in zip((starts * width).tolist(), (ends * width).tolist(), strict=True)]


class WordTokenizer:
    """Ids of a word-end BPE vocabulary (a ``tokenizers`` JSON file), as unsigned 32-bit bytes.

    The vocabulary's own normalisation lower-cases and drops blanks.  Text that
    spells a special token is ordinary text.  Chunks of common letters go through a
    faster BPE over the same vocabulary, in which a zero byte stands for the end of
    a word; all others go through ``tokenizers`` itself.  The ids are the same.
    """

    # Chunks that normalisation leaves alone but for their case.
    PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]*").fullmatch
    # The vocabulary's split rule, for such chunks in lower case.
    PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9 ]+")

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        byte_of = {chr(letter): byte for byte, letter in _byte_letters().items()}
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            letters = token.removesuffix("</w>")
            ranks[bytes(map(byte_of.__getitem__, letters)) + b"\0" * (letters != token)] = rank
        self.words = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.gap = ranks[b"\0"]

    def ids(self, text: str | None) -> bytes:
        """Ids of ``text``; chunks not met before are encoded together."""
        chunks = (text or "").replace("\n", " ").split(" ")
        found = list(map(self.known.get, chunks))
        if None in found:
            new = self.encode(list({chunk for chunk, ids in zip(chunks, found, strict=True) if ids is None}))
            found = [new[chunk] if ids is None else ids for chunk, ids in zip(chunks, found, strict=True)]
            if len(self.known) + len(new) > MAX_CACHED_CHUNKS:
                self.known.clear()
            self.known.update(item for item in new.items() if len(item[0]) <= LONGEST_CACHED_CHUNK)
        return b"".join(found)

    def encode(self, chunks: list[str]) -> dict[str, bytes]:
        """The ids of each chunk, as little-endian bytes."""
        plain = [chunk for chunk in chunks if self.PLAIN(chunk)]
        marked = self.PIECE.sub("\\g<0>\0", " ".join(plain).lower()).replace(" ", "\0") + "\0"
        ids = np.array(self.words.encode_ordinary(marked), "<u4")
        ends = np.flatnonzero(ids == self.gap)  # a zero byte alone parts two chunks
        found = dict(zip(plain, _slices(ids, np.append(0, ends[:-1] + 1), ends), strict=True)) if plain else {}
        for chunk in set(chunks) - found.keys():
            found[chunk] = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        return found


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 up."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class ByteTokenizer:
    """Ids of a byte-level BPE rank file; every text can be decoded back exactly.

    Ids are unsigned 16-bit bytes; the first id after the ranks ends a document.
    """

    # The vocabulary's split rule.  Its look-ahead matters only where blanks meet and is slow.
    PLAIN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
    PATTERN = PLAIN + r"(?!\S)|\s+"
    BLANKS_MEET = re.compile(r"\s\s").search

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        if len(ranks) >= 1 << 16:
            raise ValueError("the vocabulary does not fit 16-bit ids")
        self.encoding, self.plain = (
            tiktoken.Encoding("ranks", pat_str=rule, mergeable_ranks=ranks, special_tokens={}) for rule in (self.PATTERN, self.PLAIN)
        )
        self.end_of_text = len(ranks)

    def ids(self, text: str | None) -> bytes:
        text = text or ""
        encoding = self.encoding if self.BLANKS_MEET(text) else self.plain
        return np.array(encoding.encode_ordinary(text), "<u2").tobytes()

    def text(self, ids: bytes) -> str:
        return self.encoding.decode(np.frombuffer(ids, "<u2").tolist())


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """This worker's tokenizer for ``path``; its cache outlives a task."""
    return WordTokenizer(path)


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)
