"""Token alignment against a byte-by-byte version over the vocabulary files themselves."""

import json
import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import newslake.llm.token_alignment as alignment
from newslake.sources.tables import read_table
from tests.conftest import scale_dir

FOLDER = os.environ["TOKENIZER_DIR"]


def vocabularies():
    """Encoders that give (id, bytes) for each token of a text with a blank in front."""
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    a, b = Tokenizer.from_file(path), SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(byte): byte for byte in printable}
    letters |= {chr(256 + i): byte for i, byte in enumerate(sorted(set(range(256)) - set(printable)))}
    with open(path) as file:
        a_bytes = {i: bytes(letters[c] for c in token) for token, i in json.load(file)["model"]["vocab"].items() if i < 50256}

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    return (
        lambda text: [(i, a_bytes[i]) for i in a.encode(" " + text, add_special_tokens=False).ids],
        lambda text: [(i, b_bytes(i)) for i in b.encode(text)],
    )


def brute(rows):
    encode_a, encode_b = vocabularies()
    groups = []
    for _, text in rows:
        a, b = (encode_a(text), encode_b(text)) if text else ([], [])
        if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            groups.append([])
            continue
        own, at_a, at_b, left, right = [], 0, 0, [], []
        while a or b:
            side = a if at_a <= at_b else b
            i, token = side.pop(0)
            if side is a:
                at_a, left = at_a + len(token), [*left, i]
            else:
                at_b, right = at_b + len(token), [*right, i]
            if at_a == at_b:
                own.append((left, right))
                left, right = [], []
        groups.append(own)
    links = [Counter((x, y) for left, right in own for x in left for y in right) for own in groups]
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    found = []
    for (doc_id, _), own, linked in zip(rows, groups, links, strict=True):
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in own)
        found.append(
            (
                doc_id,
                sum(len(left) for left, _ in own),
                sum(len(right) for _, right in own),
                len(own),
                sum(linked.values()),
                sum(n for (x, y), n in linked.items() if counts[x, y] == best[x]),
                sum(n * counts[pair] for pair, n in linked.items()),
                sha256(written.encode()).hexdigest() if own else "",
            )
        )
    return found


def found(df):
    return [tuple(r)[:8] for r in df.collect()]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_products_and_transposes_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(alignment, "PRODUCT_ENTRIES", 40)
    rng = np.random.default_rng(2)
    left, right = rng.random((30, 20)) < 0.2, rng.random((25, 20)) < 0.2

    def rows(dense):
        return alignment.Rows(np.append(0, np.cumsum(dense.sum(axis=1))), np.nonzero(dense)[1])

    parts = list(alignment.row_products(rows(left), alignment.transposed(rows(right), 20)))
    assert len(parts) > 3
    expected = np.nonzero(left.astype(int) @ right.T.astype(int))
    assert np.array_equal(np.concatenate(parts, axis=1), np.stack(expected))


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_CHARACTERS", 60)
    # Invented texts: special marks, scripts, blanks and long runs without a common end.
    texts = [None, "", " ", "plain words", "plain words", "<|endoftext|> <s>", "▁ mark", "नमस्ते \U0001f389\U0001f389", "a  b\n\n\tc ", "1234567890" * 20, "x" * 5000 + " =====---- \x00\xa0﻿"]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int")
    paths = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    assert in_order(found(alignment.align_tokenizers(df, *paths))) == in_order(brute(rows))
    assert alignment.align_tokenizers(df.limit(0), *paths).count() == 0
    assert alignment.align_tokenizers(df.where("text = ''"), *paths).first().n_links == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_documents(spark, scale):
    rows = [(r.doc_id, r.text) for r in read_table(spark, scale_dir(scale), "documents").collect()]
    assert in_order(found(alignment.document_token_alignment(spark, scale_dir(scale)))) == in_order(brute(rows))
