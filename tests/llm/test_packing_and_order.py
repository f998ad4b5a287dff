"""Tokenising, packing and training order, against exact round trips."""

import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from newslake.llm.packing import pack_documents, packed_documents, packing_plan
from newslake.llm.tokens import byte_tokenizer, tokenizer_path, word_tokenizer
from newslake.llm.training_order import _shard_writer, feistel_slots, sequences_from, training_shards
from newslake.sources.tables import read_table
from tests.conftest import scale_dir

# Texts made up for these tests.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n  a   b \n\tc\r\n",
    "It's 123 o'clock, ÉTÉ!!",
    "ΑΣ ΣΑΣ İstanbul 你好 ﬁ é",
    "<|endoftext|> is text",
    "x\x1cy\x00z",
    "word " * 9000,
    "same words",
    "same words",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i else None, t, "shard") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string")


def test_chunked_ids_equal_those_of_whole_texts(spark):
    words = word_tokenizer(tokenizer_path("word_bpe_49k.json"))
    ranks = byte_tokenizer(tokenizer_path("byte_bpe_50k.tiktoken"))
    sample = [r.text for r in read_table(spark, scale_dir("sf0.001"), "documents").select("text").collect()]
    for text in [*ODD_TEXTS, *sample]:
        ids = np.frombuffer(words.ids(text), "<u4").tolist()
        assert ids == words.tokenizer.encode(text or "", add_special_tokens=False).ids, text
        assert ranks.text(ranks.ids(text)) == (text or "")


SPREAD = {n: 1 + n % 5 for n in range(1, 4097, 7)}


@pytest.mark.parametrize(
    "histogram, fewest",
    [
        ({}, 0),
        ({4096: 3}, 3),
        ({1: 10_000}, 3),
        ({2049: 7, 2048: 7, 1: 3}, 11),
        ({1365: 3000, 1366: 50}, 1017),
        (SPREAD, -(-sum(length * n for length, n in SPREAD.items()) // 4096)),
    ],
)
def test_plan_covers_the_histogram_with_few_sequences(histogram, fewest):
    plan, used = packing_plan(histogram), {}
    for times, members in plan:
        assert times >= 1 and sum(members) <= 4096
        for length in members:
            used[length] = used.get(length, 0) + times
    assert used == histogram
    assert fewest <= sum(times for times, _ in plan) <= 1.01 * fewest + 1


def check_packing(rows, texts):
    tokenizer = word_tokenizer(tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.ids(text) + b"\x01\0\0\0"
        for piece, at in enumerate(range(0, len(ids), 4 * 4096)):
            cut = ids[at : at + 4 * 4096]
            expected.append((-1 if doc_id is None else doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut)))
    got = [(-1 if r.doc_id is None else r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows]
    assert sorted(got) == sorted(expected)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for members in sequences.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 4096
    return len(sequences), sum(r.length for r in rows)


def test_odd_documents_are_packed_whole(odd_docs):
    path = tokenizer_path("word_bpe_49k.json")
    rows = pack_documents(odd_docs, path).collect()
    check_packing(rows, [(r.doc_id, r.text) for r in odd_docs.collect()])
    assert pack_documents(odd_docs.limit(0), path).count() == 0


def test_sample_corpus_fills_its_sequences(spark):
    docs = read_table(spark, scale_dir("sf0.01"), "documents").collect()
    used, tokens = check_packing(packed_documents(spark, scale_dir("sf0.01")).collect(), [(r.doc_id, r.text) for r in docs])
    assert used <= 1.01 * tokens / 4096 + 1


@pytest.mark.parametrize("total", [1, 2, 3, 1000, 4097])
def test_slots_are_a_keyed_permutation(total):
    slots = feistel_slots(np.arange(total), total, "a")
    assert sorted(slots) == list(range(total))
    if total >= 1000:
        assert (slots != feistel_slots(np.arange(total), total, "b")).mean() > 0.9
        assert abs(np.corrcoef(slots, np.arange(total))[0, 1]) < 0.1


def test_shards_give_back_every_text(odd_docs, tmp_path):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    tokenizer = byte_tokenizer(path)
    shards = training_shards(odd_docs.repartition(3), path, "k", sequence_tokens=16, per_shard=8, folder=f"{tmp_path}/shards").collect()
    total = sum(r.sequences for r in shards)
    assert sorted(r.shard for r in shards) == list(range(-(-total // 8)))
    records = {}
    for r in shards:
        data = Path(r.path).read_bytes()
        assert r.record_bytes == 32 and len(data) == 32 * r.sequences and r.first_slot == 8 * r.shard
        for i in range(r.sequences):
            records[r.first_slot + i] = data[32 * i : 32 * i + 32]
    assert sorted(str(file) for file in (tmp_path / "shards").glob("[!.]*")) == sorted(r.path for r in shards)
    for slot in (0, 13, total - 1, total, total + 100):  # resume anywhere, also in mid-shard
        rest = [ids.tobytes() for ids in sequences_from(f"{tmp_path}/shards", slot, sequence_tokens=16, per_shard=8)]
        assert rest == [records[s] for s in range(slot, total)]
    stream = b"".join(records[s] for s in feistel_slots(np.arange(total), total, "k"))
    ids = np.frombuffer(stream, "<u2")
    texts, at = [], 0
    for end in np.flatnonzero(ids == tokenizer.end_of_text):
        texts.append(tokenizer.text(ids[at:end].tobytes()))
        at = end + 1
    expected = sorted(text or "" for text in ODD_TEXTS)
    assert sorted(texts)[-len([t for t in expected if t]) :] == [t for t in expected if t]
    assert texts.count("") >= expected.count("")
    assert training_shards(odd_docs.limit(0), path, "k").count() == 0


def test_byte_ids_follow_the_split_rule_wherever_blanks_stand():
    tokenizer = byte_tokenizer(tokenizer_path("byte_bpe_50k.tiktoken"))
    for text in ["", " ", "a b", "a  b", "a   b\n\n c", "it's 12\tmore ", "x\u00a0 y", "line\nline \n"]:
        assert np.frombuffer(tokenizer.ids(text), "<u2").tolist() == tokenizer.encoding.encode_ordinary(text)
        assert tokenizer.text(tokenizer.ids(text)) == text


def test_a_repeated_task_leaves_one_whole_shard(tmp_path):
    write = _shard_writer(f"file:{tmp_path}", record_bytes=4, per_shard=2)
    batch = pd.DataFrame({"slot": [2, 3, 4], "ids": [pa.compress(ids, "zstd", asbytes=True) for ids in (b"aaaa", b"bbbb", b"cccc")]})
    first = write(iter([batch]))
    next(first)  # a task that is lost after its first shard
    rows = [row for frame in write(iter([batch])) for row in frame.itertuples(index=False)]
    assert [(r.shard, r.first_slot, r.sequences) for r in rows] == [(1, 2, 2), (2, 4, 1)]
    held = {file.name: file.read_bytes() for file in tmp_path.iterdir()}
    assert held == {"shard-000000001.bin": b"aaaabbbb", "shard-000000002.bin": b"cccc"}
