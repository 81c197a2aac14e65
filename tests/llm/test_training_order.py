import os

import numpy as np
import pyarrow as pa
import pytest

from circulo.llm import training_order

TEXTS = ["It's 3 o'clock.\n\nNow  go", " lead", "tail  ", "a  b　c   d", "é è\tx\r\n", "", None, "don't " * 400, "the same", "the same"]


def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], training_order.RANKS), "rb") as file:
        ranks = file.read()
    return ranks, training_order._encoding(ranks)[0]


def test_tokens_equal_encoding_each_text_alone():
    ranks, whole = encoding()
    tokens, begins = training_order.tokenize(pa.array(TEXTS), ranks)
    for text, begin, end in zip(TEXTS, begins[:-1], begins[1:], strict=True):
        assert tokens[begin:end].tolist() == whole.encode_ordinary(text or "")


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_slots_are_a_keyed_permutation(n):
    slots = training_order.permute(np.arange(n), n, key=7)
    assert sorted(slots) == list(range(n))
    assert n < 1000 or (slots != training_order.permute(np.arange(n), n, key=8)).any()


def test_shards_hold_the_whole_corpus_and_can_be_read_from_any_slot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training_order, "SHARD_ROWS", 8)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    ordered = training_order.training_order(docs, key=1, length=32)
    rows = {r.slot: r for r in ordered.collect()}
    assert sorted(rows) == list(range(len(rows))) and {r.shard for r in rows.values()} == {s // 8 for s in rows}
    ranks, whole = encoding()
    expected = sum(len(whole.encode_ordinary(t)) + 1 for t in TEXTS if t)
    assert sum(r.n_tokens for r in rows.values()) == expected
    training_order.write_shards(ordered, str(tmp_path / "shards"))
    (file,) = (tmp_path / "shards" / "shard=0").glob("part-*")
    records = training_order.read_records(file.read_bytes(), 32, start=3)
    assert [r.tobytes() for r in records] == [rows[s].tokens for s in range(3, 8)]


def test_empty_table(spark):
    assert training_order.training_order(spark.createDataFrame([], "doc_id long, text string")).count() == 0
