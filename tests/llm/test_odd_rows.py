"""Every corpus operator and pipeline stage on made-up odd rows.

Nulls in every column, empty and very long texts, repeated rows, ties, an empty table,
and extra columns whose names the operators use themselves.
"""

from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from circulo.llm import mixing, near_duplicates, preferences, quality, secrets, segmentation, token_counts, training_order, warc

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"
PROSE = "The river ran past the old mill and on to the sea, as it did for all of the years that we lived in the town."
LONG = " ".join(f"word{i} of the story" for i in range(60_000))
ROWS = [
    (1, PROSE, "a", "en", len(PROSE)),
    (1, PROSE, "a", "en", len(PROSE)),
    (2, PROSE, "b", "en", len(PROSE)),
    (3, LONG, "a", None, len(LONG)),
    (4, "", "a", "en", 0),
    (5, None, None, None, None),
    (6, " \n\t ", None, "en", 4),
    (None, "A text without an id is still a text, and it is here for the test of it.", "b", "en", None),
    (None, None, None, None, None),
]
CLASHING = ["row", "words", "size", "n", "key", "copies", "component_id", "spans", "slot", "class_id", "repeated"]


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(ROWS, SCHEMA)
    return frame.select("*", *[F.lit("own").alias(name) for name in CLASHING])


PER_ROW = {
    "links": near_duplicates.link_documents,
    "findings": lambda docs: secrets.find_secrets(docs, None),
    "mix": mixing.mix,
    "verdicts": lambda docs: quality.verdicts(docs).select("row.doc_id", "kept"),
    "pieces": segmentation.encode_documents,
    "counts": token_counts.token_counts,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_every_row_has_one_result(docs, name):
    found = Counter(r.doc_id for r in PER_ROW[name](docs).select("doc_id").collect())
    assert found == Counter(row[0] for row in ROWS)
    assert PER_ROW[name](docs.limit(0)).count() == 0


def test_sequences_hold_rows_without_an_id(docs):
    owners = {d for r in training_order.training_order(docs).select("doc_ids").collect() for d in r.doc_ids}
    assert owners == {1, 2, 3, 6, None}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows(spark, docs, name, stage):
    out = stage(spark, docs, "")
    rows = out.collect()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert out.columns == docs.columns and all(r.slot == "own" for r in rows)
    assert stage(spark, docs.limit(0), "").count() == 0


def test_one_row_of_a_group_stays_even_if_rows_repeat_its_id(docs):
    kept = Counter((r.doc_id, r.text) for r in near_duplicates.one_per_group(docs).collect())
    assert kept == Counter((i, text) for i, text, *_ in ROWS[1:] if i != 2)


def test_long_texts_full_of_findings_take_linear_time():
    text = "0123456789abcdef " * 60_000  # made-up keys
    runs = list(secrets._runs(text, secrets.pattern_spans(text)))
    assert len(runs) == 60_000 and all(covered for _, _, covered in runs)


def test_preferences_with_nulls_and_repeats(spark):  # made-up chat turns
    schema = "pair_id long, turn long, role string, text string, said string"
    turns = [(None, None, None, None, None), (1, 0, "user", "hi", "x"), (1, 0, "user", "hi", "x"), (1, 0, "user", "ho", "x")]
    chosen = spark.createDataFrame(turns, schema)
    found = {r.pair_id: r for r in preferences.preference_pairs(chosen, chosen).collect()}
    assert found[None].prompt == "<|unknown|>\n<|end|>\n"
    assert found[1].prompt == "<|user|>\nhi<|end|>\n<|user|>\nho<|end|>\n"
    assert all(r.chosen == r.rejected == "" and not r.chosen_mask for r in found.values())
    assert preferences.preference_pairs(chosen, chosen.limit(0)).count() == 2
    assert preferences.preference_pairs(chosen.limit(0), chosen.limit(0)).count() == 0


def test_page_records_with_nulls_and_repeats(spark):
    http = b"HTTP/1.1 200 OK\r\n\r\n<p>page</p>"
    whole = warc.serialize([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:y>")], http)
    records = spark.createDataFrame([(None, 1), (b"", 1), (b"no record", 1), (whole, 1), (whole, 1)], "record binary, source_id int")
    assert Counter(r.record_type for r in warc.derivatives(records).collect()) == {"metadata": 2, "conversion": 2}
    assert warc.derivatives(records.limit(0)).count() == 0
