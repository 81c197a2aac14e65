import os

import pyarrow as pa

from circulo.llm import pieces, segmentation
from circulo.llm.pieces import load_model, vocabulary_path
from circulo.llm.token_counts import count_tokens, token_counts

TEXTS = [
    "The cat sat on the mat.",
    "  two  spaces\nand a line\n\n",
    "naïve café ▁ 漢字 \U0001f600",
    "x" * 9000,
    "",
    None,
    " ",
    "The cat sat on the mat.",
]


def every_segmentation(model, text):
    """(score, pieces) of all paths through the lattice, best first."""
    paths = {0: [(0.0, ())]}
    for end, edges in enumerate(model.edges(text)):
        if end:
            paths[end] = [(s + score, (*p, i)) for start, i, score in edges for s, p in paths[start]]
    return sorted(paths[len(text)], key=lambda x: -x[0])


def test_n_best_equals_listing_every_segmentation():
    model = load_model(vocabulary_path())
    for text in (b" then", b" reading", b"\xc3\xa9t\xc3\xa9", b" "):
        best = [score for score, _ in model.n_best(text, 6)]
        assert all(abs(a - b) < 1e-9 for a, (b, _) in zip(best, every_segmentation(model, text), strict=False))


def test_alternatives_of_a_text_are_its_next_best_segmentations():
    model = load_model(vocabulary_path())
    text = "an oak"
    score, pieces, others, _ = segmentation.Segmenter(model, 4).encode(pa.array([text]))
    paths = every_segmentation(model, b" an oak")
    assert abs(score[0].as_py() - paths[0][0]) < 1e-9
    for other, (expected, _) in zip(others[0].as_py(), paths[1:], strict=False):
        ids = pieces[0].as_py()
        for edit in reversed(other["edits"]):
            ids[edit["start"] : edit["end"]] = edit["pieces"]
        assert abs(other["score"] - expected) < 1e-9
        assert any(abs(s - expected) < 1e-9 and list(p) == ids for s, p in paths)


def test_long_runs_without_spaces_have_their_best_segmentation(monkeypatch):
    monkeypatch.setattr(pieces, "BLOCK", 700)
    model = load_model(vocabulary_path())
    for text in ("thereadingofthewholebookisinteresting" * 50, "川の水は静かに流れていた。" * 60):
        whole = (" " + text).encode()
        best = [0.0]
        for into in model.edges(whole)[1:]:
            best.append(max(best[start] + score for start, _, score in into))
        score, found, others, restored = segmentation.Segmenter(model, 3).encode(pa.array([text]))
        assert abs(score[0].as_py() - best[-1]) < 1e-6 and restored[0].as_py()
        assert count_tokens(pa.array([text]), model).tolist() == [len(found[0])]
        monkeypatch.setattr(pieces, "LONG_PRE_TOKEN", 1 << 20)
        short = segmentation.Segmenter(model, 3).encode(pa.array([text]))
        monkeypatch.setattr(pieces, "LONG_PRE_TOKEN", 512)
        assert short[1][0] == found[0] and abs(short[0][0].as_py() - score[0].as_py()) < 1e-6
        pairs = zip(others[0].as_py(), short[2][0].as_py(), strict=True)
        assert all(abs(a["score"] - b["score"]) < 1e-5 for a, b in pairs)


def test_decoding_restores_every_text_and_counts_agree(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = segmentation.encode_documents(docs)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert len(rows) == len(TEXTS) and all(r.restored for r in rows.values())
    decoded = {r.doc_id: r.text for r in segmentation.decode_documents(encoded).collect()}
    assert decoded == {i: text or "" for i, text in enumerate(TEXTS)}
    counts = {r.doc_id: r.n_tokens for r in token_counts(docs).collect()}
    assert counts == {i: len(r.pieces) for i, r in rows.items()}
    assert token_counts(docs.limit(0)).count() == 0


def test_vocabulary_folder_comes_from_the_environment():
    assert vocabulary_path().startswith(os.environ["TOKENIZER_DIR"]) and vocabulary_path("x") == "x"
