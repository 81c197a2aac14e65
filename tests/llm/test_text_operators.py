"""Quality rules, mixing, secrets, preferences and WARC derivatives on small made-up rows."""

import re
from collections import Counter

from circulo.llm import mixing, preferences, quality, secrets, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOOD = "The cat sat on the mat and looked at the rain that fell in the garden."


def test_quality_counts_equal_plain_counting_and_columns_may_clash(spark):
    texts = [GOOD, "a b c d e f a b c d e\na b c d e", "x\nx\n \ny", "", None, "### $$ %% " * 9]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    for r in quality.verdicts(docs).collect():
        words = WORD.findall(r.row.text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
    assert [tuple(r) for r in quality.keep_good(docs).collect()] == [(0, GOOD, "own")]


def test_clean_texts_in_any_script_are_kept_and_word_lists_are_not(spark):
    texts = [
        "Утром река была тихой, и старый рыбак медленно вышел из дома к лодке. Его внук нёс сети, хлеб и тёплый чай. "
        "Они долго плыли вдоль берега, слушали птиц и говорили о том, как раньше здесь стояла большая мельница. "
        "Вечером они вернулись домой с хорошим уловом.",
        "सुबह नदी शांत थी और बूढ़ा मछुआरा धीरे से घर से निकला। उसका पोता जाल और रोटी लेकर साथ चला। वे देर तक किनारे के साथ "
        "नाव चलाते रहे और पक्षियों को सुनते रहे। शाम को वे अच्छी मछलियों के साथ घर लौटे और सबने मिलकर खाना खाया।",
        "Rano rzeka była spokojna i stary rybak powoli wyszedł z domu na brzeg. Jego wnuk niósł sieci, chleb oraz ciepłą "
        "herbatę. Długo płynęli wzdłuż brzegu, słuchali ptaków i rozmawiali o tym, że dawniej stał tutaj wielki młyn. "
        "Wieczorem wrócili do domu z dobrym połowem.",
        " ".join(f"item{i}" for i in range(60)),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.row.doc_id: (r.n_words >= 40, r.kept) for r in quality.verdicts(docs).collect()}
    assert found == {0: (True, True), 1: (True, True), 2: (True, True), 3: (True, False)}


def test_mix_meets_targets_and_agrees_on_reruns(spark):
    rows = [(i, "w " * (1 + i % 9), None if i % 5 == 0 else f"s{i % 3}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mixing.mix(docs).collect()
    assert len(first) == 3000 and sorted(map(str, first)) == sorted(map(str, mixing.mix(docs).collect()))
    taken = Counter()
    for r in first:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r["size"]
    assert all(abs(taken[r.source] - r.target) <= 9 for r in first)


def test_secret_patterns():  # made-up credentials
    text = 'token = "abcdefghijkl" AKIA' + "A" * 14 + " " + "0f" * 8 + " password: short"
    assert [(kind, text[s:e]) for s, e, kind in secrets.pattern_spans(text)] == [
        ("assign", 'token = "abcdefghijkl'),
        ("access", "AKIA" + "A" * 14),
        ("hex", "0f" * 8),
    ]


def test_common_turns_are_the_prompt(spark):  # made-up chat turns
    schema = "pair_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "hello")], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "no")], schema)
    (row,) = preferences.preference_pairs(chosen, rejected).collect()
    assert row.prompt == "<|user|>\nhi<|end|>\n"
    assert [row.chosen[s.start : s.end] for s in row.chosen_mask] == ["hello<|end|>"]
    assert [row.rejected[s.start : s.end] for s in row.rejected_mask] == ["no<|end|>"]


def test_derivatives_refer_to_their_response():
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><p>a &amp; b</p><script>x</script>"
    headers = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:x>"), ("WARC-Payload-Digest", "sha1:1")]
    for source, _, _, _, record in warc.derive(warc.serialize(headers, http)):
        found, block = warc.parse(record)
        assert source == warc.get(found, "WARC-Refers-To") == "<urn:x>" and warc.get(found, "WARC-Payload-Digest") == "sha1:1"
    assert block == b"T\na & b" and warc.derive(None) == []
