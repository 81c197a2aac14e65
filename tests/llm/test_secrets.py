"""The secret network on made-up texts and made-up credentials."""

import random
import string
import tracemalloc
from dataclasses import replace

import numpy as np

from circulo.llm import secrets

KEY = string.ascii_letters + string.digits


def key(rng, length):
    return "".join(rng.choices(KEY, k=length))


def word(rng, length):
    return "".join(rng.choice("aeiou" if i % 2 else "bdlmnrst") for i in range(length))


def test_rare_secrets_are_all_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(secrets, "GROUP_RUNS", 4000)
    rng = random.Random(1)
    texts = [f"{word(rng, 18)} and {word(rng, 20)}" for _ in range(4000)]
    texts[::100] = [f'token = "{key(rng, 24)}"' for _ in texts[::100]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.secret for r in secrets.pattern_findings(docs).collect()]
    assert (found.count(True), found.count(False)) == (40, 2 * (4000 - 40))
    assert secrets.train_on(secrets.pattern_findings(docs)) is not None


def trained(spark, rng):
    texts = [f"{word(rng, 16)} and/or {word(rng, 20)} in files/{'/'.join(word(rng, 9) for _ in range(6))}" for _ in range(600)]
    texts += [f'{word(rng, 5)} token = "{key(rng, rng.randint(12, 40))}"' for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return secrets.train_on(secrets.pattern_findings(docs))


def test_a_key_at_the_end_of_a_long_run_is_found(spark):
    rng = random.Random(2)
    net = replace(trained(spark, rng), threshold=0.5)
    paths = ["files/" + "/".join(word(rng, 9) for _ in range(8)) for _ in range(100)]
    plain = secrets.find_spans([f"see {path} there" for path in paths], net)
    with_key = secrets.find_spans([f"see {path}/{key(rng, 32)} there" for path in paths], net)
    assert sum(map(bool, with_key)) >= 90 and sum(map(bool, plain)) <= 10


def test_threshold_keeps_the_recall_where_secrets_are_rare():
    rng = np.random.default_rng(3)
    labels = np.arange(20_000) < 400
    held_out, fresh = (rng.normal(0, 1, 20_000) + labels for _ in range(2))
    net = secrets.CharacterNetwork.fresh()
    secrets._calibrate(net, held_out, labels)
    assert (net.probabilities(held_out[labels]) >= net.threshold).mean() >= secrets.MIN_RECALL
    assert (net.probabilities(fresh[labels]) >= net.threshold).mean() >= secrets.MIN_RECALL - 0.03


def test_short_passwords_under_unknown_labels_are_found(spark):
    rng = random.Random(4)
    net = trained(spark, rng)
    passwords = [f'pwd: "{key(rng, 12)}" for it' for _ in range(100)]
    words = [f"the {word(rng, 13)} for it" for _ in range(100)]
    assert sum(map(bool, secrets.find_spans(passwords, net))) >= 80
    assert sum(map(bool, secrets.find_spans(words, net))) <= 5


def test_gradients_equal_differences_of_the_loss_and_need_little_memory():
    rng = np.random.default_rng(5)
    codes, labels = rng.integers(0, secrets.SYMBOLS, (128, secrets.WIDTH)).astype(np.uint8), rng.random(128) < 0.3
    net = secrets.CharacterNetwork.fresh(1)
    tracemalloc.start()
    net.gradients(codes, labels, np.ones(128))
    assert tracemalloc.get_traced_memory()[1] < 6_000_000
    tracemalloc.stop()
    net = replace(net, **{name: getattr(net, name).astype(float) for name in secrets.WEIGHTS})

    def loss():
        return np.logaddexp(0, np.where(labels, -1, 1) * net.logits(codes)).mean()

    for name, found in zip(secrets.WEIGHTS, net.gradients(codes, labels, np.ones(128)), strict=True):
        values = getattr(net, name)
        at = tuple(rng.integers(0, n) for n in values.shape)
        losses = []
        for step in (1e-5, -2e-5):
            values[at] += step
            losses.append(loss())
        values[at] += 1e-5
        assert abs((losses[0] - losses[1]) / 2e-5 - found[at]) < 1e-5


def test_assignments_are_only_looked_for_where_their_words_stand(monkeypatch):
    key = "0123456789abcdef"  # made up for the test
    assert secrets.pattern_spans(f"my ToKen: {key}") == [(3, 26, "assign"), (10, 26, "hex")]
    monkeypatch.setattr(secrets, "ASSIGN", None)
    assert secrets.pattern_spans(f"my value: {key}") == [(10, 26, "hex")]
    monkeypatch.setattr(secrets, "HEX", None)
    assert secrets.pattern_spans("password: short") == secrets.pattern_spans("") == []


def test_texts_joined_for_speed_do_not_see_each_other(monkeypatch):
    texts = ["begins/with/a/run", "", "short words only", "in\0the middle_of_one here", "x" * 100, "ends with_another_run"]
    found = [(text, [(*run, False) for run in secrets.run_spans(text)]) for text in texts]
    alone = [secrets._windows(text, *np.array(runs)[:, :2].T)[0] for text, runs in found if runs]
    for most in (1, 60, 100_000):
        monkeypatch.setattr(secrets, "JOINED_CHARS", most)
        rows, codes, _ = zip(*secrets._windows_of_texts(found), strict=True)
        assert np.array_equal(np.concatenate(codes), np.concatenate(alone))
        assert [(i, s, e) for i, s, e, _ in np.concatenate(rows, axis=1).T.tolist()] == [
            (i, s, e) for i, (_, runs) in enumerate(found) for s, e, _ in runs
        ]
