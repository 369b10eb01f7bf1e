"""Learned operators: held-out accuracy on separable invented text, and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from churnlens.llm import language, quality, samples, secret_scan

WORDS = {"en": "the of and with thing over light water house green".split(),
         "de": "der und nicht schön über straße haus wasser grün licht".split(),
         "es": "el de y con cosa sobre luz agua casa verde niño".split()}


def prose(rng, lang="en", count=60):
    return " ".join(rng.choices(WORDS[lang], k=count))


def test_quality_separates_held_out_text(documents, spark, odd, empty):
    rng = random.Random(1)
    rows = [(i, prose(rng) if i % 2 else "%%% ".join(rng.choices("ab cd ef gh ij".split(), k=60))) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, label int")
    docs = documents(rows)
    model = quality.fit(docs, labels)
    scored = docs.where("doc_id >= 300").select("doc_id", quality.score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == bool(r.doc_id % 2) for r in scored]) > 0.97
    assert all(0 <= r.s <= 1 for r in odd.select(quality.score(F.col("text"), model).alias("s")).collect())
    assert empty.select(quality.score(F.col("text"), model)).count() == 0
    one_label = quality.fit(docs, labels.where("label = 1"))
    assert min(one_label.probabilities(["a", None])) > 0.9


def test_language_of_held_out_text(documents, odd, empty):
    rng = random.Random(2)
    names = list(WORDS)
    docs = documents([(i, prose(rng, names[i % 3])) for i in range(300)],
                     lang=F.element_at(F.array(*map(F.lit, names)), (F.col("doc_id") % 3 + 1).cast("int")))
    model = language.fit(docs.where("doc_id < 200"), steps=150)
    found = docs.where("doc_id >= 200").select("lang", language.predict(F.col("text"), model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) > 0.97
    by_id = {r.doc_id: r.p for r in odd.select("doc_id", language.predict(F.col("text"), model).alias("p")).collect()}
    assert all(by_id[i].lang_pred == "und" and by_id[i].score == 0 for i in (1, 2, 3, 6))
    assert by_id[8].lang_pred in names and 0 < by_id[8].score <= 1
    untrained = language.fit(empty)
    assert odd.select(language.predict(F.col("text"), untrained).alias("p")).where("p.lang_pred <> 'und'").count() == 0


def test_rare_languages_are_learnt(documents):
    rng = random.Random(6)
    docs = documents([(i, prose(rng, "de" if i % 100 == 7 else "en")) for i in range(1000)],
                     lang=F.when(F.col("doc_id") % 100 == 7, "de").otherwise("en"))
    model = language.fit(docs, sample_rows=8, steps=60)
    assert model.languages == ("de", "en")
    assert model.document_probabilities([prose(rng, "de")])[0].argmax() == 0
    drawn = samples.sample_each(docs.unionByName(docs), "lang", 8).collect()
    assert sorted(r.lang for r in drawn) == ["de"] * 8 + ["en"] * 8 and len({r.doc_id for r in drawn}) == 16


def test_pieces_come_from_the_whole_text(documents):
    docs = documents([(i, "".join(chr(97 + n // 10) for n in range(200))) for i in range(300)] + [(300, "short"), (301, None)])
    found = [r.p for r in docs.orderBy("doc_id").select(samples.piece(F.col("text"), 10).alias("p")).collect()]
    assert found[300:] == ["short", None] and all(len(p) == 10 for p in found[:300])
    assert len({p[0] for p in found[:300]}) >= 19


def test_gradient_of_the_network():
    rng = np.random.default_rng(0)
    model = language.train(["ab", "cd"], ["a", "b"], hidden=3, steps=1)
    params = {k: v.astype(float) for k, v in model.params.items()}
    windows, labels = rng.integers(0, 4, (3, language.WINDOW)), np.array([0, 1, 0])
    _, grad = language._gradients(params, windows, labels)
    for name, values in params.items():
        at = tuple(rng.integers(0, min(4, s)) for s in values.shape)
        sides = []
        for step in (1e-3, -2e-3):
            values[at] += step
            sides.append(language._gradients(params, windows, labels)[0])
        values[at] += 1e-3
        assert abs(grad[name][at] - (sides[0] - sides[1]) / 2e-3) < 1e-3


def test_every_byte_lies_in_one_window():
    model = language.train(["abc def"] * 4, ["a", "b"] * 2, steps=2)
    text = "abcd " * 100
    windows = np.frombuffer(text.encode(), np.uint8).astype(np.int16)
    padded = np.append(windows, [language.PAD] * (-len(windows) % language.WINDOW)).reshape(-1, language.WINDOW)
    prob = model.position_probabilities(padded).transpose(1, 0, 2).reshape(-1, 2)[:len(windows)]
    assert np.allclose(model.document_probabilities([text])[0], prob.mean(axis=0), atol=1e-5)


# Invented credentials, none of them real.
SECRET = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"


def test_patterns_and_their_edges():
    assert secret_scan.pattern_spans('x PassWord = "hunter22" y') == [("assign", 2, 22)]
    assert secret_scan.pattern_spans("token: abc12") == []
    assert secret_scan.pattern_spans("AKIA" + "Q1" * 8) == [("access", 0, 20)]
    assert secret_scan.pattern_spans("AKIA" + "Q" * 15) == []
    assert [s[0] for s in secret_scan.pattern_spans(f"api_key={SECRET}")] == ["assign", "hex"]
    assert secret_scan.pattern_spans(None) == secret_scan.pattern_spans("") == []


def test_viterbi_equals_trying_all_tags():
    rng = np.random.default_rng(3)
    moves = rng.normal(size=(3, 3))
    moves[2, 1] = -1e4
    model = secret_scan.SecretTagger(rng.normal(size=(secret_scan.FEATURES, 3)), moves)
    features = [[int(x)] for x in rng.integers(0, 99, 5)]
    scores = model.scores(features)

    def total(tags):
        path = [secret_scan.OUTSIDE, *tags]
        return sum(moves[a, b] for a, b in zip(path, path[1:])) + sum(scores[i, t] for i, t in enumerate(tags))

    best = max(np.ndindex(*[3] * 5), key=total)
    assert model.tags(features) == list(best)


def test_tag_probabilities_equal_sums_over_all_tags():
    rng = np.random.default_rng(5)
    moves, scores = rng.normal(size=(3, 3)), rng.normal(size=(4, 3))
    single, pairs, total = np.zeros((4, 3)), np.zeros((3, 3)), 0.0
    for tags in np.ndindex(*[3] * 4):
        path = [secret_scan.OUTSIDE, *tags]
        weight = np.exp(sum(moves[a, b] for a, b in zip(path, path[1:])) + sum(scores[i, t] for i, t in enumerate(tags)))
        total += weight
        single[range(4), tags] += weight
        for a, b in zip(tags, tags[1:]):
            pairs[a, b] += weight
    found = secret_scan._expected(scores, moves)
    assert np.allclose(found[0], single / total) and np.allclose(found[1], pairs / total)


def test_model_finds_secrets_under_other_names(documents, odd, empty):
    rng = random.Random(4)

    def text(i):
        value = "".join(rng.choices("0123456789abcdef", k=40))
        return f'{prose(rng)} token = "{value}" {prose(rng)}' if i % 2 else f"{prose(rng)} {rng.randrange(10**11, 10**12)} {prose(rng)}"

    model = secret_scan.fit(documents([(i, text(i)) for i in range(300)]))
    hidden = f'some credential = "{SECRET.upper()}" here'  # no pattern knows the name or the capitals
    assert [s[0] for s in secret_scan.all_spans(hidden, model)] == ["model"]
    assert secret_scan.all_spans("call 555123456789 now", model) == []
    for made_up, value in (('db_pass = "CorrectHorseBattery"', "CorrectHorseBattery"),
                           ("signing key: QwErTyUiOpAsDfGh", "QwErTyUiOpAsDfGh"), ("pwd: hunter2", "hunter2")):
        assert [made_up[a:b] for _, a, b in secret_scan.all_spans(made_up, model)] == [value]
    assert secret_scan.all_spans("the password is on the table near the door", model) == []
    rows = odd.select(F.size(secret_scan.find_secrets(F.col("text"), model)).alias("n")).collect()
    assert len(rows) == 11 and all(r.n >= 0 for r in rows)
    assert secret_scan.fit(empty).tags([[1]]) is not None
