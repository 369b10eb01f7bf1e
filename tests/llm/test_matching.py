"""Fingerprints, benchmark copies, licences and near-duplicates against brute force."""

import hashlib
import random
import time
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import components, decontaminate, edits, fuzzy_hash, licences, near_dup, rare_shingles


def table_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def prose(rng, count=80):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(count))


def test_bit_parallel_distance():
    rng = random.Random(7)
    for _ in range(400):
        a, b = ("".join(rng.choices("abc", k=rng.randrange(n))) for n in (12, 15))
        assert edits.distance(a, b) == table_distance(a, b)
        if a:
            assert edits.search(a, b) == min((table_distance(a, b[i:j]), j) for j in range(len(b) + 1) for i in range(j + 1))


def test_fingerprints_follow_descending_ids(documents, odd, empty):
    rng = random.Random(8)
    texts = {i: prose(rng, rng.randint(1, 400)) for i in rng.sample(range(10000), 150)}
    found = {r.doc_id: r for r in fuzzy_hash.fingerprint_edits(documents(list(texts.items()))).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(found) == sorted(texts)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, half = texts[doc_id], len(texts[doc_id]) // 2
        edited = text[:len(text) - half] + texts[following][:half]
        row = found[doc_id]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint, row.edited_fingerprint) == (fuzzy_hash.fingerprint(text), fuzzy_hash.fingerprint(edited))
    assert sum(r.near_edited > r.near_next for r in found.values()) > 130
    rows = fuzzy_hash.fingerprint_edits(odd).collect()
    assert len(rows) == 11 and {r.fingerprint for r in rows if r.doc_id in (1, 2)} == {"3::"}
    assert fuzzy_hash.fingerprint_edits(empty).count() == 0
    alone = fuzzy_hash.fingerprint_edits(documents([(1, "only one text here")])).first()
    assert alone.near_next == 1.0


def test_benchmark_items_with_edits(documents, spark, odd, empty, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 900)  # several blocks
    rng = random.Random(9)
    items = [(i, prose(rng, 30)) for i in range(12)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, "too short")], "item_id long, text string")

    def edited(text, count):
        for _ in range(count):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice("xyz") + text[at + rng.randrange(2):]
        return text

    within = [(i, f"{prose(rng)} {edited(text, i % 12).upper()} {prose(rng)}") for i, text in items]
    docs = documents(within + [(100 + i, prose(rng)) for i in range(20)])
    found = decontaminate.find_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}
    assert all(r.distance <= r.doc_id % 12 for r in found)
    held = dict(within)
    assert all(edits.distance(items[r.item_id][1], held[r.doc_id][r.start:r.end].lower()) == r.distance for r in found)
    clean = docs.where(decontaminate.is_clean(F.col("text"), benchmark))
    assert {r.doc_id for r in clean.collect()} == set(range(100, 120))
    short = documents([(1, "This is TOO short, he said"), (2, "too shortly"), (3, "tattoo short"), (4, "x too short")])
    assert sorted((r.doc_id, r.item_id, r.start, r.end) for r in decontaminate.find_items(short, benchmark).collect()) == [
        (1, 99, 8, 17), (4, 99, 2, 11)]
    assert decontaminate.find_items(odd, benchmark).count() == 0
    assert decontaminate.find_items(docs, benchmark.limit(0)).count() == decontaminate.find_items(empty, benchmark).count() == 0


def test_licences_like_brute_force(documents, odd, empty):
    rng = random.Random(10)
    notices = [(name, t) for name, texts in sorted(licences.TEMPLATES.items()) for t in texts]
    alone = [t for _, t in notices]
    texts = list(alone)
    for text in alone:
        words = text.split()
        texts += [f"{prose(rng)}\n{text}", " ".join(words[:-1]), " ".join(words[len(words) // 2:]),
                  f"{prose(rng)}\n\n{text}\n\n{rng.choice(alone)}"]
    known = [(n, set(licences.template_bigrams(t))) for n, t in notices]
    found = {r.doc_id: {m.licence: m.score for m in r.licences} for r in licences.find_licences(documents(list(enumerate(texts)))).collect()}
    assert [list(found[i]) for i in range(len(alone))] == [[name] for name, _ in notices]

    def dice(passage, wanted):
        return 2 * len(passage & wanted) / (len(passage) + len(wanted))

    for i, text in enumerate(texts):
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        best = {}
        for name, wanted in known:
            passages = [(dice(set(pairs[a:b + 1]), wanted), a, b) for a in range(len(pairs)) if pairs[a] in wanted
                        for b in range(a, min(len(pairs), a + int(1.5 * len(wanted) + 1e-9))) if pairs[b] in wanted]
            score, a, b = max(passages, default=(0, 0, 0))
            rivals = [(-dice(set(pairs[a:b + 1]), other), n) for n, other in known if n != name]
            if score >= licences.THRESHOLD and (-score, name) < min(rivals):
                best[name] = max(score, best.get(name, 0))
        assert found[i] == pytest.approx(best)
    assert licences.find_licences(odd).where("size(licences) > 0").count() == 0
    assert licences.find_licences(odd).count() == 11 and licences.find_licences(empty).count() == 0


def test_licences_inside_running_text(documents):
    comment = "A tool for charts and tables.\nIt is licensed under the Apache\nLicense, Version 2.0. Have fun with it,\nand write to us."
    docs = documents([(1, "Project Foo is released under the MIT License."), (2, comment)])
    found = {r.doc_id: [(m.licence, m.score) for m in r.licences] for r in licences.find_licences(docs).collect()}
    assert found == {1: [("MIT", 1.0)], 2: [("Apache-2.0", 1.0)]}


def test_components(spark):
    rng = random.Random(11)
    links = [(a, a + 1) for a in range(100, 140)] + [(7, b) for b in range(8, 40)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: root(x) for x in parent}


def test_near_duplicates_like_brute_force(documents):
    rng = random.Random(12)
    texts = []
    for group in range(12):
        words = prose(rng, 150).split()
        for _ in range(40 if group == 0 else 3):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += [prose(rng, 100) for _ in range(60)] + texts[:5]
    docs = documents(list(enumerate(texts)))
    weigh = near_dup.ShingleWeights(near_dup.common_shingles(docs))
    bags = [weigh(t) for t in texts]
    found = {r.doc_id: r.class_id for r in near_dup.near_duplicates(docs).collect()}
    linked = [(a, b) for a, b in combinations(range(len(texts)), 2) if near_dup.similarity(bags[a], bags[b]) >= near_dup.THRESHOLD]
    assert len(linked) > 300
    assert sum(found[a] == found[b] for a, b in linked) >= 0.99 * len(linked)
    assert all(found[i] == i for i in range(73, 133))  # texts of their own
    assert all(found[i] <= i for i in found)


def test_near_duplicates_around_an_absent_original(documents, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK", 20)
    rng = random.Random(13)

    def edited(words, edits):
        at = set(rng.sample(range(len(words)), edits))
        return [f"new{rng.randrange(10**6)}" if i in at else w for i, w in enumerate(words)]

    original = [f"word{rng.randrange(10**6)}" for _ in range(400)]
    texts = []
    for _ in range(150):
        version = edited(original, 4)  # too far from the other versions
        texts += [" ".join(version), " ".join(edited(version, 5))]
    docs = documents(list(enumerate(texts)))
    weigh = near_dup.ShingleWeights(near_dup.common_shingles(docs))
    bags = [weigh(t) for t in texts]
    linked = [(a, b) for a, b in combinations(range(len(texts)), 2) if near_dup.similarity(bags[a], bags[b]) >= near_dup.THRESHOLD]
    found = {r.doc_id: r.class_id for r in near_dup.near_duplicates(docs).collect()}
    assert len(linked) > 100 and len(set(found.values())) > 100
    assert sum(found[a] == found[b] for a, b in linked) >= 0.99 * len(linked)


def test_texts_with_a_common_passage_cost_no_pairs(documents, monkeypatch):
    rng = random.Random(16)
    passage = prose(rng, 340)
    texts = [f"{passage} {prose(rng, 60)}" for _ in range(400)]
    texts += [f"{t} more" for t in texts[:10]]
    met = []
    monkeypatch.setattr(near_dup, "by_rarest", lambda *given: met.append(given[0].count()) or rare_shingles.by_rarest(*given))
    monkeypatch.setattr(near_dup, "links_between_groups", lambda *given: pytest.fail("compares all pairs"))
    found = {r.doc_id: r.class_id for r in near_dup.near_duplicates(documents(list(enumerate(texts)))).collect()}
    assert met[0] > 100  # texts that share large buckets
    assert found == {i: i % 400 for i in range(410)}


def test_sets_at_the_threshold_share_a_rarest_shingle():
    rng = np.random.default_rng(17)
    universe = np.unique(rng.integers(0, 1 << 63, 300, dtype=np.uint64) * np.uint64(2))
    sets = []
    for _ in range(30):
        base = rng.choice(len(universe), 60, replace=False)
        for _ in range(6):
            kept = np.unique(np.concatenate([base[rng.random(60) > 0.07], rng.integers(0, len(universe), 3)]))
            sets.append((universe[kept], rng.choice([1.0, 1.7, 2.0], len(universe))[kept] if rng.random() < 0.3 else np.ones(len(kept))))
    held = np.zeros(rare_shingles.CELLS, np.int64)
    for found, _ in sets:
        held[np.unique(rare_shingles.cells(found))] += 1
    first = [set(rare_shingles.rarest(*s, held, 0.8).tolist()) for s in sets]
    near = [(a, b) for a, b in combinations(range(len(sets)), 2) if near_dup.similarity(sets[a], sets[b]) >= 0.8]
    assert len(near) > 30
    assert all(first[a] & first[b] for a, b in near)
    assert np.mean([len(f) for f in first]) < 20


def test_common_shingles_are_counted_exactly(documents):
    rng = random.Random(15)
    phrases = [prose(rng, 5) for _ in range(60)]
    # Phrases in about 0.3% to 3% of the texts.
    texts = [". ".join([prose(rng, 12), *(p for i, p in enumerate(phrases) if rng.random() < 0.0005 * (i + 5))]) for _ in range(1500)]
    docs = documents(list(enumerate(texts)))
    counts = {}
    for text in texts:
        for shingle in np.unique(near_dup.shingle_hashes(text)).view(np.int64).tolist():
            counts[shingle] = counts.get(shingle, 0) + 1
    expected = {s: n / 1500 for s, n in counts.items() if n >= 15}
    assert len(expected) > 10
    for parts in (1, 40):
        assert near_dup.common_shingles(docs.repartition(parts)) == expected


def test_overlaps_of_weighted_sets():
    rng = np.random.default_rng(14)
    bags = []
    for _ in range(9):
        found = np.unique(rng.integers(0, 60, rng.integers(1, 50))).astype(np.uint64)
        bags.append((found, rng.choice([0.5, 1.0, 1.7, 2.0], len(found))))
    plain = [dict(zip(*(x.tolist() for x in b))) for b in bags]
    expected = [[sum(min(w, b.get(s, 0)) for s, w in a.items()) for b in plain[4:]] for a in plain[:4]]
    assert near_dup.overlaps(bags, 4) == pytest.approx(np.array(expected), abs=1e-4)


def test_near_duplicates_of_odd_rows(odd, empty):
    found = near_dup.near_duplicates(odd).collect()
    assert len(found) == 11
    classes = {r.doc_id: r.class_id for r in found}
    assert classes == {None: None, 1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9}
    assert near_dup.near_duplicates(empty).count() == 0


def test_near_duplicates_free_the_shuffles_of_their_steps(spark, documents):
    def shuffles():
        return {f.name.split("_")[1] for top in disk.localDirs() for f in Path(top.getPath()).rglob("shuffle_*")}

    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    docs = documents([(i, f"these words of an invented text number {i // 2} are here {i // 2} twice") for i in range(40)])
    before = shuffles()
    near_dup.near_duplicates(docs)
    until = time.monotonic() + 5  # files are deleted in the background
    while len(shuffles() - before) > 3 and time.monotonic() < until:
        time.sleep(0.2)
    # A shuffle that adaptive execution no longer needed may end after its action, and stay.
    assert len(shuffles() - before) <= 3
