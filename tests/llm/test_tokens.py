"""Token files and prefix counts against the tokenizer itself."""

import random
import weakref
import zlib

import numpy as np
import pytest

from pyspark.sql import functions as F

from churnlens.llm import quality, token_counts, token_files, units

PARTS = ["a", "b", " ", "  ", "\n", "\t", "'s", "'ll", "'re", "'", "1", "²", "é", "　", "\x1c", "<|endoftext|>",
         "<|", "!", "_", "ſ", "日本", "́", "\x85", "\xa0", "the", "thing", "-----", "😀"]


@pytest.fixture(scope="module")
def definition():
    return units.tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(1500)]


def ids_of(definition, texts):
    return [e.ids for e in units.load(definition).encode_batch(texts, add_special_tokens=False)]


def test_units_encode_like_the_whole_text(definition, texts):
    packed = units.UnitEncoder(definition).encode(texts)
    assert [np.frombuffer(p, "<u2").tolist() for p in packed] == ids_of(definition, texts)


def test_a_word_is_learnt_once_whatever_mark_follows(definition):
    encoder = units.UnitEncoder(definition)
    texts = ["a word, a word. (a word) a wörd! 1.5 a word<|endoftext|>! a word--- word's", "a word; word?! word—. word"]
    assert [np.frombuffer(p, "<u2").tolist() for p in encoder.encode(texts)] == ids_of(definition, texts)
    assert {u for u in encoder.known if u.startswith(" word")} == {" word", " word<|endoftext|>!", " word—."}


def test_results_do_not_depend_on_what_is_remembered(definition, texts, monkeypatch):
    monkeypatch.setattr(units, "CAPACITY", 3)
    packed = units.UnitEncoder(definition).encode(texts[:200])
    assert [np.frombuffer(p, "<u2").tolist() for p in packed] == ids_of(definition, texts[:200])


def test_count_at_every_prefix(definition, texts):
    counter = token_counts.PrefixCounter(definition)
    for text in filter(None, texts[:400]):
        changes = counter.changes(text)
        wanted = [len(ids) for ids in ids_of(definition, [text[:i] for i in range(1, len(text) + 1)])]
        assert token_counts.counts_at_prefixes(changes).tolist() == wanted, text
        assert token_counts.longest_within(changes, 3) == max([i for i, n in enumerate(wanted, 1) if n <= 3], default=0)


def test_a_word_is_counted_once_whatever_mark_follows(definition):
    counter = token_counts.PrefixCounter(definition)
    sought, piece = [], counter.piece
    counter.piece = lambda p: sought.append(p) or piece(p)
    text = "a wörding, a wörding. a wörding's wörding?! a wörding a wörding1 a wörding<|endoftext|>, wördinǵ"
    wanted = [len(ids) for ids in ids_of(definition, [text[:i] for i in range(1, len(text) + 1)])]
    assert token_counts.counts_at_prefixes(counter.changes(text[:50])).tolist() == wanted[:50]
    assert sought.count("ĠwÃ¶rding") == 1
    assert token_counts.counts_at_prefixes(counter.changes(text)).tolist() == wanted


def test_counts_of_odd_rows(spark, definition, odd, empty):
    counted = token_counts.prefix_counts(spark, F.col("text"), definition)
    rows = odd.select("text", counted.alias("c")).collect()
    assert [r.c.n_tokens for r in rows] == [len(i) for i in ids_of(definition, [r.text or "" for r in rows])]
    for r in rows:
        fits, more = ids_of(definition, [(r.text or "")[:r.c.fitting], (r.text or "")[:r.c.fitting + 1]])
        assert len(fits) <= 512 and (len(more) > 512 or r.c.fitting == len(r.text or ""))
    assert empty.select(counted).count() == 0


def test_wavelet_matrix_answers_like_the_sequence():
    rng = np.random.default_rng(6)
    for values in (np.array([7], np.uint16), np.zeros(9, np.uint16), rng.integers(0, 50257, 3000).astype(np.uint16) // 400 * 400):
        built = token_files.WaveletMatrix.build(values)
        matrix = token_files.WaveletMatrix.from_bytes(built.length, built.alphabet, built.zeros, built.to_bytes())
        assert (matrix.values() == values).all()
        places = np.flatnonzero(values == values[0])
        assert matrix.rank(int(values[0])) == len(places)
        for i in range(0, len(values), 97):
            assert matrix.access(i) == values[i]
            assert matrix.rank(int(values[0]), i) == (places < i).sum()
        assert [matrix.select(int(values[0]), k) for k in range(len(places))] == places.tolist()
        assert matrix.rank(65535) == (values == 65535).sum()
        with pytest.raises(IndexError):
            matrix.select(int(values[0]), len(places))


def test_files_give_back_every_document(spark, definition, odd, store):
    token_files.write_shards(odd, f"{store}/tokens", definition, shard_tokens=5000)
    found = token_files.read_documents(spark, f"{store}/tokens").orderBy("start").collect()
    rows = odd.orderBy("doc_id", F.xxhash64("text")).select("doc_id", "text").collect()
    start = 0
    for row, got, ids in zip(rows, found, ids_of(definition, [r.text or "" for r in rows]), strict=True):
        ids = np.array([*ids, 0], "<u4")
        assert (got.doc_id, got.start, got.n_tokens, got.ids_crc32) == (row.doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    word = ids_of(definition, ["word"])[0][0]
    assert token_files.count_token(spark, f"{store}/tokens", word).agg(F.sum("occurrences")).first()[0] == 3


def test_no_documents_no_tokens(spark, definition, empty, store):
    token_files.write_shards(empty, f"{store}/none", definition)
    assert token_files.read_documents(spark, f"{store}/none").count() == 0


def test_a_process_remembers_one_model_at_a_time():
    encoder = units.encoder(units.tokenizer_file("byte_bpe_50k.json"))
    assert units.encoder(units.tokenizer_file("byte_bpe_50k.json")) is encoder
    gone = weakref.ref(encoder)
    del encoder
    model = quality.CompressionClassifier(b"good words " * 50, b"bad letters " * 50, (1.0, 0.0, 0.0))
    first = model.measure("good words")
    assert gone() is None and first[0] > 0 and model.measure("good words") == first
