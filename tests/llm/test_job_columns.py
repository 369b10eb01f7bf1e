"""Columns of the jobs over a small folder of tables, against plain computations per document."""

import hashlib
import os
import random
import re
import tempfile
import zlib

import pytest
from tokenizers import Tokenizer

from churnlens.llm import jobs
from tests.llm.conftest import ODD

# Invented credentials, none of them real.
SECRETS = ['PassWord = "hunter22"', "api_key:0a1b2c3d4e5f60718293a4b5c6d7e8f9", "AKIA" + "Q7" * 9, "token = short",
           "secret='abc/def+12=='", "f" * 30, "passwd=a passwd=longer.value", "AKIA" + "Z" * 10, 'db_pass = "CorrectHorseBattery"']


@pytest.fixture(scope="module")
def tables(documents, spark):
    """A folder with invented prose, credentials and odd rows; ids do not repeat."""
    rng = random.Random(21)
    words = "the of and with thing over light water house green".split()
    texts = {i: " ".join([*rng.choices(words, k=rng.randint(5, 700)), *rng.sample(SECRETS, i % 3), *rng.choices(words, k=5)])
             for i in range(100, 220)}
    texts |= {i: t for i, t in ODD if i is not None}
    folder = tempfile.mkdtemp(prefix="churnlens-jobs-")
    documents(list(texts.items())).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, i % 2) for i in range(100, 220)], "doc_id long, quality int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    return folder, texts


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def test_secret_columns(spark, tables):
    folder, texts = tables
    patterns = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
                "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    rows = jobs.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = {kind: [m.span() for m in re.finditer(p, texts[row.doc_id] or "") if len(m[group]) >= least]
                 for kind, (p, group, least) in patterns.items()}
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(len, found.values()))
        listed = sorted((a, n, f"{kind}:{a}:{b}") for n, (kind, spans) in enumerate(found.items()) for a, b in spans)
        fixed = ",".join(text for *_, text in listed)
        assert row.base_sha256 == hashlib.sha256(fixed.encode()).hexdigest()
        assert ",".join(s for s in row.spans.split(",") if not s.startswith("model")) == fixed
    assert sum(row.n_assign for row in rows) > 50


def test_held_out_documents_and_scores(spark, tables):
    folder, texts = tables
    scored = jobs.text_quality(spark, folder).collect()
    assert sorted(r.doc_id for r in scored) == sorted(texts)
    assert all(r.held_out == (remainder(r.doc_id, 5) == 0) and 0 <= r.score <= 1 for r in scored)
    assert all(r.predicted == int(r.score >= 0.3) for r in scored)


def test_token_columns(spark, tables):
    folder, texts = tables
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    rows = jobs.token_totals(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        count = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 512)
    assert {r.over_limit for r in rows} == {True, False}
