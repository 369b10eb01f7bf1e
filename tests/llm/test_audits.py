"""URL rules, the document-term matrix, filter interactions and source differences."""

import os
import random
import re

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnlens.llm import filter_audit, jobs, source_divergence, term_matrix, url_rules
from tests.compare import normalized
from tests.conftest import data_root


def sql_rows(sql, **tables):
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(f"{name}_rows", table)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_rows")
    return normalized(con.sql(sql).fetchall())


def rows_of(df):
    return normalized(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(jobs.check_sql()))
def test_job_equals_sql(spark, job, scale):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip("no such tables next to the scale folders")
    con = duckdb.connect()
    for name in ("documents", "labels", "pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    expected = con.sql(jobs.check_sql()[job])
    result = getattr(jobs, job)(spark, folder)
    assert result.columns == expected.columns
    assert rows_of(result) == normalized(expected.fetchall())


LONG = "/" + "deep/" * 40
URLS = {
    "http://a.example.org/": ("example.org/", "block"),
    "http://a.example.org/en/": ("example.org/en/", "allow"),
    "http://A.EXAMPLE.org/en/1?x=/es/": ("example.org/en/", "allow"),
    "ftp://badexample.org/en/1": ("org/", "allow"),
    "http://org": (None, "allow"),
    "http://example.org?x#y": (None, "allow"),
    "no scheme example.org/": (None, "allow"),
    "": (None, "allow"),
    None: (None, "allow"),
    f"http://x.y.net{LONG}end": (f"net{LONG}", "block"),
    f"http://x.y.net{LONG[:-3]}": (None, "allow"),
    "http://twice.com/": ("twice.com/", "block"),
    "x://net/a://twice.com/": (None, "allow"),
    "http://" + "a." * 3000 + "example.org/en/" + "1" * 5000: ("example.org/en/", "allow"),
}


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([
        ("org", "/", "allow"), ("Example.org", "/", "block"), ("example.org", "/en/", "allow"), ("net", LONG, "block"),
        ("twice.com", "/", "allow"), ("twice.com", "/", "block"), ("", "/", "block")], "host string, path string, verdict string")
    urls = [*URLS, None, "http://twice.com/"]
    pages = spark.createDataFrame([(7, u, "x", "x") for u in urls], "page_id long, url string, host string, rule string")
    got = url_rules.judge(pages, rules).collect()
    assert normalized((r.rule, r.verdict) for r in got) == normalized(URLS[u] for u in urls)
    assert url_rules.judge(pages, rules.limit(0), "block").where("verdict = 'block' and rule is null").count() == len(urls)
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_words_are_split_at_six_characters():
    texts = [bytes([65, i, 66, i, i, 67, i]) for i in range(256)] + [None, b"", b" \t ", "é b  c\x85d \x1c 日".encode()]
    found = [[] for _ in texts]
    for at, word in zip(*(part.tolist() for part in term_matrix.words(pa.array(texts, pa.binary())))):
        found[at].append(word)
    assert found == [[w for w in re.split(rb"[ \t-\r]+", t or b"") if w] for t in texts]


def test_matrix_holds_every_word(odd, empty, store):
    text = F.coalesce("text", F.lit(""))
    term_matrix.write_matrix(odd, text, [F.col("doc_id"), text.alias("whole")], store + "/m")
    spark = odd.sparkSession
    words = {r.id: bytes(r.word) for r in term_matrix.dictionary(spark, store + "/m").collect()}
    assert len(set(words.values())) == len(words)
    seen = 0
    for shard in term_matrix.read_matrix(spark, store + "/m").collect():
        for i, doc in enumerate(shard.documents):
            entries = slice(shard.starts[i], shard.starts[i + 1])
            rebuilt = sorted(w for c, n in zip(shard.columns[entries], shard.counts[entries]) for w in [words[c]] * n)
            assert rebuilt == sorted(doc.whole.encode().split())
            seen += 1
    assert seen == odd.count()
    totals = {r.whole: (r.words, r.distinct_words) for r in term_matrix.row_totals(spark, store + "/m").collect()}
    assert totals["long " * 30000] == (30000, 1) and totals[""] == (0, 0)
    term_matrix.write_matrix(empty, text, [F.col("doc_id")], store + "/none")
    assert term_matrix.row_totals(spark, store + "/none").count() == 0


def test_interactions_of_odd_rows(spark, odd, empty, store):
    labels = spark.createDataFrame([(4, 1, 0), (4, 1, 1), (5, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    parts = odd.withColumn("source", F.when(F.col("doc_id") < 5, "a"))
    got = filter_audit.audit(parts, labels, store + "/odd")
    tables = {"documents": parts.select("doc_id", "text", "source").toPandas().astype({"doc_id": "Int64"}),
              "labels": pd.DataFrame({"doc_id": [4, 5], "quality": [1, 0], "toxic": [1, 1]})}
    assert rows_of(got) == sql_rows(jobs.check_sql()["filter_interactions"], **tables)
    assert filter_audit.audit(empty, labels, store + "/none").count() == 0


def test_differences_of_odd_rows(odd, empty):
    docs = odd.withColumn("source", F.when(F.col("doc_id") < 5, "a"))
    many = docs.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(6))))
    got = source_divergence.divergence(many)
    table = many.select("text", "lang", "source").toPandas()
    assert rows_of(got) == sql_rows(jobs.check_sql()["source_differences"], documents=table)
    assert {r.value for r in source_divergence.divergence(docs).collect()} == {0}
    assert source_divergence.divergence(empty).count() == 0


def test_shares_are_exact_beyond_64_bits():
    pairs = [(2, 7), (10 ** 15, 10 ** 15 + 1), (123456789012345, 987654321098765), (3, 3)]
    counts, totals = (np.array(column, np.int64) for column in zip(*pairs))
    assert source_divergence.shares(counts, totals).tolist() == [1 + 10 ** 9 * c // t for c, t in pairs]


def test_skyband_equals_counting_all_that_beat_a_row():
    rng = random.Random(5)
    rows = pd.DataFrame([(rng.randrange(12), rng.randrange(12), f"t{i:03}") for i in rng.sample(range(600), 300)],
                        columns=["own", "all", "term"])
    for k in (1, 3, 10):
        want = [r.term for r in rows.itertuples() if sum(
            o.own >= r.own and o.all <= r.all and o.term < r.term for o in rows.itertuples()) < k]
        assert sorted(source_divergence.skyband(rows, k)["term"]) == sorted(want)
