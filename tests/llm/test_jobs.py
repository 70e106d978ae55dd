"""Validate each job on the sample corpus against SQL, brute force or held-out labels."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from html import unescape
from itertools import combinations
from urllib.parse import urlsplit

import pytest

from tests.helpers import row_counts
from tests.llm import brute_force
from tests.llm.corpora import make_df, query_rows, read_rows
from tillwise.llm import jobs, jobs_sql


@pytest.fixture(scope="module")
def texts(small_shop):
    return dict(read_rows(small_shop, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (jobs.embedding_duplicates, "embeddings", jobs_sql.EMBEDDING_GROUPS),
        (jobs.repeated_passages, "documents", jobs_sql.REPEATED_PASSAGES),
    ],
    ids=["embeddings", "passages"],
)
def test_job_matches_reference_sql(spark, small_shop, job, table, statement):
    assert row_counts(job(spark, small_shop)) == Counter(
        query_rows(small_shop, table, statement)
    )


def test_simhash_duplicates(spark, small_shop, texts):
    fingerprints = {id: brute_force.simhash(text) for id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = brute_force.connected_components(fingerprints, edges)
    expected = Counter(
        (id, f"{value:016x}", component_ids[id]) for id, value in fingerprints.items()
    )
    assert row_counts(jobs.simhash_duplicates(spark, small_shop)) == expected


def test_benchmark_leaks(spark, small_shop, texts):
    items = read_rows(small_shop, "benchmark", "item_id", "text")
    rows = jobs.benchmark_leaks(spark, small_shop).collect()
    expected = {
        id: [item_id for item_id, item in items if item in text]
        for id, text in texts.items()
    }
    assert {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in rows
    } == expected
    assert (
        sum(row.contaminated for row in rows) == sum(map(bool, expected.values())) > 0
    )


def test_secrets_found(spark, medium_shop):
    name_pattern = "(password|passwd|secret|token|api_?key)"
    value_pattern = "([A-Za-z0-9+/_.=-]+)"
    rules = [
        ("assign", f"(?i){name_pattern}[\"']? *[:=] *[\"']?{value_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = Counter()
    for id, text in read_rows(medium_shop, "documents", "doc_id", "text"):
        spans = brute_force.secret_spans(text, rules, whole_match=True)
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        counts = [serialized.count(kind) for kind, *_ in rules]
        expected[id, *counts, sha256(serialized.encode()).hexdigest(), serialized] += 1
    assert row_counts(jobs.secrets_found(spark, medium_shop)) == expected


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake credentials for testing.
    spans_by_text = {
        "é🙂 Token = 'madeup'": "assign:3:18",
        "password: short": "",
        "api_key=" + "f" * 24: "assign:0:32,hex:8:32",
        "AKIA" + "Z" * 16 + "SECRET=madeup": "access:0:26,assign:20:33",
    }
    make_df(spark, [*enumerate(spans_by_text)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = jobs.secrets_found(spark, str(tmp_path)).orderBy("doc_id")
    expected = [
        (spans, sha256(spans.encode()).hexdigest()) for spans in spans_by_text.values()
    ]
    assert actual.select("spans", "base_sha256").collect() == expected


def test_removes_only_footers_repeated_within_host(spark, large_shop):
    footers = {}
    for id, url, html in read_rows(large_shop, "pages", "page_id", "url", "html"):
        footers[id] = urlsplit(url).hostname, unescape(
            re.search("<footer>([^<\n]*)", html)[1]
        )
    pages_per_footer = Counter(footers.values())
    pages_per_host = Counter(host for host, _ in footers.values())

    outcomes = Counter()
    for page in jobs.pages_without_boilerplate(spark, large_shop).collect():
        host, line = footer = footers[page.page_id]
        is_boilerplate = (
            pages_per_footer[footer] >= 5
            and pages_per_footer[footer] / pages_per_host[host] > 0.01
        )
        outcomes[is_boilerplate, line.strip() in page.text.split("\n")] += 1
    assert set(outcomes) == {(True, False), (False, True)} and outcomes.total() == len(
        footers
    )


def test_source_mix(spark, small_shop, texts):
    rows = jobs.source_mix(spark, small_shop).toPandas()
    word_counts = {
        id: len(brute_force.WORD_PATTERN.findall(text)) for id, text in texts.items()
    }
    assert dict(zip(rows.doc_id, rows["size"])) == word_counts
    assert (rows.taken <= 3 * rows["size"]).all()
    sources = rows.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(sum(word_counts.values()))
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(spark, large_shop):
    labels = dict(read_rows(large_shop, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, large_shop).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.5) == bool(row.sentences) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )


def test_document_shards(spark, medium_shop):
    rows = (
        jobs.document_shards(spark, medium_shop)
        .toPandas()
        .sort_values(["shard", "slot"])
    )
    documents = read_rows(medium_shop, "documents", "doc_id", "text")
    expected = {
        (id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for id, text in documents
    }
    assert set(zip(rows.doc_id, rows["size"], rows.text_crc32)) == expected
    assert (rows.slot == rows.groupby("shard").cumcount()).all()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 40 and (sizes - sizes.mean()).abs().max() <= rows["size"].max()
