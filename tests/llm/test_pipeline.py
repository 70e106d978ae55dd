"""All test data is synthetic, including the toxic word."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import make_df, generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def write_corpus(spark, output_dir, documents=(), labels=(), benchmark_items=()):
    tables = {
        "documents": with_conflicting_columns(
            make_df(spark, documents, DOCUMENTS_SCHEMA), "leaks", "size", "epoch"
        ),
        "labels": make_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": make_df(spark, benchmark_items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return tables["documents"].columns


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(1000, 30)
    texts = {id: generate_text(id, 40) + ". You grox!" * (id < 30) for id in range(120)}
    texts |= {
        120: texts[50],
        121: texts[51].replace("a", "A"),
        122: f"{generate_text(122, 40)} {benchmark_text}",
    }
    texts |= {
        123: None,
        124: "",
        125: generate_text(125, 2000),
        None: generate_text(126, 40),
    }
    sources = {id: ("a", "b", None)[(id or 0) % 3] for id in texts}
    documents = [(id, text, None, sources[id]) for id, text in texts.items()]
    labels = [(id, int(id < 30)) for id in range(5, 110)]
    columns = write_corpus(
        spark, tmp_path, [*documents, documents[60]], labels, [(1, benchmark_text)]
    )

    sharded_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.columns for df in stage_dfs] == [columns] * 4 + [
        [*columns, "shard", "slot"]
    ]
    non_toxic, deduplicated, decontaminated, mixed, sharded = (
        Counter(id for (id,) in df.select("doc_id").collect()) for df in stage_dfs
    )
    assert non_toxic == Counter([*range(30, 126), None, 60])
    assert deduplicated == Counter(set(non_toxic) - {120, 121, 124})
    assert decontaminated == Counter(set(deduplicated) - {122})
    assert set(mixed) < set(decontaminated) and sharded == mixed

    word_counts = {id: len((texts[id] or "").split()) for id in decontaminated}
    source_a_words = sum(
        word_counts[id] * copies for id, copies in mixed.items() if sources[id] == "a"
    )
    assert abs(source_a_words - sum(word_counts.values()) * 5 / 8) <= 20
    assert sharded_df.select("shard", "slot").distinct().count() == mixed.total()


class FakeStages:
    """Fake stages that each drop one doc_id, record their execution and support failure injection."""

    def __init__(self):
        self.ran, self.failing = [], None

    def dropping(self, doc_id):
        def run_stage(spark, docs_df, sf_dir):
            if doc_id == self.failing:
                raise InterruptedError
            self.ran.append(doc_id)
            return docs_df.filter(F.col("doc_id") != doc_id)

        return f"without_{doc_id}", run_stage


@pytest.fixture
def toy(spark, tmp_path, monkeypatch):
    documents = [(0, "é", None, "a"), (1, None, None, None), (2, "xyz", None, "a")]
    write_corpus(spark, tmp_path, [*documents, (3, "z", None, "a")])
    stages = FakeStages()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [stages.dropping(id) for id in range(3)]
    )
    return stages


def test_resume_skips_completed_stages_and_reruns_stale_ones(spark, tmp_path, toy):
    def run_pipeline(resume):
        toy.ran.clear()
        result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out", resume)
        return toy.ran, [row.doc_id for row in result_df.collect()]

    assert run_pipeline(resume=True) == ([0, 1, 2], [3])
    toy.failing = 1
    with pytest.raises(InterruptedError):
        run_pipeline(resume=False)
    toy.failing = None
    assert run_pipeline(resume=True) == ([1, 2], [3])
    assert run_pipeline(resume=True) == ([], [3])


def test_funnel_reports_counts_per_stage_and_source(spark, tmp_path, toy):
    assert list(
        map(tuple, corpus_pipeline.prepare_corpus(spark, str(tmp_path)).collect())
    ) == [
        (0, "input", None, 1, 0),
        (0, "input", "a", 3, 6),
        (1, "without_0", None, 1, 0),
        (1, "without_0", "a", 2, 4),
        (2, "without_1", "a", 2, 4),
        (3, "without_2", "a", 1, 1),
    ]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
