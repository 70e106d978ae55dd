"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output, and the input data directory. Its
output is checkpointed to Parquet, so losing an executor never recomputes an earlier stage, and an
interrupted run can be resumed.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cli import main
from tillwise.frames import union_by_name
from tillwise.llm import jobs
from tillwise.llm.decontamination import with_leaks
from tillwise.llm.mixing import mix_sources, word_count
from tillwise.llm.sharding import assign_shards
from tillwise.llm.simhash_dedup import drop_near_duplicates
from tillwise.sources import folders
from tillwise.sources.sinks import write_table
from tillwise.sources.tables import read_table
from tillwise.workspace import new_scratch_folder

_log = logging.getLogger("tillwise.corpus_pipeline")

_RUN_MARKER_PREFIX = "_run-"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents, using a model trained on the labelled documents in ``sf_dir``.

    Each row is scored independently on its full text. Null and empty texts and duplicates are kept.
    """
    prediction = jobs.train_toxicity_model(spark, sf_dir).verdict("text")
    return docs.filter(prediction["score"] < jobs.TOXICITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash group.

    Exact duplicate rows are deduplicated too, and all texts without words form one group.
    """
    return drop_near_duplicates(
        docs, shingle_words=jobs.SHINGLE_WORDS, max_distance=jobs.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain a benchmark item.

    Each row's full text is checked independently. Null and empty texts and duplicates are kept.
    """
    records = docs.select("text", F.struct("*").alias("record"))
    annotated = with_leaks(records, jobs.read_benchmark_items(spark, sf_dir))
    return annotated.filter(F.size("leaks") == 0).select("record.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, so that word counts match the source weights.

    Null counts as its own source, duplicates are sampled separately, and wordless texts are dropped.
    """
    records = docs.select("doc_id", "source", F.struct("*").alias("record"))
    mix = mix_sources(records, jobs.source_weights, word_count("record.text"))
    return mix.examples().select("record.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns, balancing shards by size in bytes.

    Every row gets a slot, including duplicates and rows with null or empty text. Slot order is
    randomized, so that training does not see upsampled copies of a document consecutively.
    """
    key, size = F.xxhash64("text"), jobs.record_size()
    return assign_shards(docs, jobs.SHARDS, key, size, shuffle_slots=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return the final output.

    Each stage writes to a directory named after it under ``output_dir``, which defaults to a shared
    scratch location. Extra columns are passed through, and empty input produces empty output.

    With ``resume``, the latest run in ``output_dir`` continues from its first incomplete stage. The
    input tables must not have changed since that run began.
    """
    output_dir = output_dir or new_scratch_folder(spark, "corpus")
    run_marker = _init_run_marker(spark, output_dir, resume)
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "source"])
    for name, apply_stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        resume = resume and folders.exists(spark, f"{stage_dir}/{run_marker}")
        if resume:
            _log.info("the %s stage is already done", name)
            docs = spark.read.parquet(stage_dir)
        else:
            _log.info("running the %s stage", name)
            docs = write_table(apply_stage(spark, docs, sf_dir), stage_dir)
            folders.write_marker(spark, f"{stage_dir}/{run_marker}")
    return docs


def prepare_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline, and report document and byte counts per source after each stage.

    The report is written to ``funnel`` alongside the stage outputs. ``step`` 0 is the input, and
    sources with no remaining documents are omitted.
    """
    output_dir = output_dir or new_scratch_folder(spark, "corpus")
    run(spark, data_dir, output_dir, resume)
    tables = {"input": read_table(spark, data_dir, "documents")}
    tables |= {name: spark.read.parquet(f"{output_dir}/{name}") for name, _ in STAGES}
    size = F.zeroifnull(F.octet_length("text")).alias("bytes")
    sizes = union_by_name(
        docs.select(
            F.lit(step).alias("step"), F.lit(name).alias("stage"), "source", size
        )
        for step, (name, docs) in enumerate(tables.items())
    )
    agg_exprs = F.count("*").alias("documents"), F.sum("bytes").alias("bytes")
    funnel = sizes.groupBy("step", "stage", "source").agg(*agg_exprs)
    return write_table(funnel, f"{output_dir}/funnel").orderBy("step", "source")


def _init_run_marker(spark: SparkSession, output_dir: str, resume: bool) -> str:
    """Write the run marker and return its name, numbered so stale stage output is never reused."""
    latest_run = folders.get_max_marker(spark, output_dir, _RUN_MARKER_PREFIX) or 0
    run_marker = f"{_RUN_MARKER_PREFIX}{latest_run if resume else latest_run + 1}"
    folders.write_marker(spark, f"{output_dir}/{run_marker}")
    return run_marker


if __name__ == "__main__":
    main(jobs={"prepare_corpus": prepare_corpus})
