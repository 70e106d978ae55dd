"""Jobs that run each corpus operator over a directory of tables with our standard settings.

Each job reports on every row of its input table. Long texts are replaced with digests, so that
reports are cheap to store and to compare across runs.
"""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import chat_format, secret_scan
from tillwise.llm.decontamination import with_leaks
from tillwise.llm.embedding_dedup import embedding_groups
from tillwise.llm.line_dedup import remove_boilerplate, extract_visible_text
from tillwise.llm.mixing import mix_sources, word_count
from tillwise.llm.sharding import assign_shards
from tillwise.llm.simhash_dedup import simhash_groups
from tillwise.llm.suffix_dedup import remove_duplicate_substrings
from tillwise.llm.toxicity import ToxicityModel, train_toxicity
from tillwise.sources.tables import read_table

# A site uses dozens of templates, so each footer or ad is on only a small fraction of its pages.
BOILERPLATE_RATIO = 0.01
BOILERPLATE_MIN_PAGES = 5
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
TOXICITY_THRESHOLD = 0.5
LABEL_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
RECORD_HEADER_BYTES = 16


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label at a cosine similarity of 0.98 or more."""
    embeddings = read_table(
        spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]
    )
    return embedding_groups(embeddings, within="label", min_cosine=0.98)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fine-tuning example per assistant reply, with its loss span."""
    columns = ["conv_id", "turn", "role", "text"]
    return chat_format.expand_replies(
        read_table(spark, data_dir, "conversations", columns)
    )


def audit_chat_examples(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the examples back and compute digests per conversation.

    ``n_turns`` and ``turns_sha256``, which hashes each turn's newline-terminated role and text,
    come from the longest example. ``loss_chars`` and ``loss_sha256`` cover the targets of all
    examples, in order. They match the input's only if formatting lost and duplicated nothing.
    """
    examples = chat_format.expand_replies(turns, keep_unanswered=True)
    parsed = examples.select(
        "conv_id",
        F.struct("n_turns", chat_format.extract_target().alias("text")).alias("target"),
        F.when(F.col("is_last"), chat_format.parse_turns("text")).alias("turns"),
        F.length("text").alias("chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    digest = F.sha2(F.array_join(lines, ""), 256).alias("digest")
    with_digest = parsed.select("*", digest).withColumn("turns", F.array_size("turns"))
    per_conversation = with_digest.groupBy("conv_id").agg(
        F.max("turns").cast("bigint").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("target"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return per_conversation.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and remove its host's boilerplate lines."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    texts = pages.select("page_id", "url", extract_visible_text("html").alias("text"))
    return remove_boilerplate(
        texts, max_ratio=BOILERPLATE_RATIO, min_pages=BOILERPLATE_MIN_PAGES
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items they contain."""
    docs_with_leaks = with_leaks(
        _read_texts(spark, data_dir), read_benchmark_items(spark, data_dir)
    )
    return docs_with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.coalesce(F.array_max("leaks.score"), F.lit(0.0)).alias("best_score"),
        "leaks",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report per-document statistics."""
    return remove_duplicate_substrings(
        _read_texts(spark, data_dir), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a source mix the size of the corpus."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    doc_sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    report = mix_sources(doc_sizes, source_weights, F.col("size")).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by SimHash fingerprints within a Hamming distance of two."""
    texts = _read_texts(spark, data_dir)
    groups = simhash_groups(
        texts, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts for the base rule kinds.

    A span covers the full match, so for an assignment it starts at the name, not at the value.
    """
    base_secrets = F.filter(
        "secrets", lambda secret: secret.rule < len(secret_scan.BASE_RULES)
    )

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret.kind == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    def expand_to_full_match(secret: Column) -> Column:
        return secret.withField("start", secret.match_start)

    def format_spans(secrets: Column | str) -> Column:
        matches = F.sort_array(F.transform(secrets, expand_to_full_match))
        spans = F.transform(
            matches, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    return secret_scan.scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[count_secrets(rule.kind) for rule in secret_scan.BASE_RULES],
        F.sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and list its toxic sentences; a fifth of the labels is held out."""
    prediction = train_toxicity_model(spark, data_dir).verdict(
        "text", TOXICITY_THRESHOLD
    )
    scored = _read_texts(spark, data_dir).select("doc_id", prediction.alias("verdict"))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "verdict.sentences",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts adjacent."""
    doc_sizes = _read_texts(spark, data_dir).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded = assign_shards(doc_sizes, SHARDS, F.col("text_hash"), F.col("size"))
    # Balancing by bytes does not guarantee a document's assignment when a shard is added.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not appear in training data."""
    return read_table(spark, data_dir, "benchmark", ["item_id", "text"])


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    return train_toxicity(_read_texts(spark, data_dir), labels.filter(~_is_held_out()))


def source_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through ``SOURCE_WEIGHTS`` in order."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def record_size() -> Column:
    """Return the size in bytes of a document's shard record, including the header."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
        + RECORD_HEADER_BYTES
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", ["doc_id", "text"]).select(
        "doc_id", "text"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % LABEL_FOLDS == 0
