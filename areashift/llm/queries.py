"""Queries that run the corpus operators on ``documents``, ``labels`` or WARC files and return compact digests."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode_outer

from areashift.functions.sql import aliased_exprs
from areashift.llm import (
    attention_classifier,
    collocations,
    host_rules,
    minhash,
    mixing,
    packing,
    recompression,
    revisits,
    simhash,
    suffix_dedup,
    warc,
)
from areashift.llm.token_attribution import attribute_tokens, paragraph_sections
from areashift.llm.tokenization import (
    OffsetEncoder,
    WordEncoder,
    get_vocabulary_path,
    read_vocabulary,
)

PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
HOLDOUT_CONDITION = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"
TOP_COLLOCATIONS_SQL = (
    Path(__file__).with_name("top_collocations.sql").read_text("utf-8")
)

_REMOVED_COUNT_EXPR = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_packing_encoder(spark: SparkSession) -> WordEncoder:
    return WordEncoder(read_vocabulary(spark, get_vocabulary_path(PACKING_VOCABULARY)))


def cycled_weights(place: Column) -> Column:
    return lit(list(SOURCE_WEIGHT_CYCLE))[place % len(SOURCE_WEIGHT_CYCLE)]


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occur earlier in the corpus."""
    return suffix_dedup.remove_repeated_bytes(
        read_documents(spark, data_dir), min_bytes=100
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        _REMOVED_COUNT_EXPR,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 128, 512 or 2048 tokens."""
    chunks = packing.pack_documents(
        read_documents(spark, data_dir), load_packing_encoder(spark), END_OF_DOCUMENT
    )
    digest_exprs = [
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
    ]
    return chunks.selectExpr(
        *digest_exprs, "sequence_id", "offset", "tier", "step_id", "rank"
    )


def archived_revisits(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Run ``revisit_digests`` on a directory of WARC files."""
    return revisit_digests(warc.read_records(spark, warc_dir))


def revisit_digests(records: DataFrame) -> DataFrame:
    """Return each not-modified capture with its outcome, merged headers and a digest of its restored payload."""
    digest_exprs = aliased_exprs(
        payload_bytes="bigint(octet_length(payload))",
        payload_sha256="sha2(payload, 256)",
    )
    return (
        revisits.resolve_revisits(warc.parse_records(records))
        .select("*", *digest_exprs)
        .drop("payload")
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and whether it is kept after host-level filtering by source."""
    doc_results = host_rules.apply_document_rules(
        read_documents(spark, data_dir).select("doc_id", "text", "source")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    host_results = host_rules.apply_host_rules(doc_results.drop("text"), "source")
    return host_results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "host",
        "host_rate",
        "host_rejected",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a passage attention model trained without the labels of a 20% holdout."""
    docs = read_documents(spark, data_dir)
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        f"NOT {HOLDOUT_CONDITION}"
    )
    scored = attention_classifier.fit_attention_model(
        docs, train_labels, "quality"
    ).score(docs)
    prediction_expr = f"int(score >= {QUALITY_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", prediction_expr
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document in a mix with source weights 5, 2, 1 and up to 3 epochs."""
    doc_sizes = mixing.with_word_counts(read_documents(spark, data_dir)).select(
        "doc_id", "source", "size"
    )
    usage = mixing.mix_sources(
        doc_sizes, cycled_weights, share=1.0, max_epochs=3
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word sequences that occur earlier in the corpus."""
    deduplicated = recompression.remove_repeated_words(
        read_documents(spark, data_dir), window=20
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", _REMOVED_COUNT_EXPR, "sha2(kept, 256) AS kept_sha256"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 3."""
    clustered = simhash.group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return clustered.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each paragraph. A document with no paragraphs gets a single row with a null section."""
    encoder = OffsetEncoder(
        read_vocabulary(spark, get_vocabulary_path(COUNTING_VOCABULARY))
    )
    token_counts = attribute_tokens(
        read_documents(spark, data_dir),
        paragraph_sections("text"),
        encoder,
        rule="largest",
    )
    doc_cols = ["doc_id", "doc_tokens", "outside_tokens"]
    sections = token_counts.select(
        *doc_cols, posexplode_outer("sections").alias("section_no", "section")
    )
    return sections.select(*doc_cols, "section_no", "section.*")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations among phrases of two to four words occurring at least 30 times."""
    candidates = collocations.mine_collocations(
        read_documents(spark, data_dir), max_words=4, min_count=30
    )
    count_exprs = [
        "occurrences AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
    ]
    return collocations.get_top_collocations(candidates, 2000).selectExpr(
        "lang", "rank", "phrase", *count_exprs, "score"
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 80% over sets of two-word shingles."""
    config = minhash.MinHashConfig(shingle_words=2, min_percent=80)
    clustered = minhash.cluster_near_duplicates(read_documents(spark, data_dir), config)
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")
