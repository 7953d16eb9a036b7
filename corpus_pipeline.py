"""Turn raw documents into packed training sequences: filter, deduplicate documents and passages, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages but the last
preserve their input columns, regardless of name, so each intermediate result can be stored and inspected.
See each operator for how it handles nulls, ties, duplicate rows and long texts. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, explode, length, struct, when

from areashift.functions.sql import quoted
from areashift.llm import host_rules, mixing, packing, queries, simhash, suffix_dedup
from areashift.llm.tables import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null text), repetitive or from a rejected source."""
    checked_df = host_rules.apply_document_rules(_pack_columns(docs))
    return _unpack_columns(
        host_rules.apply_host_rules(checked_df, "source").filter("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping a single row for the first document in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of at least 100 bytes that occur earlier, and drop documents that lose all their words."""
    with_spans_df = suffix_dedup.with_repeated_byte_spans(
        _pack_columns(docs), min_bytes=100
    )
    is_unchanged = col("removed").isNull()
    # Filter via explode so span removal runs once per text; a row filter on the new text would evaluate it twice.
    text_array = array(
        when(is_unchanged, col("text")).otherwise(suffix_dedup.remaining_text())
    )
    filtered_text = explode(
        F.filter(
            text_array, lambda text: is_unchanged | text.rlike(r"[^\x20\x09-\x0D]")
        )
    )
    return _unpack_columns(
        with_spans_df.withColumn("text", filtered_text), docs, recount=True
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy or excerpt of a document. Upsampled documents repeat their IDs."""
    mix = mixing.mix_sources(
        mixing.with_word_counts(_pack_columns(docs)),
        queries.cycled_weights,
        share=1.0,
        max_epochs=3,
    )
    return _unpack_columns(mix.excerpts(), docs, recount=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign their chunks to sequences and training steps."""
    chunks_df = packing.pack_documents(
        docs, queries.load_packing_encoder(spark), queries.END_OF_DOCUMENT
    )
    return chunks_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and copy all columns but ``text`` into a struct, so operators cannot overwrite them."""
    passthrough_columns = [quoted(name) for name in docs.columns if name != "text"]
    return docs.select(
        "doc_id", "text", "source", struct(*passthrough_columns).alias("given")
    )


def _unpack_columns(
    packed_df: DataFrame, docs: DataFrame, recount: bool = False
) -> DataFrame:
    """Restore the columns of ``docs`` with the updated text. If ``recount`` is set, recompute ``n_chars``."""
    columns = {name: col("given")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if recount and "n_chars" in columns:
        columns["n_chars"] = length("text").cast(docs.schema["n_chars"].dataType)
    return packed_df.select(*(column.alias(name) for name, column in columns.items()))
