"""Bucket texts by rare shingles to separate pages built from the same template (prefix filtering; Xiao et al., 2008).

Pages that share most of their words also share LSH bands, even when no pair meets the similarity threshold. Each text's
shingles are ordered by document frequency within the input. The overlap of two texts is limited to their rarest common
shingle and those after it, so that shingle must fall in a prefix of both, with a tighter bound for the smaller text.
Template shingles sort last and only form a bucket if some text has too little other content.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from areashift.functions.sql import aliased_exprs
from areashift.llm import arrays
from areashift.llm.fast_sketch import ShingleSets
from areashift.llm.tables import salted_lookup, stored


def assign_prefix_buckets(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return (``node``, ``bucket``) rows. Texts with at least ``min_percent`` Jaccard similarity always share a bucket.

    ``texts`` has one ``text`` per ``node``. Texts that are null, have no words or share no shingles get no bucket.
    """

    def hash_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(batch, shingle_words)
        return arrays.make_list_array(
            shingle_sets.hashes().view(np.int64), shingle_sets.sizes
        )

    shingle_sets = stored(
        texts.select(
            "node",
            arrays.batched_text_udf(hash_shingles, "array<long>")("text").alias(
                "hashes"
            ),
        )
    )
    shingles = shingle_sets.selectExpr(
        "node", "bigint(size(hashes)) AS size", "explode(hashes) AS bucket"
    )
    doc_frequencies = stored(
        shingles.groupBy("bucket")
        .agg(*aliased_exprs(holders="count(*)"))
        .filter("holders > 1")
    )
    # Upper bound on the overlap with another text if this is their rarest common shingle.
    max_overlap_expr = "bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, bucket)) AS rest"
    prefixes = stored(
        salted_lookup(shingles, doc_frequencies, "bucket", salt="node")
        .filter("holders IS NOT NULL")
        .selectExpr("node", "size", "bucket", max_overlap_expr)
        .filter(f"100 * rest >= {min_percent} * size")
    )

    def min_overlap_condition(other_size: str) -> str:
        return f"{100 + min_percent} * rest >= {min_percent} * (size + {other_size})"

    bucket_min_sizes = (
        prefixes.filter(min_overlap_condition("size"))
        .groupBy("bucket")
        .agg(*aliased_exprs(smallest="min(size)"))
    )
    return (
        salted_lookup(prefixes, bucket_min_sizes, "bucket", salt="node")
        .filter(min_overlap_condition("smallest"))
        .select("node", "bucket")
    )
