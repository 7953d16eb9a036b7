"""Mix data sources to target weights by sampling blocks of words into output shards.

Each source's documents are concatenated and split into fixed-length blocks. The number of slots a shard gives to
each source is drawn from a multinomial, conditioned on the per-source totals. A source's slots, numbered across all
shards, index into one pseudorandom permutation of its blocks per epoch, and slots are joined to blocks on that index.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    expr,
    struct,
    zeroifnull,
)

from areashift.functions.sql import exprs_by_name, literal, aliased_exprs
from areashift.llm import arrays
from areashift.llm.tables import salted_lookup, stored, unpack_row, pack_row
from areashift.operators.joins import MAX_BROADCAST_ROWS, attach_totals, lookup
from areashift.operators.ordering import number_rows, running_totals
from areashift.runtime import small_table

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_WORD_WITH_SPACE_PATTERN = literal(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_FEISTEL_ROUNDS = 4
_DRAWS_PER_CHUNK = 4096

Weights = Mapping[str | None, float] | Callable[[Column], Column]


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources.

    Each row of ``pieces`` assigns ``length`` words from ``start`` of input row ``row_id`` to a ``shard`` and ``slot``.
    ``sources`` has each source's ``source_size`` and ``target``, and ``rows`` holds the input.
    """

    rows: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return every input row with its source's ``source_size`` and ``target``, and its count of words ``taken``."""
        words_taken = self.pieces.groupBy("row_id").agg(
            *aliased_exprs(taken="sum(length)")
        )
        rows = (
            _with_source_key(self.rows, self.sources)
            .join(words_taken, "row_id", "left")
            .fillna({"taken": 0})
        )
        return unpack_row(rows, "source_size", "target", "taken")

    def excerpts(self) -> DataFrame:
        """Return each input row once per ``epoch`` that samples it, with ``text`` trimmed to the sampled part."""
        window_spec = "PARTITION BY row_id, epoch ORDER BY start"
        contiguous_spans = (
            self.pieces.selectExpr(
                "*", f"start + length - sum(length) OVER ({window_spec}) AS skipped"
            )
            .groupBy("row_id", "epoch", "skipped")
            .agg(*aliased_exprs(start="min(start)", length="sum(length)"))
        )
        return unpack_row(self._with_text(contiguous_spans), "text", "epoch")

    def blocks(self) -> DataFrame:
        """Return the training data: one block per ``shard`` and ``slot``, with its pieces' ``doc_ids`` and ``texts``."""
        group_keys = ["shard", "slot", "source", "epoch"]
        parts_expr = "sort_array(collect_list(struct(offset, _row.doc_id, text)))"
        pieces = self._with_text(
            self.pieces.select(
                "row_id", "start", "length", "offset", "shard", "slot", "epoch"
            )
        )
        blocks = pieces.groupBy(*group_keys).agg(*aliased_exprs(parts=parts_expr))
        return blocks.select(
            *group_keys, *aliased_exprs(doc_ids="parts.doc_id", texts="parts.text")
        )

    def _with_text(self, pieces: DataFrame) -> DataFrame:
        """Add each piece's ``text``. A document is split into words once, and only if it has a partial piece."""
        fields = [name for name in pieces.columns if name != "row_id"]
        pieces_by_row = pieces.groupBy("row_id").agg(
            collect_list(struct(*fields)).alias("pieces")
        )
        words_expr = f"if(array_min(pieces.length) < size, regexp_extract_all(_row.text, {_WORD_WITH_SPACE_PATTERN}, 0), NULL)"
        text_expr = "if(p.length = size, _row.text, array_join(slice(words, int(p.start) + 1, int(p.length)), ''))"
        # The outer transform binds the word array once; otherwise the text would be split again for every piece.
        slices_expr = f"transform(array({words_expr}), words -> transform(pieces, p -> struct(p AS piece, {text_expr} AS text)))[0]"
        sliced_rows = self.rows.join(pieces_by_row, "row_id").selectExpr(
            "_row", "source", f"inline({slices_expr})"
        )
        return sliced_rows.select("_row", "source", "piece.*", "text")


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add ``size``, the word count of the text, or 0 if the text is null."""
    return docs.withColumns(
        exprs_by_name(size=f"bigint(coalesce(regexp_count(text, {_WORD_PATTERN}), 0))")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 128,
    seed: int = 0,
) -> Mix:
    """Sample the fraction ``share`` of all words in ``docs``, according to the ``weights`` of each ``source``.

    ``docs`` needs the ``size`` column from ``with_word_counts``. ``weights`` is either a mapping from source to weight
    (0 for missing sources) or a function of the source's zero-based index in code point order, nulls last. Large
    numbers of sources are supported. No word is sampled more than ``max_epochs`` times, and each source meets its
    target to the nearest word. All shards are full except the last, which may be smaller.

    A null source is treated like any other, a document without words is never sampled, and a long one spans multiple
    blocks. Ids may be null or duplicated: every row is mixed independently. Output columns replace existing columns
    of the same name. ``docs`` is materialized, so drop ``text`` first if only ``usage`` is needed.
    """
    columns = aliased_exprs(
        source="string(source)",
        size="greatest(size, 0L)",
        row_id="monotonically_increasing_id()",
    )
    rows = stored(docs.select(pack_row(), *columns))
    source_sizes = stored(
        rows.groupBy("source").agg(*aliased_exprs(source_size="sum(size)"))
    )
    indexed_sources = number_rows(source_sizes, [asc_nulls_last("source")]).withColumn(
        "source_no", col("position") - 1
    )
    capped_sources = _with_weights(indexed_sources, weights).withColumn(
        "cap", col("source_size") * max_epochs
    )
    total_words = share * (source_sizes.agg(F.sum("source_size")).first()[0] or 0)
    sources = stored(
        with_targets(capped_sources, total_words).selectExpr(
            "source_no",
            "source",
            "source_size",
            "target",
            "bigint(rint(target)) AS budget",
        )
    )

    slots = _assign_blocks_to_slots(
        stored(_allocate_draws(sources, block_words, shard_blocks, seed)),
        sources,
        block_words,
        seed,
    )
    assigned_pieces = slots.join(
        _split_into_blocks(_with_source_key(rows, sources), block_words, seed),
        ["source_no", "block"],
    )
    pieces = (
        assigned_pieces.filter("offset < room")
        .withColumn("length", expr("least(length, room - offset)"))
        .drop("room")
    )
    return Mix(rows, sources, pieces)


def with_targets(sources: DataFrame, total: float) -> DataFrame:
    """Add ``target``, each source's share of ``total`` by ``weight``, redistributing any excess over its ``cap``.

    This is water-filling: sources reach their caps in order of cap / weight. Assuming that any prefix of that order
    is capped never overestimates the allocation per unit weight of the rest, so the true level is the maximum over
    all prefixes.
    """
    validated_weight_expr = "if(weight >= 0 AND weight < double('inf'), weight, raise_error('a weight is negative or not finite'))"
    weighted = stored(
        sources.withColumns(exprs_by_name(weight=f"double({validated_weight_expr})"))
    )
    order_by = [expr("cap / weight").desc(), "source_no"]
    uncapped_totals = running_totals(
        weighted.filter("weight > 0"),
        order_by,
        {"open_weight": "weight", "open_cap": "cap"},
    )
    total_cap = weighted.filter("weight > 0").agg(F.sum("cap")).first()[0] or 0
    remaining_expr = f"({literal(float(total))} - ({total_cap} - open_cap))"
    level = uncapped_totals.selectExpr(
        f"max(struct({remaining_expr} / open_weight, {remaining_expr} AS rest, open_weight)) AS level"
    )
    target_expr = (
        "if(weight > 0, least(cap, level.rest * weight / level.open_weight), 0)"
    )
    return attach_totals(weighted, level).selectExpr(
        "* EXCEPT (level)", f"{target_expr} AS target"
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` selected by its key; out-of-range indices are unchanged.

    A Feistel network permutes the next power of four and is reapplied until the result is in range (cycle walking).
    """
    result = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    keys = keys.view(np.uint64)
    half_widths = ((np.frexp(sizes.astype(float))[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(result < sizes)
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (1 << half_width) - 1
        left = result[pending] >> half_width
        right = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                arrays.hash_pairs(key + round_index, right) & mask
            )
        result[pending] = left << half_width | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        return sources.withColumn("weight", weights(col("source_no")))
    weights_df = small_table(
        sources.sparkSession, weights.items(), "source string, weight double"
    )
    return lookup(sources, weights_df, ["source"], match_nulls=True).withColumn(
        "weight", zeroifnull("weight")
    )


def _with_source_key(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join rows to their source, wrapping the join key in a struct to make the join null-safe."""
    rows, sources = (df.withColumn("name", struct("source")) for df in (rows, sources))
    return _join_sources(rows, sources.drop("source"), "name", salt="row_id")


def _join_sources(
    rows: DataFrame, sources: DataFrame, join_key: str, salt: str
) -> DataFrame:
    """Add source columns to materialized rows, with a broadcast join if the sources are few, else a salted join."""
    if sources.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(sources), join_key)
    return salted_lookup(rows, sources, join_key, salt)


def _split_into_blocks(rows: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's documents in pseudorandom order, and split them into pieces at block boundaries."""
    nonempty_docs = rows.filter("size > 0").selectExpr(
        "source_no", "row_id", "size", f"xxhash64(_row.doc_id, {seed}) AS lot"
    )
    end_offsets = running_totals(
        nonempty_docs, ["lot", "size", "row_id"], {"end": "size"}, by=["source_no"]
    )
    return (
        end_offsets.selectExpr("*", "end - size AS begin")
        .selectExpr(
            "*",
            f"explode(sequence(begin DIV {block_words}, (end - 1) DIV {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(begin, block * {block_words}) AS first")
        .selectExpr(
            "source_no",
            "block",
            f"first % {block_words} AS offset",
            "row_id",
            "first - begin AS start",
            f"least(end, (block + 1) * {block_words}) - first AS length",
        )
    )


def _allocate_draws(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return, per shard and source, the range of the source's draws allocated to the shard.

    Multinomial counts conditioned on each source's quota are equivalent to sampling without replacement, regardless
    of the probabilities. So each source emits one row per block of its quota, the rows are shuffled, and each shard
    takes the next ``shard_blocks`` of them.
    """
    blocks_per_epoch_expr = f"((source_size + {block_words - 1}) DIV {block_words})"
    quota_expr = f"budget DIV source_size * {blocks_per_epoch_expr} + (budget % source_size + {block_words - 1}) DIV {block_words}"
    draws = (
        sources.filter("budget > 0")
        .selectExpr("source_no", f"{quota_expr} AS quota")
        .selectExpr(
            "*", f"explode(sequence(0L, quota - 1, {_DRAWS_PER_CHUNK})) AS book"
        )
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "source_no", "book"
        )
        .selectExpr(
            "source_no",
            f"explode(sequence(book, least(book + {_DRAWS_PER_CHUNK}, quota) - 1)) AS ticket",
        )
    )
    shuffled_draws = number_rows(
        draws, [expr(f"xxhash64({seed}, ticket, source_no)"), "source_no", "ticket"]
    )
    counts = shuffled_draws.groupBy(
        *aliased_exprs(shard=f"(position - 1) DIV {shard_blocks}"), "source_no"
    ).agg(*aliased_exprs(n="count(*)"))
    end_offsets = running_totals(counts, ["shard"], {"stop": "n"}, by=["source_no"])
    return end_offsets.selectExpr("shard", "source_no", "stop - n AS first", "stop")


def _assign_blocks_to_slots(
    draws: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return each slot's ``block`` and the remaining word budget of its source (``room``).

    A source's last block may be partial, in which case it is not permuted, so the number of words before a slot can
    be computed from its draw index.
    """

    @arrow_udf("long")
    def permute_udf(indices: pa.Array, sizes: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array(permute(indices.to_numpy(), sizes.to_numpy(), keys.to_numpy()))

    blocks_per_epoch_expr = f"((source_size + {block_words - 1}) DIV {block_words})"
    permutation_key = expr(f"xxhash64(source, epoch, {seed})")
    slot_expr = f"row_number() OVER (PARTITION BY shard ORDER BY xxhash64(source_no, draw, {seed}), source_no, draw) - 1"
    return (
        _join_sources(draws, sources, "source_no", salt="shard")
        .selectExpr("*", "explode(sequence(first, stop - 1)) AS draw")
        .selectExpr(
            "*",
            f"draw DIV {blocks_per_epoch_expr} AS epoch",
            f"draw % {blocks_per_epoch_expr} AS turn",
            f"{slot_expr} AS slot",
        )
        .withColumn(
            "block",
            permute_udf(
                "turn", expr(f"source_size DIV {block_words}"), permutation_key
            ),
        )
        .withColumn(
            "room", expr(f"budget - epoch * source_size - turn * {block_words}")
        )
        .select("shard", "slot", "source_no", "epoch", "block", "room")
    )
