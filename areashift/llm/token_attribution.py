"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately produces different boundary tokens than a model sees, and the counts do not sum to the
document total. Instead, token character spans are interval-joined to the sections, and a rule assigns the tokens
that cross a boundary:

``start``    assign the token to the interval containing its first character.
``largest``  assign it to the interval containing most of its characters; ties go to the earlier one.
``shared``   split it across intervals in proportion to its characters in each.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct

from areashift.llm import arrays
from areashift.llm.tables import unpack_row, pack_row
from areashift.llm.tokenization import OffsetEncoder

ATTRIBUTION_RULES = ("start", "largest", "shared")
SECTIONS_TYPE = "array<struct<name string, start long, end long>>"
_RESULT_TYPE = (
    "doc_tokens long, outside_tokens double, "
    "sections array<struct<name string, start long, end long, tokens double, crossing long>>"
)


def attribute_tokens(
    docs: DataFrame, sections: Column, encoder: OffsetEncoder, rule: str = "largest"
) -> DataFrame:
    """Add ``doc_tokens``, ``outside_tokens`` and ``sections`` with per-section ``tokens`` counts.

    The section counts and ``outside_tokens`` sum to ``doc_tokens``. ``crossing`` counts the tokens that are only
    partly in a section. Existing columns with the output names are replaced.

    ``sections`` has type ``SECTIONS_TYPE``: half-open spans of code points. Spans are clipped to the text, a span
    with a null endpoint is empty, and overlapping characters belong to the span that starts first. Null text has
    no tokens, long text is not truncated, and null sections are treated as empty. Each row is counted
    independently, regardless of its id.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule is one of {', '.join(ATTRIBUTION_RULES)}")
    broadcast_encoder = encoder.broadcast(docs.sparkSession)

    def count_tokens(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
        return _attribute_batch(
            arrays.strings(texts), spans, broadcast_encoder.value, rule
        )

    counts = arrays.batched_text_udf(count_tokens, _RESULT_TYPE)(
        col("text").cast("string"), sections.cast(SECTIONS_TYPE)
    )
    docs_with_counts = docs.select(pack_row(), counts.alias("counts")).select(
        "_row", "counts.*"
    )
    return unpack_row(docs_with_counts, "doc_tokens", "outside_tokens", "sections")


def concat_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text``, treating nulls as empty, and add each field's span to ``sections``."""
    field_cols = [coalesce(records[name].cast("string"), lit("")) for name in fields]
    spans, start = [], lit(0)
    for name, field_col in zip(fields, field_cols):
        spans.append(
            struct(lit(name), start, start + length(field_col)).cast(
                "struct<name string, a long, b long>"
            )
        )
        start = start + length(field_col) + len(separator)
    sections = array(*spans).cast(SECTIONS_TYPE)
    return records.withColumns(
        {"text": concat_ws(separator, *field_cols), "sections": sections}
    )


def paragraph_sections(text: str = "text") -> Column:
    """Return one section per non-empty line, including trailing newlines. The first is ``lead``, the rest ``body``."""

    def find_paragraphs(texts: pa.Array) -> pa.ListArray:
        starts, ends, counts = [], [], []
        for doc_text in arrays.strings(texts):
            line_starts, position = [], 0
            for line in doc_text.split("\n"):
                if line:
                    line_starts.append(position)
                position += len(line) + 1
            starts += line_starts
            ends += [*line_starts, len(doc_text)][1:]
            counts.append(len(line_starts))
        counts = np.array(counts)
        names = pa.array(["body", "lead"]).take(
            (arrays.concat_ranges(np.zeros_like(counts), counts) == 0).astype(np.int8)
        )
        spans = arrays.make_struct_array(
            name=names, start=np.array(starts, np.int64), end=np.array(ends, np.int64)
        )
        return arrays.make_list_array(spans, counts)

    return arrays.batched_text_udf(find_paragraphs, SECTIONS_TYPE)(
        col(text).cast("string")
    )


def _attribute_batch(
    texts: list[str], sections: pa.ListArray, encoder: OffsetEncoder, rule: str
) -> pa.StructArray:
    """Attribute tokens for a batch, using batch-wide character offsets so one interval join covers all texts."""
    doc_offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    token_spans = [encoder.spans(text) for text in texts]
    doc_tokens = np.array([len(starts) for starts, _ in token_spans])
    token_starts, token_ends = (
        np.concatenate(endpoints) + np.repeat(doc_offsets[:-1], doc_tokens)
        for endpoints in zip(*token_spans)
    )

    sections_per_doc = pc.list_value_length(sections).fill_null(0).to_numpy()
    names, input_starts, input_ends = sections.flatten().flatten()
    doc_starts = np.repeat(doc_offsets[:-1], sections_per_doc)
    doc_ends = np.repeat(doc_offsets[1:], sections_per_doc)
    starts = doc_starts + np.clip(
        input_starts.fill_null(2**62).to_numpy(), 0, doc_ends - doc_starts
    )
    ends = np.maximum(
        doc_starts
        + np.clip(input_ends.fill_null(0).to_numpy(), 0, doc_ends - doc_starts),
        starts,
    )
    order = np.argsort(starts, kind="stable")
    running_max_end = np.maximum.accumulate(np.r_[0, ends[order]])
    starts[order], ends[order] = (
        np.maximum(starts[order], running_max_end[:-1]),
        running_max_end[1:],
    )

    # The sections and the gaps between them split the full offset range into disjoint intervals.
    boundaries = np.unique(np.r_[doc_offsets, starts, ends])
    tokens, crossing = _assign_tokens_to_intervals(
        token_starts, token_ends, boundaries, rule
    )
    interval_ids = np.searchsorted(boundaries, starts)
    is_nonempty = ends > starts
    section_results = arrays.make_struct_array(
        name=names,
        start=input_starts,
        end=input_ends,
        tokens=tokens[interval_ids] * is_nonempty,
        crossing=crossing[interval_ids] * is_nonempty,
    )
    tokens[interval_ids[is_nonempty]] = 0
    outside_tokens = np.bincount(
        np.searchsorted(doc_offsets, boundaries, "right") - 1, tokens, len(doc_offsets)
    )[:-1]
    return arrays.make_struct_array(
        doc_tokens=doc_tokens,
        outside_tokens=outside_tokens,
        sections=arrays.make_list_array(section_results, sections_per_doc),
    )


def _assign_tokens_to_intervals(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, ...]:
    """Return the attributed and boundary-crossing token counts for the interval starting at each boundary."""
    first_interval = np.searchsorted(boundaries, starts, "right") - 1
    last_interval = np.searchsorted(boundaries, ends) - 1
    is_crossing = first_interval < last_interval
    intervals_per_token = (last_interval - first_interval + 1)[is_crossing]
    interval_ids = arrays.concat_ranges(
        first_interval[is_crossing], intervals_per_token
    )
    token_indices = np.repeat(np.flatnonzero(is_crossing), intervals_per_token)
    overlaps = np.minimum(
        ends[token_indices], boundaries[interval_ids + 1]
    ) - np.maximum(starts[token_indices], boundaries[interval_ids])
    if rule == "shared":
        weights = overlaps / (ends - starts)[token_indices]
    else:
        priority_order = (
            np.lexsort((-overlaps, token_indices))
            if rule == "largest"
            else np.arange(len(interval_ids))
        )
        weights = np.zeros(len(interval_ids))
        weights[priority_order[arrays.lengths_to_offsets(intervals_per_token)[:-1]]] = 1
    contained_counts = np.bincount(
        first_interval[~is_crossing], minlength=len(boundaries)
    ).astype(float)
    return contained_counts + np.bincount(
        interval_ids, weights, len(boundaries)
    ), np.bincount(interval_ids, minlength=len(boundaries))
