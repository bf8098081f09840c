"""Per-section token counts that reconcile with the document total.

Tokens can cross section boundaries, so encoding sections separately yields different tokens from
those a model sees. Instead, each text is encoded once, each token is mapped to its character span,
and token spans are joined with section spans. An attribution rule assigns tokens that overlap
multiple sections. Each document's join runs within its task, so no shuffle is needed.
"""

import operator
from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    make_valid_utf8,
    split,
    struct,
    transform,
    zip_with,
)

from saleslens.llm.arrays import let, prefix_scan
from saleslens.llm.corpus import BroadcastValue, doc_id, text
from saleslens.llm.texts import (
    TextBlock,
    to_list_array,
    to_struct_array,
    list_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    apply_block_udf,
    concat_ranges,
)
from saleslens.llm.vocabularies import Tokenizer

# How to assign a token that overlaps multiple sections: to the section with the largest character
# overlap (the earliest on ties), to the first section, or to the last.
AttributionRule = Literal["largest", "first", "last"]

_SENTENCE_START_PATTERN = r"(?<=\n|[.!?] )(?=[^\n])"
_TOKEN_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_outside long, section_tokens array<long>"
)


def pieces_to_spans(pieces: Column) -> Column:
    """Return the ``start`` and ``end`` offsets of each piece within the concatenated text."""

    def build_spans(ends: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            return struct(start.alias("start"), end.alias("end"))

        return transform(ends, build_span)

    return let(
        prefix_scan(transform(pieces, lambda piece: length(piece)), operator.add),
        build_spans,
    )


def sentence_spans(text_col: Column) -> Column:
    """Return sentence spans, split after newlines or the space following ``.``, ``!`` or ``?``."""
    return pieces_to_spans(split(text_col, _SENTENCE_START_PATTERN))


def count_tokens_by_section(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: Column | None = None,
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Return token counts for each input row, with ``n_tokens`` added to each of its ``sections``.

    ``sections`` is an array of structs with a ``start`` and an exclusive ``end`` in code points, in
    any order, and defaults to sentence spans. Other struct fields are preserved. Where sections
    overlap, the characters belong to the one that starts first. A section with a null bound is empty.

    ``n_crossing`` counts tokens that overlap multiple sections and are assigned by ``rule``.
    ``n_outside`` counts tokens that overlap none; adding it to the section counts gives ``n_tokens``.
    A null text is treated as empty and has no tokens. Null ids and duplicate rows are preserved.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"the rule must be one of {get_args(AttributionRule)}")
    broadcast_tokenizer = BroadcastValue(docs.sparkSession, tokenizer)

    def count_block(
        texts: TextBlock, starts: pa.Array, ends: pa.Array
    ) -> pa.StructArray:
        return _assign_tokens_to_sections(
            broadcast_tokenizer.value, texts, starts, ends, rule
        )

    valid_text = make_valid_utf8(text())
    sections = sentence_spans(valid_text) if sections is None else sections
    rows = docs.select(doc_id(), valid_text.alias("text"), sections.alias("sections"))
    bounds = [col("sections")[name].cast("array<long>") for name in ("start", "end")]
    return rows.withColumn(
        "counts",
        apply_block_udf(count_block, _TOKEN_COUNTS_SCHEMA, col("text"), *bounds),
    ).select(
        "doc_id",
        "counts.n_tokens",
        "counts.n_crossing",
        "counts.n_outside",
        zip_with(
            "sections",
            "counts.section_tokens",
            lambda span, n: span.withField("n_tokens", n),
        ).alias("sections"),
    )


def count_tokens_by_field(
    records: DataFrame,
    tokenizer: Tokenizer,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Concatenate the fields and run ``count_tokens_by_section`` with one named section per field.

    Null fields are treated as empty, and each separator belongs to the preceding field.
    """
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    pieces = [*(concat(value, lit(separator)) for value in values[:-1]), values[-1]]
    field_spans = zip_with(
        pieces_to_spans(array(pieces)),
        lit(list(fields)),
        lambda s, name: s.withField("field", name),
    )
    docs = records.select(
        doc_id(), concat(*pieces).alias("text"), field_spans.alias("fields")
    )
    return count_tokens_by_section(docs, tokenizer, col("fields"), rule)


def _assign_tokens_to_sections(
    tokenizer: Tokenizer,
    texts: TextBlock,
    starts: pa.Array,
    ends: pa.Array,
    rule: AttributionRule,
) -> pa.StructArray:
    token_starts, token_ends, token_offsets = tokenizer.spans(texts)
    text_offsets = texts.characters_before()[texts.offsets]
    original_indices, section_starts, section_ends = _disjoint_sections(
        text_offsets, starts, ends
    )

    first_section = np.searchsorted(section_ends, token_starts, "right")
    n_overlaps = np.searchsorted(section_starts, token_ends) - first_section
    assignments = first_section + n_overlaps - 1 if rule == "last" else first_section
    crossing = np.flatnonzero(n_overlaps > 1)
    if rule == "largest":
        token_indices = np.repeat(crossing, n_overlaps[crossing])
        section_indices = concat_ranges(first_section[crossing], n_overlaps[crossing])
        overlap_starts = np.maximum(
            token_starts[token_indices], section_starts[section_indices]
        )
        overlap_ends = np.minimum(
            token_ends[token_indices], section_ends[section_indices]
        )
        overlap_order = np.lexsort((overlap_starts - overlap_ends, token_indices))
        assignments[crossing] = section_indices[
            overlap_order[lengths_to_offsets(n_overlaps[crossing])[:-1]]
        ]

    section_offsets = list_offsets(starts)
    counts = np.bincount(
        original_indices[assignments[n_overlaps > 0]], minlength=section_offsets[-1]
    )
    return to_struct_array(
        n_tokens=np.diff(token_offsets),
        n_crossing=np.diff(np.searchsorted(crossing, token_offsets)),
        n_outside=np.diff(
            np.searchsorted(np.flatnonzero(n_overlaps == 0), token_offsets)
        ),
        section_tokens=to_list_array(section_offsets, counts),
    )


def _disjoint_sections(
    text_offsets: np.ndarray, starts: pa.Array, ends: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trim overlaps and return the flat indices and block spans of non-empty sections, by start."""
    text_indices = offsets_to_parent_indices(list_offsets(starts))
    text_starts = text_offsets[text_indices]
    text_lengths = np.diff(text_offsets)[text_indices]
    raw_starts = starts.flatten().fill_null(2**62).to_numpy()
    section_starts = text_starts + raw_starts.clip(0, text_lengths)
    section_ends = text_starts + ends.flatten().fill_null(0).to_numpy().clip(
        0, text_lengths
    )
    order = np.lexsort((raw_starts, text_indices))
    section_starts = section_starts[order]
    section_ends = section_ends[order]
    section_starts[1:] = np.maximum(
        section_starts[1:], np.maximum.accumulate(section_ends)[:-1]
    )
    non_empty = section_ends > section_starts
    return order[non_empty], section_starts[non_empty], section_ends[non_empty]
