"""Quality rules that filter out texts with excessive repetition.

Rolling hashes find the word n-grams that occur more than once in a text, for n from 2 to 10. Each
length extends the previous length's hashes, and only at positions that still repeat, so ordinary
prose costs little more than the bigram pass. No shuffle is required.

Words are separated by ASCII whitespace, and character counts include only code points inside words.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from saleslens.functions.columns import concat_matching_names
from saleslens.llm.corpus import doc_id, text
from saleslens.llm.texts import (
    TextBlock,
    WordSpans,
    to_struct_array,
    byte_mask_excluding,
    lengths_to_offsets,
    offsets_to_parent_indices,
    apply_block_udf,
)

# Maximum repeated fraction of a text for each metric, from Rae et al. (2021, table A1).
MAX_FRACTIONS = {
    "dup_lines": 0.30,
    "dup_line_chars": 0.20,
    "top_2gram_chars": 0.20,
    "top_3gram_chars": 0.18,
    "top_4gram_chars": 0.16,
    "dup_5gram_chars": 0.15,
    "dup_6gram_chars": 0.14,
    "dup_7gram_chars": 0.13,
    "dup_8gram_chars": 0.12,
    "dup_9gram_chars": 0.11,
    "dup_10gram_chars": 0.10,
}

_COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_DETAIL_METRICS = (
    "n_lines",
    *(name for name in MAX_FRACTIONS if name.endswith("_chars")),
)
_SYMBOLS = b"#*$%&|<>"
_NOT_NEWLINE = byte_mask_excluding(b"\n")
_MAX_NGRAM_LENGTH = 10
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Quality thresholds for a text. ``max_shares`` accepts any metric in ``MAX_FRACTIONS``."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_shares: Mapping[str, float] = field(default_factory=MAX_FRACTIONS.copy)

    def basic_failures(self, metrics: Column) -> dict[str, Column]:
        """Return the failure conditions for minimum word count and repeated trigram coverage."""
        n_words = metrics.n_words
        return {
            "too_short": n_words < self.min_words,
            "repeat_words": 100 * metrics.n_repeat_words
            > self.max_repeat_percent * n_words,
        }

    def failed(self, metrics: Column) -> Column:
        """Return the comma-separated names of all rules that the text fails."""
        failures = self.basic_failures(metrics)
        for name, max_fraction in self.max_shares.items():
            if name == "dup_lines":
                failures[name] = metrics.n_dup_lines > max_fraction * metrics.n_lines
            else:
                failures[name] = metrics[name] > max_fraction * metrics.word_chars
        return concat_matching_names(failures)


def repetition_report(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the repetition metrics and rule results for each input row.

    * ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
      ``dup_line_chars`` counts the characters in the duplicates.
    * ``dup_<n>gram_chars``: characters in n-grams that duplicate an earlier one.
    * ``top_<n>gram_chars``: maximum characters covered by the occurrences of one repeated n-gram.
    * ``n_repeat_words``: words in repeated trigrams, including first occurrences.
    * ``n_symbols`` counts ``#*$%&|<>``; no rule uses it.

    Overlaps are counted once. A null or empty text has all-zero metrics and fails as too short.
    Rows are evaluated independently, so null ids and duplicate rows are preserved, and empty input
    produces empty output.
    """
    metrics = col("measures")
    failed_rules = rules.failed(metrics)
    return docs.select(doc_id(), _metrics_column().alias("measures")).select(
        "doc_id",
        *(f"measures.{name}" for name in _COUNT_METRICS),
        (concat_matching_names(rules.basic_failures(metrics)) != "").alias(
            "base_failed"
        ),
        (failed_rules == "").alias("kept"),
        failed_rules.alias("failed_rules"),
        *(f"measures.{name}" for name in _DETAIL_METRICS),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to the rows that ``repetition_report`` marks as ``kept``, preserving all columns."""
    return docs.filter(rules.failed(_metrics_column()) == "")


def _metrics_column() -> Column:
    return apply_block_udf(
        _compute_metrics,
        ", ".join(f"{name} long" for name in _COUNT_METRICS + _DETAIL_METRICS),
        text(),
    )


def _compute_metrics(texts: TextBlock) -> pa.StructArray:
    words = texts.words()
    text_indices = offsets_to_parent_indices(words.offsets)
    byte_to_char = texts.characters_before()
    char_offsets = lengths_to_offsets(
        byte_to_char[words.ends] - byte_to_char[words.starts]
    )

    def compute_coverage(
        starts: np.ndarray, n: int, prefix_sums: np.ndarray
    ) -> np.ndarray:
        # Clip each n-gram at the start of the next to avoid double-counting overlaps.
        ends = np.minimum(starts + n, np.append(starts[1:], len(words)))
        return np.bincount(
            text_indices[starts], prefix_sums[ends] - prefix_sums[starts], len(texts)
        )

    metrics = _compute_line_metrics(texts, words, char_offsets)
    metrics["n_words"] = np.diff(words.offsets)
    metrics["word_chars"] = np.diff(char_offsets[words.offsets])
    metrics["n_symbols"] = [
        len(raw_text) - len(raw_text.translate(None, _SYMBOLS)) for raw_text in texts
    ]
    for n, starts, ngram_ids in _find_repeated_ngrams(words, text_indices):
        if n == 3:
            metrics["n_repeat_words"] = compute_coverage(
                starts, n, np.arange(len(words) + 1)
            )
        if f"dup_{n}gram_chars" in _DETAIL_METRICS:
            metrics[f"dup_{n}gram_chars"] = compute_coverage(
                starts[_flag_duplicates(ngram_ids)], n, char_offsets
            )
        else:
            max_coverage = metrics[f"top_{n}gram_chars"] = np.zeros(len(texts))
            np.maximum.at(
                max_coverage,
                text_indices[starts],
                _compute_ngram_coverage(n, starts, ngram_ids, char_offsets)[ngram_ids],
            )
    return to_struct_array(
        **{
            name: np.asarray(metrics[name], np.int64)
            for name in _COUNT_METRICS + _DETAIL_METRICS
        }
    )


def _find_repeated_ngrams(
    words: WordSpans, text_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length n with the start positions and ids of n-grams repeated within a text."""
    # Salt each word's hash with its text index so that n-grams do not match across texts.
    word_hashes = _mix_bits((text_indices << 32 | words.encoded()[0]).astype(np.uint64))
    text_ends = words.offsets[text_indices + 1]
    starts = np.arange(len(words))
    hashes = word_hashes
    for n in range(2, _MAX_NGRAM_LENGTH + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _ROLLING_HASH_BASE + word_hashes[starts + n - 1]
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, ngram_ids[is_repeated]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer, without which sums of small integers would collide."""
    for _ in range(3):
        values = values * _ROLLING_HASH_BASE
        values ^= values >> np.uint64(31)
    return values


def _flag_duplicates(values: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(values), np.bool_)
    is_duplicate[np.unique(values, return_index=True)[1]] = False
    return is_duplicate


def _compute_ngram_coverage(
    n: int, starts: np.ndarray, ngram_ids: np.ndarray, char_offsets: np.ndarray
) -> np.ndarray:
    """Count the characters covered by the occurrences of each n-gram."""
    order = np.argsort(ngram_ids, kind="stable")
    starts = starts[order]
    ngram_ids = ngram_ids[order]
    ends = starts + n
    non_last = np.flatnonzero(ngram_ids[:-1] == ngram_ids[1:])
    ends[non_last] = np.minimum(ends[non_last], starts[non_last + 1])
    return np.bincount(ngram_ids, char_offsets[ends] - char_offsets[starts])


def _compute_line_metrics(
    texts: TextBlock, words: WordSpans, char_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    lines = texts.words(_NOT_NEWLINE)
    text_indices = offsets_to_parent_indices(lines.offsets)
    start_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    has_word = end_word > start_word
    is_duplicate = has_word & _flag_duplicates(text_indices << 32 | lines.encoded()[0])
    line_chars = char_offsets[end_word] - char_offsets[start_word]
    line_metrics = {
        "n_lines": has_word,
        "n_dup_lines": is_duplicate,
        "dup_line_chars": line_chars * is_duplicate,
    }
    return {
        name: np.bincount(text_indices, values, len(texts))
        for name, values in line_metrics.items()
    }
