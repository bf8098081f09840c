"""Unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, sign, zeroifnull

from saleslens.llm.corpus import doc_id, text, text_tag
from saleslens.llm.texts import TextBlock, xxh64
from saleslens.llm.unit_totals import MAX_BROADCAST_UNITS, count_units, sum_unit_values


def score_unigram_likelihood(
    docs: DataFrame,
    train_filter: Column,
    max_broadcast_units: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Train on rows matching ``train_filter``, then compute every row's ``log10`` probability.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Tokens
    are identified by a 64-bit hash. With vocabulary size V, a token seen c times in training has
    probability (c + 1) / (train_tokens + V + 1); ``n_known`` counts the tokens with c > 0.

    Null text is treated as empty. Duplicate rows each count toward training, and both duplicates
    and null IDs are preserved. With no training data, every token is unknown and has probability 1.
    """
    counts = count_units(docs, _tokenize, train_filter)
    train_count = col("learned")
    train_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum(train_count)), count_if(train_count > 0)
    ).first()
    token_scores = counts.select(
        "key",
        "occurrences",
        log10(train_count + 1).alias("log10"),
        sign(train_count).alias("n_known"),
    )
    doc_totals = sum_unit_values(
        docs.select(doc_id(), text_tag(), text()),
        _tokenize,
        token_scores,
        max_broadcast_units,
    )
    return doc_totals.select(
        "doc_id",
        "text_tag",
        col("n_units").alias("n_tokens"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log10") - col("n_units") * math.log10(train_tokens + vocab_size + 1)
        ).alias("log10"),
    )


def _tokenize(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    words = texts.lowered().words()
    codes, vocabulary = words.encoded()
    # Words are never empty, so the empty string can serve as the end-of-text token.
    vocab_hashes = xxh64([*vocabulary.to_numpy(zero_copy_only=False), b""])
    token_hashes = np.insert(vocab_hashes[codes], words.offsets[1:], vocab_hashes[-1])
    return token_hashes, words.offsets + np.arange(len(texts) + 1)
