"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. An n-gram binds its letters by multiplying their
vectors, each rotated by its position, and a text's profile is the sum of its n-gram vectors. A
language's prototype is the sum of its texts' profiles, so model size is independent of the corpus
and its scripts. A text is assigned the language whose prototype has the highest cosine similarity.

Letters are lowercased, and each run of other characters collapses to one space. N-grams are
deduplicated per text, so a heavily repeated word does not dominate the profile.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from saleslens.llm.corpus import text
from saleslens.llm.texts import (
    TextBlock,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    apply_block_udf,
    map_partition_blocks,
)

UNDETERMINED = "und"

# At this limit, the prototypes take 64 MiB with the default dimensions.
MAX_LANGUAGES = 2048

_NGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ProfileConfig:
    """The vector dimensions, n-gram size and seed for the letter vectors."""

    dimensions: int = 4096
    ngram: int = 3
    seed: int = 0

    def letter_vector(self, letter: str) -> np.ndarray:
        """Return the letter's vector, derived from a hash so it is deterministic across tasks."""
        digest = hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
            self.dimensions
        )
        return (np.frombuffer(digest, np.int8) & 2) - 1

    def profiles(self, texts: TextBlock, group_ids: np.ndarray) -> np.ndarray:
        """Sum the text profiles by group, returning one row per group id.

        Each distinct n-gram in the block is encoded once, then summed by matrix multiplication.
        """
        alphabet, char_ids, text_indices = _encode_characters(texts, self.ngram)
        last_pos = self.ngram - 1
        starts = np.flatnonzero(
            text_indices[: len(text_indices) - last_pos] == text_indices[last_pos:]
        )
        ngram_keys = np.zeros(len(starts), np.int64)
        for pos in range(self.ngram):
            ngram_keys = ngram_keys * (len(alphabet) | 1) + char_ids[starts + pos]
        ngram_ids, unique_keys = pd.factorize(ngram_keys)
        unique_starts = np.empty(len(unique_keys), np.int64)
        unique_starts[ngram_ids] = starts
        pairs = np.sort(ngram_ids << 32 | text_indices[starts])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]

        vectors = np.stack([self.letter_vector(letter) for letter in alphabet])
        rotated = [
            np.roll(vectors, last_pos - pos, axis=1) for pos in range(self.ngram)
        ]
        sums = np.zeros((group_ids.max() + 1, self.dimensions), np.float32)
        for offset in range(0, len(unique_keys), _NGRAM_BATCH_SIZE):
            batch_starts = unique_starts[offset : offset + _NGRAM_BATCH_SIZE]
            ngram_vectors = rotated[0][char_ids[batch_starts]]
            for pos in range(1, self.ngram):
                ngram_vectors *= rotated[pos][char_ids[batch_starts + pos]]
            batch_pairs = pairs[
                slice(
                    *np.searchsorted(
                        pairs, [offset << 32, (offset + len(batch_starts)) << 32]
                    )
                )
            ]
            row_indices, batch_groups = pd.factorize(
                group_ids[batch_pairs & 0xFFFFFFFF]
            )
            flat_indices = (
                row_indices * len(batch_starts) + (batch_pairs >> 32) - offset
            )
            counts = np.bincount(
                flat_indices, minlength=len(batch_groups) * len(batch_starts)
            ).reshape(-1, len(batch_starts))
            sums[batch_groups] += counts.astype(np.float32) @ ngram_vectors.astype(
                np.float32
            )
        return sums.astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one prototype per language, sorted by language name."""

    space: ProfileConfig
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, config: ProfileConfig = ProfileConfig()) -> Self:
        """Train on the ``text`` and ``lang`` of all rows, without sampling.

        Rows with a null language or no letters are ignored, and duplicate rows each count.
        Profiles are pre-aggregated per partition, so a dominant language does not cause skew.
        """

        def sum_partition_profiles(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(float)
            for block in blocks:
                labels = block["lang"].dictionary_encode()
                profiles = config.profiles(
                    TextBlock.of(block["text"]), labels.indices.to_numpy()
                )
                for label, profile in zip(labels.dictionary, profiles, strict=True):
                    sums[label.as_py()] += profile
            for language, profile in sums.items():
                if profile.any():
                    yield pa.record_batch({"lang": [language], "profile": [profile]})

        labelled = docs.select(col("lang").cast("string"), text()).where(
            "lang IS NOT NULL"
        )
        if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        totals = (
            map_partition_blocks(
                labelled, sum_partition_profiles, "lang string, profile array<double>"
            )
            .select("lang", posexplode("profile").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
        )
        table = totals.toArrow().sort_by(
            [("lang", "ascending"), ("dimension", "ascending")]
        )
        prototypes = table["value"].to_numpy().reshape(-1, config.dimensions)
        return cls(config, table["lang"].unique().to_pylist(), prototypes)

    def predict(self, spark: SparkSession, text_col: Column) -> Column:
        """Return a struct of the predicted ``lang`` and its cosine ``score``, clipped to [0, 1].

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model had no
        training data. Ties go to the language whose name sorts first.
        """
        config = self.space
        labels = pa.array([*self.languages, UNDETERMINED])
        unit_prototypes = spark.sparkContext.broadcast(_normalize_rows(self.prototypes))

        def predict_block(texts: TextBlock) -> pa.StructArray:
            profiles = _normalize_rows(config.profiles(texts, np.arange(len(texts))))
            # Append a sentinel score that wins the argmax over cosines only for texts without letters.
            undetermined = np.where(profiles.any(axis=1), -2, 2)
            similarities = np.column_stack(
                [profiles @ unit_prototypes.value.T, undetermined]
            ).round(12)
            best_indices = similarities.argmax(axis=1)
            score = np.where(
                best_indices == len(labels) - 1,
                0.0,
                similarities.max(axis=1).clip(0, 1),
            )
            return to_struct_array(lang=labels.take(best_indices), score=score)

        return apply_block_udf(predict_block, "lang string, score double", text_col)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    # The vectors are integer-valued, so only the zero vector has a norm below 1.
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _encode_characters(
    texts: TextBlock, ngram_size: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the block's alphabet, and the alphabet index and text index of each letter or space.

    Texts are space-padded so that even one letter fills an n-gram. Texts without letters are dropped.
    """
    padding = " " * max(ngram_size - 2, 1)
    decoded = [f"{padding}{raw_text.decode(errors='replace')} " for raw_text in texts]
    offsets = lengths_to_offsets([len(padded_text) for padded_text in decoded])
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )

    alphabet = {" ": 0}
    char_id_lookup = np.zeros(code_points.max() + 1, np.int32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if chr(code_point).isalpha():
            char_id_lookup[code_point] = alphabet.setdefault(
                chr(code_point).lower()[0], len(alphabet)
            )
    char_ids = char_id_lookup[code_points]

    is_letter = char_ids > 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1, None] + np.arange(len(padding))] = True
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter, offsets[:-1]), np.diff(offsets)
    )
    return (
        list(alphabet),
        char_ids[keep_mask],
        offsets_to_parent_indices(offsets)[keep_mask],
    )
