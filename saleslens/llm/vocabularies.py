"""Pretrained tiktoken, Hugging Face and SentencePiece tokenizers that report character spans.

Each tokenizer is serialised with its vocabulary, so executors need no local files. Texts are
encoded without truncation or added special tokens, and special token names are treated as plain text.
"""

import base64
from abc import ABC, abstractmethod
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import tiktoken

from saleslens.llm.texts import TextBlock, lengths_to_offsets, offsets_to_parent_indices

# Pre-tokenization pattern for byte-level BPE. The atomic group does not affect the matches; it
# prevents a regex stack overflow on runs of millions of whitespace characters.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{256})*\s+(?!\S)|\s+"

# Token starts and ends in code points relative to the block, plus offsets grouping tokens by text.
TokenSpans = tuple[np.ndarray, np.ndarray, np.ndarray]


class Tokenizer(ABC):
    """Base class for a vocabulary and its encoding rules."""

    @staticmethod
    def from_file(path: str) -> "Tokenizer":
        """Load a local ``.tiktoken`` rank file, ``tokenizers`` JSON or SentencePiece model."""
        match Path(path).suffix:
            case ".tiktoken":
                return Tokenizer.from_rank_file(path)
            case ".json":
                return HuggingFaceTokenizer(Path(path).read_text(encoding="utf-8"))
            case ".model":
                return SentencePieceTokenizer(Path(path).read_bytes())
        raise ValueError(f"{path} is no .tiktoken, .json or .model file")

    @staticmethod
    def from_rank_file(path: str, pattern: str = SPLIT_PATTERN) -> "RankTokenizer":
        """Load a local file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return RankTokenizer(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @abstractmethod
    def spans(self, texts: TextBlock) -> TokenSpans:
        """Return each token's character span, including partially covered multi-byte characters."""


class RankTokenizer(Tokenizer):
    """A byte-level BPE tokenizer. Encoding is lossless, so spans are derived from token lengths."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks, self._pattern = ranks, pattern
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]
        self._encoding = None

    def token_lengths(self, text: str) -> np.ndarray:
        """Return the byte length of each token in the text."""
        self._encoding = self._encoding or tiktoken.Encoding(
            "ranks",
            pat_str=self._pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        return (
            self._lengths[self._encoding.encode_to_numpy(text)]
            if text
            else self._lengths[:0]
        )

    def spans(self, texts: TextBlock) -> TokenSpans:
        lengths = [self.token_lengths(text.decode()) for text in texts]
        byte_offsets = lengths_to_offsets(np.concatenate(lengths))
        byte_to_char = texts.characters_before()
        offsets = lengths_to_offsets([len(tokens) for tokens in lengths])
        return (
            byte_to_char[byte_offsets[:-1] + 1] - 1,
            byte_to_char[byte_offsets[1:]],
            offsets,
        )


class HuggingFaceTokenizer(Tokenizer):
    """A tokenizer backed by ``tokenizers``, which maps normalised text back to original offsets."""

    def __init__(self, definition: str):
        self._definition, self._encoder = definition, None

    def spans(self, texts: TextBlock) -> TokenSpans:
        if self._encoder is None:
            import tokenizers

            self._encoder = tokenizers.Tokenizer.from_str(self._definition)
            self._encoder.encode_special_tokens = True
            # The post-processor would add special tokens and trim whitespace from token spans.
            self._encoder.post_processor = None
            self._encoder.no_truncation()
            self._encoder.no_padding()
        return _to_block_spans(
            texts, [self._encoder.encode(text.decode()).offsets for text in texts]
        )


class SentencePieceTokenizer(Tokenizer):
    """A tokenizer backed by a SentencePiece model."""

    def __init__(self, model: bytes):
        self._model, self._encoder = model, None

    def spans(self, texts: TextBlock) -> TokenSpans:
        if self._encoder is None:
            import sentencepiece

            self._encoder = sentencepiece.SentencePieceProcessor(
                model_proto=self._model
            )
        encoded = (
            self._encoder.encode(text.decode(), out_type="offset_mapping")
            for text in texts
        )
        return _to_block_spans(texts, [tokens["offsets"] for tokens in encoded])


def _to_block_spans(
    texts: TextBlock, spans: Sequence[Sequence[tuple[int, int]]]
) -> TokenSpans:
    """Convert text-relative spans to block-relative spans.

    Tokenizers report empty spans for inserted word-boundary markers and for the leading bytes of a
    character. These are mapped to the next character, or to the text's last one if none follows.
    """
    offsets = lengths_to_offsets([len(text_spans) for text_spans in spans])
    starts, ends = np.concatenate(
        [np.array(text_spans, np.int64).reshape(-1, 2) for text_spans in spans]
    ).T
    text_offsets = texts.characters_before()[texts.offsets]
    text_indices = offsets_to_parent_indices(offsets)
    starts = np.minimum(
        text_offsets[text_indices] + starts, text_offsets[text_indices + 1] - 1
    )
    return starts, np.maximum(text_offsets[text_indices] + ends, starts + 1), offsets
