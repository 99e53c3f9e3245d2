"""Tokenization with a public vocabulary that matches its library's output exactly while minimizing merges.

Before any task starts, each vocabulary entry is encoded on its own. Entries that encode to a single token are
*whole tokens*: a pre-token that matches one skips merging. All other pre-tokens go through the library's
merges, and the results are stored in a bounded cache to avoid re-encoding duplicates.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bestiary.llm.ragged import as_binary, from_binary, lengths_to_offsets

_MAX_CACHED_STRINGS = 600_000
_ID_BYTES = 4

# The split pattern of word-level vocabularies, as it appears in their tokenizer files.
_WORD_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin-1 versions of the word-level and byte-level patterns. In both, a pre-token never spans a visible character
# followed by a space, or a letter followed by one of _MARKS.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_NUMBERS = "0-9²³¹¼-¾"
_MARKS = ".,\n"
_WORD_LEVEL_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\s{_LETTERS}{_NUMBERS}]+"
)
_BYTE_LEVEL_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^\s{_LETTERS}{_NUMBERS}]+|\s+(?!\S)|\s+"

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
_NON_PLAIN_LATIN_PATTERN = re.compile(r"[^\t\n\r\x20-\x7E\xA1-\xFF]")

# Appending this normalizer spec to a SentencePiece model disables its character map, dummy prefix and trimming.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class Vocabulary(ABC):
    """Encodes batches of texts without special tokens. Ids are little-endian unsigned 32-bit integers."""

    whole_tokens: dict[str, bytes]

    def count(self, texts: pa.Array) -> np.ndarray:
        encodings, segment_indices, offsets = self._encode_distinct(texts)
        lengths = (
            np.fromiter(map(len, encodings), np.int64, len(encodings)) // _ID_BYTES
        )
        return np.diff(lengths_to_offsets(lengths[segment_indices])[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        encodings, segment_indices, offsets = self._encode_distinct(texts)
        ids, id_offsets = from_binary(
            pa.array(encodings, pa.large_binary()).take(segment_indices), "<u4"
        )
        return ids, id_offsets[offsets]

    def _encode_distinct(
        self, texts: pa.Array
    ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        segments, offsets = self._segments(texts)
        encoded = segments.dictionary_encode()
        encoding_cache = self._known
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(encoding_cache) > _MAX_CACHED_STRINGS:
            encoding_cache.clear()
        encodings = list(map(encoding_cache.get, distinct))
        cache_misses = [i for i, ids in enumerate(encodings) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_segments([distinct[i] for i in cache_misses]),
            strict=True,
        ):
            encodings[i] = encoding_cache[distinct[i]] = ids
        return encodings, encoded.indices.to_numpy(), offsets

    @cached_property
    def _known(self) -> dict[str, bytes]:
        return {}

    @abstractmethod
    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable segments and return them with the per-text offsets."""

    @abstractmethod
    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        """Return the packed token ids of each segment."""


class _SentencePieceVocabulary(Vocabulary):
    def __init__(self, model: bytes) -> None:
        self._normalizer = SentencePieceProcessor(model_proto=model)
        self._merger = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALIZER_SPEC
        )
        strings = [
            piece.replace("▁", " ")
            for piece in self._merger.id_to_piece(list(range(len(self._merger))))
        ]
        self._spaces_end_merges = not any(
            " " in string.lstrip(" ") for string in strings
        )
        vocab_encodings = zip(strings, self._merge(strings), strict=True)
        self.whole_tokens = {
            text: ids for text, ids in vocab_encodings if len(ids) == _ID_BYTES
        }

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalized = [
            self._normalizer.normalize(text or "").replace("▁", " ")
            for text in texts.to_pylist()
        ]
        return _split_texts(pa.array(normalized, pa.string()), self._spaces_end_merges)

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        merged = iter(
            self._merge(
                [segment for segment in segments if segment not in self.whole_tokens]
            )
        )
        return [self.whole_tokens.get(segment) or next(merged) for segment in segments]

    def _merge(self, pre_tokens: list[str]) -> list[bytes]:
        return (
            [_as_bytes(ids) for ids in self._merger.encode(pre_tokens, num_threads=1)]
            if pre_tokens
            else []
        )


class _HuggingFaceVocabulary(Vocabulary):
    """Pre-tokenizes plain Latin text directly, as it is stable across Unicode versions; the library handles the rest."""

    def __init__(self, tokenizer_json: str) -> None:
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(tokenizer_json)
        pattern, self._lower_case = _detect_split_pattern(config)
        self._pattern = pattern and re.compile(pattern)
        added_token_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._needs_library = re.compile(
            "|".join([_NON_PLAIN_LATIN_PATTERN.pattern, *added_token_patterns])
            if self._pattern
            else ""
        )
        suffix = config["model"].get("end_of_word_suffix") or ""
        raw_tokens = (
            token.removesuffix(suffix).translate(_UNICODE_TO_BYTE)
            for token in self._library.get_vocab()
        )
        strings = {
            raw_token.encode("latin-1", "ignore").decode(errors="ignore")
            for raw_token in raw_tokens
        }
        self.whole_tokens = {
            text: ids
            for text in strings
            if pattern and len(ids := self._merge(text)) == _ID_BYTES
        }

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return (
            _split_texts(texts, True, _MARKS)
            if self._pattern
            else _split_texts(texts, False)
        )

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        encodings = []
        needs_library = self._needs_library.search
        whole_tokens = self.whole_tokens
        for segment in segments:
            if needs_library(segment):
                ids = _as_bytes(
                    self._library.encode(segment, add_special_tokens=False).ids
                )
            else:
                pre_tokens = self._pattern.findall(
                    segment.lower() if self._lower_case else segment
                )
                ids = b"".join(
                    [whole_tokens.get(text) or self._merge(text) for text in pre_tokens]
                )
            encodings.append(ids)
        return encodings

    def _merge(self, pre_token: str) -> bytes:
        is_ascii_alnum = pre_token.isascii() and pre_token.isalnum()
        byte_level_text = (
            pre_token
            if is_ascii_alnum
            else pre_token.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        )
        return _as_bytes(
            [token.id for token in self._library.model.tokenize(byte_level_text)]
        )


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a SentencePiece ``.model`` or Hugging Face ``.json`` file. Bare filenames fall back to $TOKENIZER_DIR.

    Only the driver reads the file; tasks receive the loaded vocabulary.
    """
    path = Path(path)
    return _load(
        Path(os.environ["TOKENIZER_DIR"], path)
        if len(path.parts) == 1 and not path.exists()
        else path
    )


@cache
def _load(path: Path) -> Vocabulary:
    if path.suffix not in (".model", ".json"):
        raise ValueError(f"{path} is neither a .model nor a .json file")
    return (
        _SentencePieceVocabulary(path.read_bytes())
        if path.suffix == ".model"
        else _HuggingFaceVocabulary(path.read_text("utf-8"))
    )


def _detect_split_pattern(config: dict) -> tuple[str | None, bool]:
    """Return the tokenizer's split pattern (None for unrecognized configurations) and whether it lowercases."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_plain_added_tokens = not any(
        set(token["content"]) & {" ", *_MARKS}
        or any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        for token in config["added_tokens"]
    )
    byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    }
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_LEVEL_SPLIT},
        "behavior": "Removed",
        "invert": True,
    }
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    expected_normalizers = [{"type": "NFC"}, collapse_whitespace, {"type": "Lowercase"}]
    if (
        has_plain_added_tokens
        and not normalizer
        and pre_tokenizer == {**byte_level, "use_regex": True}
    ):
        return _BYTE_LEVEL_PATTERN, False
    has_expected_normalizers = normalizer == {
        "type": "Sequence",
        "normalizers": expected_normalizers,
    }
    if (
        has_plain_added_tokens
        and has_expected_normalizers
        and pre_tokenizer.get("pretokenizers") == [word_split, byte_level]
    ):
        return _WORD_LEVEL_PATTERN, True
    return None, False


def _split_texts(
    texts: pa.Array, split_on_spaces: bool, delimiters: str = ""
) -> tuple[pa.Array, np.ndarray]:
    """Split at text boundaries, before ``delimiters`` that follow a-z, and optionally at spaces after non-whitespace."""
    data, text_offsets = from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        suffixes = (
            data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
        )
        is_boundary[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = (
            False
        )
    for delimiter in delimiters.encode():
        is_boundary[1:-1] |= (data[1:] == delimiter) & (data[:-1] - np.uint8(0x61) < 26)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_binary(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def _as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()
