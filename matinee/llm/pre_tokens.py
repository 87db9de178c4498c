"""Pre-tokenize text as configured in a byte-level BPE tokenizer file."""

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from matinee.kernels import arrays
from matinee.llm.batches import concat_utf8_bytes, value_lengths
from matinee.llm.words import split_words

# The split regex of word-level tokenizers, and their normalizer that collapses whitespace to a single space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# Visible ASCII except the apostrophe, plus Latin letters that are NFC-stable and have a one-to-one lowercase mapping.
PLAIN_CHUNK_PATTERN = "^ ?[!-&(-~À-ÖØ-öø-įı-ɏ]+$"

LETTER, DIGIT, SIGN, SPACE = range(4)
BYTE_TO_CLASS = np.full(256, LETTER, np.uint8)
BYTE_TO_CLASS[list(string.digits.encode())] = DIGIT
BYTE_TO_CLASS[list(string.punctuation.encode())] = SIGN
BYTE_TO_CLASS[ord(" ")] = SPACE


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte. Visible bytes map to themselves, the rest to U+0100 and up."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def split_texts(texts: pa.Array, find_boundaries) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the start bytes flagged by ``find_boundaries`` and return the parts and the count per text."""
    texts = texts.fill_null("")
    data = concat_utf8_bytes(texts)
    lengths = value_lengths(texts)
    is_boundary = np.append(find_boundaries(np.frombuffer(data, np.uint8)), True)
    is_boundary[arrays.start_offsets(lengths)] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return parts, np.diff(np.searchsorted(offsets, np.cumsum(lengths)), prepend=0)


class PreTokenizer:
    """Applies the normalizer, pre-tokenizer and added tokens configured in a tokenizer file.

    Texts are first split into *chunks* at whitespace that no pre-token can span, so each distinct chunk
    is pre-tokenized only once. Plain chunks take a vectorized fast path. All others fall back to the
    ``tokenizers`` library, whose Unicode version differs from Python's.
    """

    def __init__(self, spec: dict):
        normalizers = _get_pipeline_steps(spec["normalizer"], "normalizers")
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._keeps_space = _keeps_space(
            _get_pipeline_steps(spec["pre_tokenizer"], "pretokenizers")
        )
        self._lowercase = {"type": "Lowercase"} in normalizers
        supported_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}] + [
            COLLAPSE_WHITESPACE_NORMALIZER
        ] * (not self._keeps_space)
        unsupported_flags = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
            normalizers
        )
        if any(step not in supported_normalizers for step in normalizers):
            raise ValueError(
                "Only NFC, lower-casing and the collapsing of dropped white space are supported"
            )
        if any(
            token[flag] or re.search(r"\s", token["content"])
            for token in spec["added_tokens"]
            for flag in unsupported_flags
        ):
            raise ValueError(
                "Added tokens must be matched literally, and hold no white space"
            )
        added_regex = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(
            f"({added_regex})" if added_regex else r"[^\s\S]"
        )
        pipeline_spec = spec | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(pipeline_spec))
        self._byte_of = {char: byte for byte, char in enumerate(byte_alphabet())}

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all chunks in order and the chunk count per text. A null text has no chunks."""
        return (
            split_texts(texts, _spaces_after_visible_ascii)
            if self._keeps_space
            else split_words(texts)
        )

    def is_plain(self, chunks: pa.Array) -> np.ndarray:
        """Return a boolean mask of the chunks that ``split_plain`` supports."""
        matches_plain, has_added_token = (
            pc.match_substring_regex(chunks, pattern)
            for pattern in (PLAIN_CHUNK_PATTERN, self._added_pattern.pattern)
        )
        return pc.and_not(matches_plain, has_added_token).to_numpy(zero_copy_only=False)

    def split_plain(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split plain chunks into letter, digit and punctuation pre-tokens and return them with the count per chunk."""

        def find_boundaries(data):
            byte_class = BYTE_TO_CLASS[data]
            prev_class = np.roll(byte_class, 1)
            return (
                (byte_class != prev_class) & (prev_class != SPACE)
                if self._keeps_space
                else (byte_class != prev_class) | (byte_class == DIGIT)
            )

        return split_texts(
            pc.utf8_lower(chunks) if self._lowercase else chunks, find_boundaries
        )

    def split(self, chunk: str) -> list[bytes | int]:
        """Split any chunk into UTF-8 encoded pre-tokens. Added tokens are returned as their ids."""
        pre_tokens = []
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        for part in self._added_pattern.split(chunk):
            if part in self.added:
                pre_tokens.append(self.added[part])
            else:
                pieces = pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(part) if normalizer else part
                )
                pre_tokens += (
                    bytes(map(self._byte_of.get, piece)) for piece, _ in pieces
                )
        return pre_tokens


def _spaces_after_visible_ascii(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a visible ASCII character, which always start a whitespace run."""
    return (data == ord(" ")) & np.roll((data > ord(" ")) & (data <= ord("~")), 1)


def _get_pipeline_steps(config: dict | None, steps_key: str) -> list[dict]:
    return [] if config is None else config.get(steps_key, [config])


def _keeps_space(steps: list[dict]) -> bool:
    """Return True if pre-tokens keep their leading space, or False if they are bare words and single digits."""
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == WORD_PATTERN
        ):
            return False
    raise ValueError(
        "The pre-tokenizer must be ByteLevel, alone or after a Split that keeps WORD_PATTERN's matches"
    )
