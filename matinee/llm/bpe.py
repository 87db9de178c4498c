"""Byte-level BPE encoding and decoding that produces the same token ids as the ``tokenizers`` library.

Neither operation requires a shuffle. Each task merges every distinct word once, using the segment
trees in ``merge_trees``, and stores the results in a bounded cache.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matinee.kernels import arrays
from matinee.llm.batches import (
    to_list_array,
    concat_utf8_bytes,
    find_string_indices,
    value_lengths,
    batch_struct_udf,
    segment_sums,
    expand_struct,
)
from matinee.llm.merge_trees import REMOVED, MergeTable
from matinee.llm.pre_tokens import PreTokenizer, byte_alphabet

MAX_REMEMBERED_IDS = 2_500_000


def encode(df: DataFrame, tokenizer: "BytePairTokenizer") -> DataFrame:
    """Add or replace ``ids`` with the token ids of the full ``text``. Null or empty text yields an empty list."""
    return expand_struct(
        df,
        batch_struct_udf(
            lambda texts: (tokenizer.encode(texts),), "ids array<int>", "text"
        ),
    )


def decode(df: DataFrame, tokenizer: "BytePairTokenizer") -> DataFrame:
    """Add or replace ``decoded`` with the text of ``ids``. Null lists and null or unknown ids decode to empty text."""
    return expand_struct(
        df,
        batch_struct_udf(lambda ids: (tokenizer.decode(ids),), "decoded string", "ids"),
    )


def round_trip(df: DataFrame, tokenizer: "BytePairTokenizer") -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass to show each text as a model would receive it."""

    def encode_and_decode(texts):
        ids = tokenizer.encode(texts)
        return ids, tokenizer.decode(ids)

    return expand_struct(
        df,
        batch_struct_udf(encode_and_decode, "ids array<int>, decoded string", "text"),
    )


class BytePairTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    Special tokens are never inserted, but are recognised in the input text and preserved when decoding.
    The file's truncation and padding settings are ignored.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        self._decoder = (config["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or self._decoder not in (None, "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.pre_tokenizer = PreTokenizer(config)
        vocabulary = model["vocab"]
        alphabet = byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array([vocabulary[char] for char in alphabet])
        self._final_ids = np.array([vocabulary[char + suffix] for char in alphabet])
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        self._spellings = self._spell(vocabulary | self.pre_tokenizer.added)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        chunks, n_chunks = self.pre_tokenizer.chunks(texts)
        chunks = chunks.dictionary_encode()
        cache_indices = self._remember(chunks.dictionary)[chunks.indices.to_numpy()]
        starts = self._edges[cache_indices]
        lengths = self._edges[cache_indices + 1] - starts
        return to_list_array(
            self._ids[arrays.concat_ranges(starts, lengths)],
            segment_sums(lengths, n_chunks),
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Tokens are joined with spaces if the file declares no decoder."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        n_valid = segment_sums(
            tokens.is_valid().to_numpy(zero_copy_only=False), value_lengths(id_lists)
        )
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), n_valid), b"" if self._decoder else b" "
        )
        return [data.decode(errors="replace") for data in joined.to_pylist()]

    def merge(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each chunk, apply the BPE merges and return its token ids."""
        is_plain = self.pre_tokenizer.is_plain(chunks)
        pre_tokens, counts = self.pre_tokenizer.split_plain(chunks.filter(is_plain))
        fallback_splits = [
            self.pre_tokenizer.split(chunk)
            for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        fallback_tokens = [token for tokens in fallback_splits for token in tokens]
        added_token_ids = {
            i: token
            for i, token in enumerate(fallback_tokens, len(pre_tokens))
            if isinstance(token, int)
        }
        fallback_tokens = pa.array(
            [b"?" if isinstance(token, int) else token for token in fallback_tokens],
            pa.string(),
        )
        pre_tokens = pa.concat_arrays([pre_tokens, fallback_tokens])
        counts = np.append(counts, np.fromiter(map(len, fallback_splits), np.int64))

        data = np.frombuffer(concat_utf8_bytes(pre_tokens), np.uint8)
        lengths = value_lengths(pre_tokens)
        symbols = self._inner_ids[data]
        last_byte_idx = np.cumsum(lengths) - 1
        symbols[last_byte_idx] = self._final_ids[data[last_byte_idx]]
        symbols[last_byte_idx[list(added_token_ids)]] = list(added_token_ids.values())
        symbols = self._merges.apply(symbols, lengths)
        keep_mask = symbols != REMOVED
        merged = to_list_array(
            symbols[keep_mask].astype(np.int32),
            segment_sums(keep_mask, segment_sums(lengths, counts)),
        )
        return merged.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        if len(self._ids) > MAX_REMEMBERED_IDS:
            self._forget()
        cache_indices = find_string_indices(chunks, self._known)
        cache_misses = chunks.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        merged = self.merge(cache_misses)
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._edges = np.append(
            self._edges, len(self._ids) + np.cumsum(value_lengths(merged))
        )
        self._ids = np.append(self._ids, merged.flatten().to_numpy())
        return cache_indices

    def _forget(self) -> None:
        self._known, self._edges, self._ids = (
            pa.array([], pa.string()),
            np.zeros(1, np.int64),
            np.zeros(0, np.int32),
        )

    def _spell(self, vocabulary: dict[str, int]) -> pa.Array:
        """Build the lookup table from token id to decoded bytes, with null for unused ids."""
        char_to_byte = (
            {char: byte for byte, char in enumerate(byte_alphabet())}
            if self._decoder
            else {}
        )
        id_to_bytes = [None] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
        return pa.array(id_to_bytes, pa.binary())
