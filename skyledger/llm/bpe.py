"""Byte-level byte-pair encoding (BPE), vectorized over batches of texts.

Each task pre-tokenizes its partition into words, a few megabytes at a time, and deduplicates them. An inverted index
maps each token pair to the positions where it occurs. Merges are applied in rank order, each at all of its positions at
once, and only the pairs adjacent to a merge are reindexed. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import WHITESPACE
from skyledger.llm.support.arrays import list_array, offsets, iter_slices, make_text_udf

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. tiktoken pre-tokenizes with that version, so it treats them as symbols.
_NEWER_UNICODE_CHARS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003ffff]"
)
_COMPAT_SPLIT_PATTERN = "(?V1)" + regex.sub(
    r"\\p\{.\}", rf"[\g<0>--{_NEWER_UNICODE_CHARS}]", SPLIT_PATTERN
)

_SENTINEL = np.iinfo(np.int32).max
_MERGE_BATCH_BYTES = 8 << 20
_SPLIT_BATCH_BYTES = 1 << 16
_DECODE_BATCH_ROWS = 512
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256), [char.encode()[-1] for char in WHITESPACE]
)


class Vocabulary:
    """Byte-level BPE vocabulary. A token's index is both its ID and the rank of the merge that produces it."""

    def __init__(self, tokens: Sequence[bytes | None]):
        self.tokens = pa.array(tokens, pa.binary())
        token_to_id = {token: rank for rank, token in enumerate(tokens) if token}
        if any(bytes([byte]) not in token_to_id for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (
                token_to_id[token[:split_pos]] << 32 | token_to_id[token[split_pos:]],
                rank,
            )
            for token, rank in token_to_id.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in token_to_id and token[split_pos:] in token_to_id
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _SENTINEL)]
        ).T.copy()

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each pair, or ``_SENTINEL`` (greater than any rank) if it has no merge."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _SENTINEL
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token IDs, without truncation or special tokens. Null or empty text returns an empty array.

    This is a column expression, so other columns, duplicate rows and empty DataFrames are unaffected.
    """
    return make_text_udf(
        partial(_encode_batch, vocabulary), "array<int>", _MERGE_BATCH_BYTES
    )(F.make_valid_utf8(text))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode each array of token IDs to bytes; cast to string to get text. Null arrays and null IDs produce no bytes.

    An out-of-vocabulary ID raises an error, since it means the text was encoded with a different vocabulary.
    """
    return F.arrow_udf(lambda id_lists: _decode_batch(vocabulary, id_lists), "binary")(
        token_ids
    )


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of the ``token_ids`` from ``encode`` and their ``decoded`` bytes.

    Two separate columns would require two Python workers per task and send all token IDs to the second one.
    """

    def decode_to_struct(id_lists):
        return pa.StructArray.from_arrays(
            [id_lists, _decode_batch(vocabulary, id_lists)], ["token_ids", "decoded"]
        )

    decode_udf = F.arrow_udf(decode_to_struct, "token_ids array<int>, decoded binary")
    return decode_udf(encode(text, vocabulary))


def _encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    segments = _split_before_spaces(texts)
    dict_encoded_segments = pc.dictionary_encode(segments.values)
    words = _words(dict_encoded_segments.dictionary)
    dict_encoded_words = pc.dictionary_encode(words.values)
    word_tokens = _MergeState(dict_encoded_words.dictionary, vocabulary).run()
    segment_tokens = _joined(
        word_tokens.take(dict_encoded_words.indices), words.offsets
    )
    return _joined(segment_tokens.take(dict_encoded_segments.indices), segments.offsets)


def _words(texts: pa.Array) -> pa.ListArray:
    """Pre-tokenize texts into words. The base pattern is faster, and equivalent unless newer Unicode is present."""
    has_newer_chars = pc.any(
        pc.match_substring_regex(texts, _NEWER_UNICODE_CHARS)
    ).as_py()
    split_words = regex.compile(
        _COMPAT_SPLIT_PATTERN if has_newer_chars else SPLIT_PATTERN
    ).findall
    batches = (
        texts[row_slice].to_numpy(zero_copy_only=False)
        for row_slice in iter_slices(texts, _SPLIT_BATCH_BYTES)
    )
    return pa.concat_arrays(
        [pa.array(map(split_words, batch), pa.list_(pa.binary())) for batch in batches]
    )


def _decode_batch(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.Array:
    decoded = [vocabulary.tokens[:0]]
    for start in range(0, len(id_lists), _DECODE_BATCH_ROWS):
        batch = id_lists[start : start + _DECODE_BATCH_ROWS]
        token_bytes = vocabulary.tokens.take(batch.flatten()).fill_null(b"")
        decoded.append(
            pc.binary_join(
                list_array(token_bytes, batch.value_lengths().fill_null(0).to_numpy()),
                b"",
            )
        )
    return pa.concat_arrays(decoded)


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split before each space known to follow non-whitespace. No word spans a split, and most segments repeat."""
    flat_bytes, text_offsets = _flatten_bytes(texts.fill_null(""))
    before_space = np.flatnonzero(flat_bytes[1:] == ord(" "))
    is_boundary = np.zeros(len(flat_bytes) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        before_space[~_IS_WHITESPACE_END_BYTE[flat_bytes[before_space]]] + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(flat_bytes)
    )
    return list_array(segments, np.diff(np.searchsorted(boundaries, text_offsets)))


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate all values into one byte array and return it with the value offsets."""
    concatenated = pc.binary_join(
        list_array(values.cast(pa.binary()), [len(values)]), b""
    )[0]
    return np.frombuffer(concatenated.as_buffer(), np.uint8), offsets(
        pc.binary_length(values).to_numpy()
    )


def _joined(lists: pa.ListArray, group_offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


class _MergeState:
    """BPE merge state for a batch of words: one doubly linked list of symbols, with sentinels around each word."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        # A word already in the vocabulary is emitted as a single token, even if the merges would not produce it.
        whole_word_ids = pc.index_in(words, vocabulary.tokens)
        flat_bytes, word_offsets = _flatten_bytes(
            pc.if_else(whole_word_ids.is_valid(), b" ", words)
        )
        self._starts = word_offsets + np.arange(1, len(word_offsets) + 1)
        self._symbols = symbols = np.insert(
            vocabulary.byte_ids[flat_bytes], word_offsets, _SENTINEL
        )
        symbols[self._starts[np.flatnonzero(whole_word_ids.is_valid())]] = (
            whole_word_ids.drop_null()
        )

        positions = np.arange(len(symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pair_ranks = vocabulary.merged(symbols, np.roll(symbols, -1)).astype(
            np.int32
        )
        self._positions_by_rank: dict[int, list[np.ndarray]] = {}
        self._waiting_ranks: list[int] = []
        self._index(positions)

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token IDs for each word."""
        while self._waiting_ranks:
            rank = heapq.heappop(self._waiting_ranks)
            indexed_positions = np.concatenate(
                self._positions_by_rank.pop(rank), dtype=np.intp
            )
            valid_positions = np.sort(
                indexed_positions[self._pair_ranks[indexed_positions] == rank]
            )
            if len(valid_positions):
                self._merge(rank, valid_positions[_find_run_starts(valid_positions)])
        token_positions = np.flatnonzero(self._symbols != _SENTINEL)
        return list_array(
            self._symbols[token_positions],
            np.diff(np.searchsorted(token_positions, self._starts)),
        )

    def _index(self, positions: np.ndarray) -> None:
        positions = positions[self._pair_ranks[positions] != _SENTINEL]
        entries = np.sort(
            self._pair_ranks[positions].astype(np.int64) << 32 | positions
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        run_starts = _find_run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[run_starts].tolist(), run_starts, [*run_starts[1:], len(ranks)]
        ):
            if rank not in self._positions_by_rank:
                heapq.heappush(self._waiting_ranks, rank)
            self._positions_by_rank.setdefault(rank, []).append(positions[start:end])

    def _merge(self, rank: int, candidate_positions: np.ndarray) -> None:
        left_pos = self._without_overlaps(candidate_positions)
        right_pos = self._after[left_pos].astype(np.intp)
        prev_pos = self._before[left_pos].astype(np.intp)
        next_pos = self._after[right_pos].astype(np.intp)
        merged_id = np.int64(rank)
        follows_merge = np.concatenate([[False], right_pos[:-1] == prev_pos[1:]])
        left_ranks = self._vocabulary.merged(
            np.where(follows_merge, rank, self._symbols[prev_pos]), merged_id
        )
        right_ranks = self._vocabulary.merged(merged_id, self._symbols[next_pos])

        creates_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if creates_lower_rank.any():
            # A new lower-rank pair takes priority, so defer the remaining merges in the same word.
            word_indices = np.searchsorted(self._starts, left_pos, "right")
            can_merge = word_indices != np.append(
                0, np.maximum.accumulate(word_indices * creates_lower_rank)[:-1]
            )
            left_pos = left_pos[can_merge]
            right_pos = right_pos[can_merge]
            next_pos = next_pos[can_merge]
            left_ranks = left_ranks[can_merge]
            right_ranks = right_ranks[can_merge]
            self._index(candidate_positions)

        (
            self._symbols[left_pos],
            self._symbols[right_pos],
            self._pair_ranks[right_pos],
        ) = (rank, _SENTINEL, _SENTINEL)
        self._after[left_pos], self._before[next_pos], self._pair_ranks[left_pos] = (
            next_pos,
            left_pos,
            right_ranks,
        )
        prev_pos = self._before[left_pos]
        self._pair_ranks[prev_pos] = left_ranks
        self._index(np.concatenate([prev_pos, left_pos]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run such as ``aaaaa``, keep every other pair starting from the left."""
        overlapping = self._after[positions[:-1]] == positions[1:]
        if not overlapping.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlapping), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start.nonzero()[0]
