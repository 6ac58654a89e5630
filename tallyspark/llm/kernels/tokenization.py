"""Tokenize text with the `tokenizers` library, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyspark.llm.kernels.arrays import lengths_to_bounds, concat_ranges, segment_sums
from tallyspark.llm.kernels.batches import bytes_and_bounds, to_string_array
from tallyspark.llm.kernels.words import hash_bytes

# A segment the pre-tokenizer never splits: an optional space, then Latin or Cyrillic letters.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"


class Encoder:
    """Caching encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE never merges across word boundaries, so texts are split there and each segment's
    token ids are cached in a hash table with `slots` entries, keyed by 64-bit hash. The cache is
    cleared when it fills up. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str, slots: int = 1 << 21):
        # Each task has one core, so a thread pool would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _is_plain_byte_level(self._tokenizer)
        if self._by_pieces and hasattr(self._tokenizer.model, "_resize_cache"):
            # The hash table below replaces the model's word cache, which is never freed.
            self._tokenizer.model._resize_cache(0)
        self._sign_of_byte = _bytes_to_unicode()
        # Each slot holds a segment's hash and the offset and length of its ids in `_known_ids`.
        self._hashes = np.zeros(slots, np.uint64)
        self._spans = np.zeros((slots, 2), np.uint32)
        self._known_ids = array("I")
        self._known_pieces = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text token counts. Null texts have no tokens."""
        texts = texts.fill_null("")
        if not self._by_pieces:
            return self._tokenized(texts)
        data, text_bounds = bytes_and_bounds(texts)
        is_split = _safe_split_mask(data)
        is_split[text_bounds] = True
        bounds = np.flatnonzero(is_split)
        batch_size = len(self._hashes) // 8
        batches = [
            self._recall(data, bounds[i : i + batch_size + 1])
            for i in range(0, len(bounds), batch_size)
        ]
        ids, lengths = map(np.concatenate, zip(*batches))
        return ids, segment_sums(lengths, np.searchsorted(bounds, text_bounds))

    def _tokenized(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = array("I"), array("q")
        for text in texts.to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            counts.append(len(encoding))
        return np.asarray(ids), np.asarray(counts)

    def _recall(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each segment's token ids and token count, populating the cache on a miss."""
        if (
            max(self._known_pieces, len(self._known_ids) // 6)
            > len(self._hashes) * 2 // 3
        ):
            self._hashes[:] = self._spans[:] = 0
            self._known_ids, self._known_pieces = array("I"), 0

        data = data[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        slots = self._claim_slots(
            np.maximum(hash_bytes(data, bounds[:-1], np.diff(bounds)), 1)
        )
        spans = self._spans.take(slots, axis=0)
        misses = np.flatnonzero(spans[:, 1] == 0)
        new_slots, first_indices = np.unique(slots[misses], return_index=True)
        self._learn(
            to_string_array(data, bounds).take(misses[first_indices]), new_slots
        )
        spans[misses] = self._spans[slots[misses]]
        starts, lengths = spans.T.astype(np.int64)
        return np.asarray(self._known_ids).take(concat_ranges(starts, lengths)), lengths

    def _claim_slots(self, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's slot by linear probing, inserting new hashes in the first empty slot."""
        slots = (hashes % np.uint64(len(self._hashes))).astype(np.int64)
        pending = np.flatnonzero(self._hashes.take(slots) != hashes)
        while len(pending):
            to_insert = pending[self._hashes[slots[pending]] == 0]
            self._hashes[slots[to_insert]] = hashes[to_insert]
            pending = pending[self._hashes[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._hashes)
        return slots

    def _learn(self, segments: pa.Array, slots: np.ndarray) -> None:
        is_word = pc.match_substring_regex(segments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for mask, tokenize in ((is_word, self._merged), (~is_word, self._tokenized)):
            ids, counts = tokenize(segments.filter(mask))
            starts = len(self._known_ids) + lengths_to_bounds(counts)[:-1]
            self._spans[slots[mask]] = np.column_stack([starts, counts])
            self._known_ids.frombytes(ids.tobytes())
        self._known_pieces += len(slots)

    def _merged(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize single words by calling the BPE model directly, which is twice as fast."""
        data, bounds = bytes_and_bounds(words)
        chars = self._sign_of_byte.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids = []
        counts = []
        for start, end in pairwise(bounds.tolist()):
            tokens = tokenize(chars[start:end])
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        return np.array(ids, dtype=np.uint32), np.array(counts, dtype=np.int64)


def _bytes_to_unicode() -> np.ndarray:
    """Map bytes to vocabulary code points: printable bytes to themselves, others to 256 and up."""
    is_printable = np.isin(
        np.arange(256), list(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    )
    return np.where(
        is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
    ).astype("<u2")


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and all(
            re.fullmatch("<[A-Za-z0-9_|/]+>", token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where the pre-tokenizer always splits, regardless of context.

    It splits between a letter and certain punctuation, before a space or line feed not preceded by
    whitespace, and between such a line feed and a letter. In UTF-8, all non-ASCII whitespace starts
    with the byte C2, E1, E2 or E3.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_line_feed = data == ord("\n")
    is_split = np.zeros(len(data) + 1, dtype=bool)
    is_split[1:-1] = ((data[1:] == ord(" ")) | is_line_feed[1:]) & (
        data[:-1] > ord(" ")
    )
    is_split[np.flatnonzero(data == 0xC2) + 2] = False
    is_split[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
    is_split[1:-1] |= is_split[:-2] & is_line_feed[:-1] & is_letter[1:]
    # Split between a letter and punctuation from "!" to ".". All characters with lead byte C3 are
    # letters except × and ÷.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_split[1:-1] |= is_letter[:-1] & (data[1:] >= ord("!")) & (data[1:] <= ord("."))
    return is_split
