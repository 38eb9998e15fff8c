"""Encode text as token IDs using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from nestlake.llm.workers import WorkerSingleton, iter_bounded_slices

# Element type of the token IDs packed into a binary ``ids`` column.
ID_TYPE = np.dtype("<u4")

_BYTES_PER_STEP = 4 << 20
_CACHE_BYTES = 32 << 20
_ID_LISTS = pa.list_(pa.uint32())

# The tokenizer's per-word throughput peaks on inputs of about this size.
_JOINED_BYTES = 1 << 10
# Candidate delimiters: characters that rarely appear as standalone words.
_DIVIDERS = "\x01^~|"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> "PerWorker[Encoder]":
    """Broadcast an encoder for the tokenizer file at ``path``. The file does not need to exist on executors."""
    return WorkerSingleton(spark, Encoder, Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Produces the same token IDs as ``tokenizers``, without added special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's IDs are the concatenation of its words' IDs. Each
    distinct word is then encoded once and stored in a bounded cache, which is several times faster. Cache
    misses are concatenated before encoding, since the overhead per input is about the cost of one word.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._by_word = self._drops_white_space()
        self._divider = self._find_divider() if self._by_word else None
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LISTS)

    def encode(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, token IDs, lengths) per batch of non-null ``texts``, appending ``end_id`` to each text."""
        for rows in iter_bounded_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_STEP
        ):
            batch = texts[rows].cast(pa.string())
            encoded = self._word_by_word(batch) if self._by_word else self._whole(batch)
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                ID_TYPE, copy=False
            )
            yield rows, ids, np.diff(offsets).astype(np.int64) + 1
            pa.default_memory_pool().release_unused()

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        # Encoding objects are much larger than the IDs they hold, so use small batches to limit memory.
        batches = [pa.array([], _ID_LISTS)]
        for rows in iter_bounded_slices(pc.binary_length(texts).to_numpy(), 1 << 13):
            encodings = self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LISTS)
            )
        return pa.concat_arrays(batches)

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = pc.dictionary_encode(words.values)
        cache_indices = self._cached(dict_encoded.dictionary)
        ids_per_word = self._word_ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _cached(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            retained = slice(len(self._words) // 2)
            self._words, self._word_ids = (
                self._words[retained],
                self._word_ids[retained],
            )
        input_indices = pc.index_in(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = unique_words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays(
            [
                self._word_ids,
                self._joined(new_words) if self._divider else self._whole(new_words),
            ]
        )
        return cache_indices

    def _joined(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token IDs by encoding delimited batches of words and splitting on the delimiter ID."""
        delimiter, delimiter_id = self._divider
        delimited = pc.binary_join_element_wise(words, delimiter, " ")
        batches = iter_bounded_slices(
            pc.binary_length(delimited).to_numpy(), _JOINED_BYTES
        )
        batch_offsets = np.array([0, *(rows.stop for rows in batches)])
        encoded = self._whole(
            pc.binary_join(pa.ListArray.from_arrays(batch_offsets, delimited), " ")
        )
        ids = encoded.values.to_numpy()
        splits = np.flatnonzero(ids == delimiter_id)
        segments = pa.ListArray.from_arrays(
            np.append(0, splits - np.arange(len(splits))), np.delete(ids, splits)
        )
        # A word may itself produce the delimiter ID. Its batch then has extra splits and is re-encoded word by word.
        extra_splits = (
            np.searchsorted(splits, encoded.offsets.to_numpy()) - batch_offsets
        )
        segment_indices = np.arange(len(words)) + np.repeat(
            extra_splits[:-1], np.diff(batch_offsets)
        )
        ambiguous = np.flatnonzero(
            np.repeat(np.diff(extra_splits), np.diff(batch_offsets))
        )
        segment_indices[ambiguous] = len(segments) + np.arange(len(ambiguous))
        return pa.concat_arrays([segments, self._whole(words.take(ambiguous))]).take(
            segment_indices
        )

    def _find_divider(self) -> tuple[str, int] | None:
        """Return (delimiter, ID) for the first in-vocabulary candidate that encodes to a single token, if any."""
        for candidate in _DIVIDERS:
            pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(candidate)
            if all(
                self._tokenizer.token_to_id(piece) is not None for piece, _ in pieces
            ):
                ids = self._tokenizer.encode(candidate, add_special_tokens=False).ids
                if len(ids) == 1:
                    return candidate, ids[0]
        return None

    def _drops_white_space(self) -> bool:
        """Check that the pre-tokenizer splits on and discards all ASCII whitespace, and no added token contains any."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.content.split() != [token.content] for token in added_tokens
        ):
            return False
        words = ["a", "b", "1", "2", "?", "!", "c"]
        probes = (f"{sep}{sep.join(words)}{sep}" for sep in (*" \t\n\v\f\r", "  "))
        ids_per_word = [
            self._tokenizer.encode(word, add_special_tokens=False).ids for word in words
        ]
        return all(
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(probe)] == words
            and self._tokenizer.encode(probe, add_special_tokens=False).ids
            == sum(ids_per_word, [])
            for probe in probes
        )
