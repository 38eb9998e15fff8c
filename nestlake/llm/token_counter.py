"""Count tokens with the pre-tokenizer and BPE transducers, over whole texts or chunks with an unknown entry state."""

import json
import re
from collections.abc import Collection, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from nestlake.llm.transducers import (
    END_MARK,
    SPECIAL_MARK,
    BpeTransducer,
    MergerState,
    SplitState,
    PreTokenizer,
    prefix_scan,
)

# Maps each pre-tokenizer entry state of a chunk to: the leading bytes that continue the previous piece,
# the number of tokens emitted after those bytes, and the final pre-tokenizer and BPE states. The BPE
# state is None if no piece starts in the chunk, since it then depends on the preceding chunks.
StateMap = dict[int, tuple[bytes, int, int, MergerState | None]]

# Pre-tokenizer states converge within a few characters, so only this prefix is scanned from every entry state.
_PREFIX_CHARS = 8


class TokenCounter:
    """Counts tokens using the pre-tokenizer and BPE transducers for one tokenizer definition."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile(
            "|".join(map(re.escape, special_tokens or [SPECIAL_MARK]))
        )
        self._splitter = PreTokenizer()
        self._merger = BpeTransducer(decode_merges(spec))

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's token count, scanning all texts as one stream with ``END_MARK`` before and after each."""
        stream = self._marked(END_MARK.join(["", *texts, ""]))
        code_points = _to_code_points(stream)
        ((starts, _),) = self._splitter.piece_starts(code_points, [SplitState.START])
        token_counts = self._emitted(_split_at_starts(stream, starts)[1:])
        return np.diff(
            np.cumsum(token_counts)[code_points[:-1][starts] == ord(END_MARK)]
        )

    def cut(self, text: str, chunk_size: int) -> list[bytes]:
        """Split ``text`` into UTF-8 chunks of ``chunk_size`` characters, each followed by one lookahead character."""
        stream = self._marked(text)
        return [
            _encode_utf8(stream[start : start + chunk_size + 1])
            for start in range(0, len(stream) - 1, chunk_size)
        ]

    def state_map(self, chunk: bytes) -> StateMap:
        stream = chunk.decode("utf-8", "surrogatepass")
        prefix_map = self._state_map(
            stream[: _PREFIX_CHARS + 1], range(len(SplitState))
        )
        if len(stream) <= _PREFIX_CHARS + 1:
            return prefix_map
        reachable_states = {split_state for _, _, split_state, _ in prefix_map.values()}
        return self.compose(
            prefix_map, self._state_map(stream[_PREFIX_CHARS:], reachable_states)
        )

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        """Compose the state maps of two consecutive chunks. The operation is associative."""
        composed = {}
        for entry_state, (
            head,
            token_count,
            boundary_state,
            merger_state,
        ) in left.items():
            right_head, right_count, split_state, right_state = right[boundary_state]
            if merger_state is None:
                composed[entry_state] = (
                    head + right_head,
                    right_count,
                    split_state,
                    right_state,
                )
            else:
                merger_state, boundary_count = self._merger.run(
                    right_head, merger_state
                )
                composed[entry_state] = (
                    head,
                    token_count + boundary_count + right_count,
                    split_state,
                    right_state or merger_state,
                )
        return composed

    def running_counts(self, state_maps: Iterable[StateMap]) -> list[int]:
        """Return a text's cumulative token counts before its first chunk and after each chunk."""
        initial_map = {
            SplitState.START: (b"", 0, SplitState.START, BpeTransducer.START)
        }
        cumulative_maps = prefix_scan(
            np.array([initial_map, *state_maps], object),
            np.frompyfunc(self.compose, 2, 1),
        )
        return [state_map[SplitState.START][1] for state_map in cumulative_maps]

    def _marked(self, text: str) -> str:
        """Replace each special token with ``SPECIAL_MARK`` and append ``END_MARK`` as lookahead."""
        return self._special.sub(SPECIAL_MARK, text) + END_MARK

    def _state_map(self, stream: str, entry_states: Collection[int]) -> StateMap:
        state_map = {}
        for entry_state, (starts, split_state) in zip(
            entry_states,
            self._splitter.piece_starts(_to_code_points(stream), entry_states),
        ):
            pieces = _split_at_starts(stream, starts)
            merger_state = (
                self._merger.run(pieces[-1].as_py(), BpeTransducer.START)[0]
                if len(pieces) > 1
                else None
            )
            state_map[entry_state] = (
                pieces[0].as_py(),
                int(self._emitted(pieces[1:]).sum()),
                split_state,
                merger_state,
            )
        return state_map

    def _emitted(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's token count. BPE state resets per piece, so each distinct piece is processed once."""
        markers = pa.array([_encode_utf8(END_MARK), _encode_utf8(SPECIAL_MARK)])
        encoded = pc.dictionary_encode(pa.concat_arrays([markers, pieces]))
        counts = np.array(
            [
                0,
                1,
                *map(
                    self._merger.count,
                    encoded.dictionary[len(markers) :].to_numpy(False),
                ),
            ]
        )
        return counts[encoded.indices[len(markers) :].to_numpy()]


def decode_merges(spec: dict) -> list[tuple[bytes, bytes]]:
    """Decode the tokenizer's BPE merges into pairs of byte strings.

    The tokenizer file stores printable bytes as themselves and maps the rest to consecutive code points from U+0100.
    """
    alphabet = set(map(ord, ByteLevel.alphabet()))
    code_point_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in alphabet), 0x100)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    return [
        tuple(part.translate(code_point_to_byte).encode("latin-1") for part in pair)
        for pair in pairs
    ]


def require_byte_level_bpe(tokenizer_json: str) -> None:
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE without a normalizer can be compiled"
        )


def _encode_utf8(stream: str) -> bytes:
    return stream.encode("utf-8", "surrogatepass")


def _to_code_points(stream: str) -> np.ndarray:
    return np.frombuffer(stream.encode("utf-32-le", "surrogatepass"), "<u4")


def _split_at_starts(stream: str, starts: np.ndarray) -> pa.Array:
    """Split ``stream`` into UTF-8 pieces at each character flagged in ``starts``.

    The first element holds the bytes before the first flagged character and may be empty.
    """
    utf8 = _encode_utf8(stream[:-1])
    char_offsets = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)
    offsets = np.concatenate([[0], char_offsets[starts], [len(utf8)]]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(utf8)]
    )
