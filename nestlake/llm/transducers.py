"""A byte-level BPE tokenizer compiled into a cascade of two deterministic transducers.

``PreTokenizer`` reads characters and marks where the tokenizer's split pattern starts a piece (pre-token).
``BpeTransducer`` reads the bytes of a piece, and each of its transitions emits a change in token count.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from enum import IntEnum

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Sentinels for end of text and for a special token. These surrogate code points never occur in valid text.
END_MARK, SPECIAL_MARK = "\ud800", "\ud801"

# The first four classes are the letters of the contractions 's 't 'm 'd, 're 've and 'll.
CharClass = IntEnum(
    "Char", "STMD RV E L LETTER DIGIT QUOTE SYMBOL SPACE WHITE MARK", start=0
)
SplitState = IntEnum(
    "Split", "START LETTERS DIGITS SYMBOLS QUOTE QUOTE_RV QUOTE_L SPACE WHITE", start=0
)

# Pre-tokenizer output flags: a piece starts at the current character, the previous character, or both.
_HERE, _BEFORE = 1, 2

_CHAR_CLASS_OVERRIDES = {
    "stmd": CharClass.STMD,
    "rv": CharClass.RV,
    "e": CharClass.E,
    "l": CharClass.L,
    "'": CharClass.QUOTE,
    " ": CharClass.SPACE,
    END_MARK + SPECIAL_MARK: CharClass.MARK,
}
_UNCLASSIFIED = 255

# The last token and the candidates, each as (prefix, allowed token mask, relative count). See ``BpeTransducer``.
MergerState = tuple[bytes, tuple[tuple[bytes, int, int], ...]]


def _split_transition(
    state: SplitState, char_class: CharClass
) -> tuple[SplitState, int]:
    """Return the next state and output flags. Matches contractions, then same-class runs with an optional leading space."""
    run_states = {
        CharClass.DIGIT: SplitState.DIGITS,
        CharClass.QUOTE: SplitState.SYMBOLS,
        CharClass.SYMBOL: SplitState.SYMBOLS,
    }
    run_state = (
        SplitState.LETTERS
        if char_class <= CharClass.LETTER
        else run_states.get(char_class)
    )
    new_piece_states = {
        CharClass.QUOTE: SplitState.QUOTE,
        CharClass.SPACE: SplitState.SPACE,
        CharClass.WHITE: SplitState.WHITE,
        CharClass.MARK: SplitState.START,
    }
    new_piece_state = new_piece_states.get(char_class, run_state)
    match state, char_class:
        case (
            (SplitState.QUOTE, CharClass.STMD)
            | (SplitState.QUOTE_RV, CharClass.E)
            | (SplitState.QUOTE_L, CharClass.L)
        ):
            return SplitState.START, 0
        case SplitState.QUOTE, CharClass.RV:
            return SplitState.QUOTE_RV, 0
        case SplitState.QUOTE, CharClass.L:
            return SplitState.QUOTE_L, 0
        case SplitState.QUOTE, _:
            return _split_transition(SplitState.SYMBOLS, char_class)
        case SplitState.QUOTE_RV | SplitState.QUOTE_L, _:
            next_state, output = _split_transition(SplitState.LETTERS, char_class)
            return next_state, output | _BEFORE
        case SplitState.SPACE | SplitState.WHITE, CharClass.SPACE | CharClass.WHITE:
            return new_piece_state, 0
        case SplitState.SPACE, _ if run_state:
            return run_state, _BEFORE
        case SplitState.WHITE, _ if run_state:
            return new_piece_state, _BEFORE | _HERE
    return (state, 0) if state == run_state else (new_piece_state, _HERE)


def prefix_scan(
    maps: np.ndarray, compose: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the inclusive prefix scan of ``maps`` under ``compose`` in O(n) work and O(log n) vectorized steps.

    Adjacent maps are composed pairwise and scanned recursively, and the result is used to fill in
    the remaining positions (Ladner and Fischer, 1980).
    """
    if len(maps) < 2:
        return maps
    prefixes = maps.copy()
    prefixes[1::2] = prefix_scan(compose(maps[:-1:2], maps[1::2]), compose)
    prefixes[2::2] = compose(prefixes[1:-1:2], maps[2::2])
    return prefixes


class PreTokenizer:
    """Finds piece boundaries with a vectorized prefix scan instead of a per-character loop.

    A chunk of text acts as a map from entry state to exit state. Only a few dozen such maps exist,
    so each gets an id and composing two is a table lookup.
    """

    def __init__(self):
        transitions = np.array(
            [
                [_split_transition(state, char_class) for char_class in CharClass]
                for state in SplitState
            ],
            np.uint8,
        )
        self._outputs = transitions[:, :, 1]
        char_maps = [
            tuple(exit_states) for exit_states in transitions[:, :, 0].T.tolist()
        ]
        maps = list(dict.fromkeys(char_maps))
        for state_map in maps:
            maps.extend(
                {self._then(state_map, char_map) for char_map in char_maps}.difference(
                    maps
                )
            )
        self._exits = np.array(maps, np.uint8)
        self._char_maps = np.array(
            [maps.index(char_map) for char_map in char_maps], np.uint8
        )
        self._compose = np.array(
            [[maps.index(self._then(a, b)) for b in maps] for a in maps], np.uint8
        )
        self._classes = np.full(0x110000, _UNCLASSIFIED, np.uint8)

    def piece_starts(
        self, code_points: np.ndarray, entry_states: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield a mask of piece starts and the exit state for each entry state. The last code point is lookahead."""
        char_classes = self._classify(code_points)
        prefix_maps = prefix_scan(
            self._char_maps[char_classes[:-1]],
            lambda first, second: self._compose[first, second],
        )
        for entry_state in entry_states:
            states = np.append(
                np.uint8(entry_state), self._exits[:, entry_state][prefix_maps]
            )
            outputs = self._outputs[states, char_classes]
            yield (outputs[:-1] & _HERE | outputs[1:] & _BEFORE) > 0, int(states[-1])

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._classes[code_points]
        unclassified = np.unique(code_points[char_classes == _UNCLASSIFIED])
        self._classes[unclassified] = [
            self._class_of(chr(code_point)) for code_point in unclassified
        ]
        return self._classes[code_points] if len(unclassified) else char_classes

    @staticmethod
    def _class_of(char: str) -> CharClass:
        """Classify a character by probing ``tokenizers``, since its Unicode tables may differ from Python's."""
        for members, override_class in _CHAR_CLASS_OVERRIDES.items():
            if char in members:
                return override_class
        for sample, char_class in (
            ("a", CharClass.LETTER),
            ("1", CharClass.DIGIT),
            ("!", CharClass.SYMBOL),
        ):
            if (
                len(ByteLevel(add_prefix_space=False).pre_tokenize_str(sample + char))
                == 1
            ):
                return char_class
        return CharClass.WHITE

    @staticmethod
    def _then(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)


class SuccessorIndex:
    """Index of each token's valid successors: the tokens that can follow it with no merge across the boundary.

    A token sequence is the BPE encoding of its text if and only if every adjacent pair is valid.
    Token sets are represented as bitmasks over the sorted ``tokens`` list.
    """

    _MASKS_KEPT = 8192

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        byte_tokens = [bytes([byte]) for byte in range(256)]
        self._parts: dict[bytes, tuple[int, bytes] | None] = dict.fromkeys(byte_tokens)
        self._merges_of = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            if (
                left not in self._parts
                or right not in self._parts
                or left + right in self._parts
            ):
                raise ValueError(
                    f"merge {rank} does not make a new token out of earlier ones"
                )
            self._parts[left + right] = rank, right
            self._merges_of[left].append((rank, right))
        self.tokens = sorted(self._parts)
        self._spans: dict[bytes, tuple[int, int]] = {}
        next_position = 0
        for token in byte_tokens:
            next_position = self._place(token, next_position)
        self._places = np.array([self._spans[token][0] for token in self.tokens])
        self._masks: dict[bytes, int] = {}

    def of(self, token: bytes) -> int:
        if token not in self._masks:
            if len(self._masks) == self._MASKS_KEPT:
                self._masks.clear()
            self._masks[token] = self._mask(token)
        return self._masks[token]

    def _place(self, token: bytes, start: int) -> int:
        """Assign preorder spans to ``token`` and its right extensions, latest merge first, and return the end position.

        In this order, the tokens that still begin with a separate ``token`` at a given rank are contiguous.
        """
        end = start + 1
        for _, right in reversed(self._merges_of[token]):
            end = self._place(token + right, end)
        self._spans[token] = start, end
        return end

    def _mask(self, token: bytes) -> int:
        """Build the successor bitmask, excluding tokens that merge with the rightmost part of ``token`` at any merge step."""
        allowed = np.ones(len(self.tokens), bool)
        merge_step = len(self.tokens), token
        while merge_step:
            rank_limit, suffix = merge_step
            for rank, right in self._merges_of[suffix]:
                if rank >= rank_limit:
                    break
                extensions = self._merges_of[right]
                next_merge_index = bisect_left(extensions, (rank,))
                start = self._spans[right][0]
                end = (
                    self._spans[right + extensions[next_merge_index][1]][1]
                    if next_merge_index < len(extensions)
                    else start + 1
                )
                allowed[start:end] = False
            merge_step = self._parts.get(suffix)
        return int.from_bytes(
            np.packbits(allowed[self._places], bitorder="little").tobytes(), "little"
        )


class BpeTransducer:
    """Counts the tokens in a piece in a single pass over its bytes, without applying merges or backtracking.

    A state holds the last token of the input so far and the candidates for longer, partially matched
    tokens. Each candidate has a byte prefix, a bitmask of allowed tokens with that prefix, and the token
    count at its start relative to the current count. A transition emits the change in token count,
    which is less than 1 if the byte merges with earlier tokens.

    The full transducer has far more states than a corpus visits, so transitions are compiled lazily.
    The cache is cleared once it reaches ``max_transitions``, which costs time but does not affect counts.
    """

    START: MergerState = (b"", ())

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], max_transitions: int = 600_000
    ):
        self._followers = SuccessorIndex(merges)
        self._max_transitions = max_transitions
        self._ranges: dict[bytes, list] = {}
        for token_index, token in enumerate(self._followers.tokens):
            for length in range(len(token) + 1):
                self._ranges.setdefault(
                    token[:length], [token[:length], token_index, 0]
                )[2] += 1
        self._forget()

    def count(self, piece: bytes) -> int:
        return self._walk(piece, 0)[1]

    def run(self, piece: bytes, state: MergerState) -> tuple[MergerState, int]:
        """Consume ``piece`` from ``state``; return the new state, resumable on any worker, and the token count delta."""
        state_id, count_delta = self._walk(piece, self._number_of(*state))
        return self._meanings[state_id >> 8], count_delta

    def _walk(self, piece: bytes, state_id: int) -> tuple[int, int]:
        transitions, total = self._transitions, 0
        for byte in piece:
            transition = transitions.get(state_id | byte)
            if transition is None:
                transition = self._compile(state_id, byte)
                transitions = self._transitions
            state_id = transition[0]
            total += transition[1]
        return state_id, total

    def _compile(self, state_id: int, byte: int) -> tuple[int, int]:
        last_token, candidates = self._meanings[state_id >> 8]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state_id = self._number_of(last_token, candidates)
        tokens = self._followers.tokens
        active_candidates = []
        for prefix, allowed, count in (
            *candidates,
            (b"", self._followers.of(last_token), 0),
        ):
            if prefix_range := self._ranges.get(prefix + bytes([byte])):
                next_prefix, start, size = prefix_range
                allowed = (allowed >> (start - self._ranges[prefix][1])) & (
                    (1 << size) - 1
                )
                if allowed & 1 and tokens[start] == next_prefix:
                    # Every text has exactly one encoding, so exactly one candidate completes at this byte.
                    last_token, count_delta = next_prefix, count + 1
                    allowed ^= 1
                if allowed:
                    active_candidates.append((next_prefix, allowed, count))
        next_candidates = tuple(
            (prefix, allowed, count - count_delta)
            for prefix, allowed, count in active_candidates
        )
        transition = self._number_of(last_token, next_candidates), count_delta
        self._transitions[state_id | byte] = transition
        return transition

    def _number_of(self, last_token: bytes, candidates: tuple) -> int:
        """Get or assign a state id. Ids start at 0 and step by 256, so ``state_id | byte`` is a unique key."""
        state = last_token, candidates
        state_id = self._states.setdefault(state, len(self._meanings) << 8)
        if len(self._states) > len(self._meanings):
            self._meanings.append(state)
        return state_id

    def _forget(self) -> None:
        self._transitions: dict[int, tuple[int, int]] = {}
        self._states: dict[tuple, int] = {}
        self._meanings: list[tuple] = []
        self._number_of(*self.START)
