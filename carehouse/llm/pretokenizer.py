r"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE merges independently.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, refined by lookahead. Each class represents a transition function of a
small finite automaton. Function composition is associative, so a prefix scan computes the state at every code point
in a logarithmic number of array operations. See Ladner and Fischer, "Parallel prefix computation", 1980.
"""

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carehouse.llm.common.batches import to_binary_array, flatten_bytes

# English contraction suffixes, without the apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_CODE_POINT_LIMIT = 0x110000

# A space directly before non-whitespace starts the next piece. Any other whitespace there forms its own piece.
Kind = IntEnum(
    "Kind",
    "BLANK END LETTER NUMBER SIGN LEADING_SPACE LONE_BLANK SHORT_CONTRACTION LONG_CONTRACTION",
    start=0,
)
State = IntEnum(
    "State",
    "BETWEEN LED LETTERS NUMBERS SIGNS BLANKS ONE_LETTER_LEFT TWO_LETTERS_LEFT",
    start=0,
)


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 `texts` into pieces. Return the pieces, as slices of the input bytes, and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    char_starts = _character_starts(data)
    code_points = np.insert(
        _decode_code_points(data, char_starts),
        np.searchsorted(char_starts, offsets[1:]),
        _CODE_POINT_LIMIT,
    )
    kinds = _classify_code_points(code_points)
    piece_starts = char_starts[_automaton().opens_piece(kinds)[kinds != Kind.END.value]]
    return to_binary_array(data, np.append(piece_starts, len(data))), np.searchsorted(
        piece_starts, offsets
    )


def _transition(state: State, kind: Kind) -> tuple[State, bool]:
    """Return the next state and whether the code point starts a new piece."""
    if kind == Kind.LETTER and state == State.TWO_LETTERS_LEFT:
        return State.ONE_LETTER_LEFT, False
    if kind == Kind.LETTER and state == State.ONE_LETTER_LEFT:
        return State.BETWEEN, False
    if kind in (Kind.END, Kind.LONE_BLANK):
        return State.BETWEEN, True
    if kind == Kind.LEADING_SPACE:
        return State.LED, True
    if kind in (Kind.SHORT_CONTRACTION, Kind.LONG_CONTRACTION) and state not in (
        State.LED,
        State.SIGNS,
    ):
        return (
            State.ONE_LETTER_LEFT
            if kind == Kind.SHORT_CONTRACTION
            else State.TWO_LETTERS_LEFT
        ), True
    next_state = {
        Kind.BLANK: State.BLANKS,
        Kind.LETTER: State.LETTERS,
        Kind.NUMBER: State.NUMBERS,
    }.get(kind, State.SIGNS)
    return next_state, state not in (next_state, State.LED)


class _Automaton:
    """The small set of state transition functions that any substring can induce, with their composition table."""

    def __init__(self):
        transitions = [
            tuple(_transition(state, kind)[0] for state in State) for kind in Kind
        ]
        for first in transitions:
            for second in transitions[: len(Kind)]:
                if (composed := self._then(first, second)) not in transitions:
                    transitions.append(composed)

        self._composed = np.zeros((256, 256), np.uint8)
        self._opens = np.zeros((256, 256), bool)
        for index, first in enumerate(transitions):
            self._composed[index, : len(transitions)] = [
                transitions.index(self._then(first, f)) for f in transitions
            ]
            self._opens[index, : len(Kind)] = [
                _transition(first[State.BETWEEN], kind)[1] for kind in Kind
            ]

    def opens_piece(self, kinds: np.ndarray) -> np.ndarray:
        # The last kind is always END, so rolling the last prefix to the front gives the correct initial state.
        return self._look_up(self._opens, np.roll(self._scan(kinds), 1), kinds)

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose every prefix: recursively scan composed pairs for the odd indices, then fill in the even ones."""
        prefixes = transitions.copy()
        if len(transitions) > 1:
            prefixes[1::2] = self._scan(
                self._look_up(self._composed, transitions[:-1:2], transitions[1::2])
            )
            prefixes[2::2] = self._look_up(
                self._composed, prefixes[1:-1:2], transitions[2::2]
            )
        return prefixes

    @staticmethod
    def _then(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    @staticmethod
    def _look_up(
        table: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        return table.take(rows.astype(np.uint16) << 8 | columns)


_automaton = cache(_Automaton)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, accounting for the pattern's lookahead."""
    kinds = _build_class_table().take(code_points)
    whitespace_ends = np.flatnonzero(
        (kinds[:-1] == Kind.BLANK.value) & (kinds[1:] > Kind.END.value)
    )
    kinds[whitespace_ends] = np.where(
        code_points[whitespace_ends] == ord(" "), Kind.LEADING_SPACE, Kind.LONE_BLANK
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            positions = positions[code_points[positions + offset] == ord(letter)]
        kinds[positions] = (
            Kind.SHORT_CONTRACTION if len(suffix) == 1 else Kind.LONG_CONTRACTION
        )
    return kinds


@cache
def _build_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class using Arrow's Unicode tables."""
    code_points = np.r_[0:0xD800, 0xE000:_CODE_POINT_LIMIT].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(_character_starts(data), len(data))
    ).cast(pa.string())
    classes = np.full(_CODE_POINT_LIMIT + 1, Kind.SIGN, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = Kind.LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = Kind.NUMBER
    classes[list(WHITE_SPACE)] = Kind.BLANK
    classes[_CODE_POINT_LIMIT] = Kind.END
    return classes


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


def _decode_code_points(data: np.ndarray, char_starts: np.ndarray) -> np.ndarray:
    code_points = data.take(char_starts).astype(np.int32)
    multibyte = np.flatnonzero(code_points >= 0xC0)
    n_continuation_bytes = np.searchsorted(
        [0xC0, 0xE0, 0xF0], code_points[multibyte], side="right"
    )
    code_points[multibyte] &= 0x3F >> n_continuation_bytes
    for offset in (1, 2, 3):
        incomplete = multibyte[n_continuation_bytes >= offset]
        code_points[incomplete] = (
            code_points[incomplete] << 6 | data[char_starts[incomplete] + offset] & 0x3F
        )
    return code_points
