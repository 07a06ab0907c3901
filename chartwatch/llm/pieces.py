"""Splits whole slices of UTF-8 text into the pieces that byte-level BPE merges within.

The split is the regular expression

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

compiled by hand into a transducer of eleven states. Every character is read once and says
whether a piece starts at it or at the character before it, so no look-ahead is needed. A
slice is cut into chunks that are read at the same time from every possible state; the
chunks' state maps are then composed by a parallel prefix scan, which gives each chunk its
true first state, and a second reading writes the pieces.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

from chartwatch.llm.words import mix, powers

#: Characters that one chunk reads in sequence while all chunks advance together.
CHUNK = 128

# What a character is to the split; FRESH is added where a text begins or a special token ends.
LETTER, NUMBER, OTHER, SPACE, WHITE, QUOTE, ONE, R_OR_V, ELL, E, SPECIAL = range(11)
FRESH, UNKNOWN = 16, 255
_SPLIT = ByteLevel(add_prefix_space=False)
_LETTERS = (LETTER, ONE, R_OR_V, ELL, E)

# States: what the last character belongs to. AFTER_R and AFTER_L wait for the second letter of 're, 've and 'll.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AT_SPACE, AT_WHITE, AT_QUOTE, AFTER_R, AFTER_L, SHORTENED, IN_SPECIAL = range(11)
HERE, BEFORE = 1, 2


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next state and output (HERE: a piece starts at the character, BEFORE: at the one before) for each state and character."""
    begin = {LETTER: IN_LETTERS, ONE: IN_LETTERS, R_OR_V: IN_LETTERS, ELL: IN_LETTERS, E: IN_LETTERS, NUMBER: IN_NUMBERS,
             OTHER: IN_OTHERS, QUOTE: AT_QUOTE, SPACE: AT_SPACE, WHITE: AT_WHITE, SPECIAL: IN_SPECIAL}
    same = {IN_LETTERS: _LETTERS, IN_NUMBERS: (NUMBER,), IN_OTHERS: (OTHER, QUOTE), AT_QUOTE: (OTHER, QUOTE),
            AT_SPACE: (SPACE, WHITE), AT_WHITE: (SPACE, WHITE), IN_SPECIAL: (SPECIAL,)}

    def step(state: int, char: int) -> tuple[int, int]:
        fresh, char = char >= FRESH, char % FRESH
        if state in (AFTER_R, AFTER_L):
            if not fresh and char == (E if state == AFTER_R else ELL):
                return SHORTENED, 0
            after, out = step(IN_LETTERS, char + FRESH * fresh)
            return after, out | BEFORE
        if fresh or state in (START, SHORTENED):
            return begin[char], HERE
        if char in same.get(state, ()):
            return (IN_OTHERS if state == AT_QUOTE else begin[char] if state in (AT_SPACE, AT_WHITE) else state), 0
        if state == AT_QUOTE and char in (ONE, R_OR_V, ELL):
            return {ONE: SHORTENED, R_OR_V: AFTER_R, ELL: AFTER_L}[char], 0
        if state == AT_SPACE and char != SPECIAL:
            return (IN_OTHERS if char == QUOTE else begin[char]), BEFORE
        return begin[char], HERE | (BEFORE if state == AT_WHITE and char != SPECIAL else 0)

    table = [[step(s, c) if c % FRESH < 11 else (START, 0) for c in range(2 * FRESH)] for s in range(11)]
    return np.array(table, np.uint8)[:, :, 0].copy(), np.array(table, np.uint8)[:, :, 1].copy()


@cache
def _kinds() -> np.ndarray:
    """What each code point is to the split; UNKNOWN until a text has it."""
    out = np.full(sys.maxunicode + 1, UNKNOWN, np.uint8)
    out[:128], out[48:58] = OTHER, NUMBER
    out[[*range(65, 91), *range(97, 123)]], out[[*range(9, 14)]] = LETTER, WHITE
    for kind, text in ((SPACE, " "), (QUOTE, "'"), (ONE, "stmd"), (R_OR_V, "rv"), (ELL, "l"), (E, "e")):
        out[[*map(ord, text)]] = kind
    return out


def kinds(codes: np.ndarray) -> np.ndarray:
    """What each character is to the split.

    Letters and numbers are those of the tokenizer library's own Unicode tables, which differ
    from Python's: it is asked once for each new character how it splits `a?1`.
    """
    table = _kinds()
    out = table[codes]
    if (out == UNKNOWN).any():
        for code in np.unique(codes[out == UNKNOWN]).tolist():
            pieces = len(_SPLIT.pre_tokenize_str(f"a{chr(code)}")), len(_SPLIT.pre_tokenize_str(f"{chr(code)}1"))
            table[code] = LETTER if pieces[0] == 1 else NUMBER if pieces[1] == 1 else WHITE if regex.match(r"\s", chr(code)) else OTHER
        out = table[codes]
    return out


def _code_points(data: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """The characters that begin at the bytes `lead`."""
    out = data[lead].astype(np.int32)
    wide = np.flatnonzero(out >= 0xC0)
    first, at = out[wide], lead[wide]
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0x7F >> size)
    for k in (1, 2, 3):
        more = size > k
        code[more] = code[more] << 6 | data[at[more] + k] & 0x3F
    out[wide] = code
    return out


class Splitter:
    """Cuts slices of texts into pieces and names each piece by a 64-bit hash of its bytes.

    `special` are strings that stand alone wherever they occur, as one piece.
    """

    def __init__(self, special: tuple[bytes, ...] = ()) -> None:
        self._next, self._out = (t.reshape(-1) for t in _transducer())
        self._next = 32 * self._next.astype(np.intp)  # a state is kept as the place of its row
        self._special = [s for s in special if s]
        self._up, self._down = powers(1)

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The first byte of every piece of the texts `data[offsets[i]:offsets[i + 1]]`."""
        if not len(data):
            return np.zeros(0, np.int64)
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        chars = kinds(_code_points(data, lead))
        fresh = [offsets[:-1][np.diff(offsets) > 0]]
        if self._special:
            whole, ends = data.tobytes(), offsets[1:]
            pattern = b"|".join(regex.escape(s, special_only=True) for s in sorted(self._special, key=len, reverse=True))
            for m in regex.finditer(pattern, whole):
                if m.end() <= ends[np.searchsorted(ends, m.start(), "right")]:
                    chars[np.searchsorted(lead, m.start()) : np.searchsorted(lead, m.end())] = SPECIAL
                    fresh.append(np.array([m.start(), m.end()]))
        fresh = np.unique(np.concatenate(fresh))
        chars[np.searchsorted(lead, fresh[fresh < len(data)])] |= FRESH
        # an unfinished 'r at the very end is closed as a new text would close it
        n = len(chars) + 1
        read = np.full((-(-n // CHUNK), CHUNK), FRESH | SPECIAL, np.uint8)
        read.reshape(-1)[: n - 1] = chars
        read = np.ascontiguousarray(read.T).astype(np.intp)
        states = np.repeat(32 * np.arange(11)[:, None], read.shape[1], 1)
        for column in read:
            states = self._next.take(states + column)
        state = self._first_states(states)
        out = np.empty(read.shape, np.uint8)
        for k, column in enumerate(read):
            out[k] = self._out.take(state + column)
            state = self._next.take(state + column)
        out = out.T.reshape(-1)[:n]
        begins = (out[:-1] & HERE > 0) | (out[1:] & BEFORE > 0)
        return lead[begins]

    @staticmethod
    def _first_states(maps: np.ndarray) -> np.ndarray:
        """Each chunk's first state, from the chunks' state maps (state before, chunk) by doubling."""
        maps, width = maps // 32, 1
        while width < maps.shape[1]:
            maps[:, width:] = np.take_along_axis(maps[:, width:], maps[:, :-width], 0)
            width *= 2
        return 32 * np.append(START, maps[START, :-1])

    def hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A hash of each piece's bytes; a piece ends where the next begins."""
        if len(self._up) <= len(data):
            self._up, self._down = powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[: len(data)], out=sums[1:])
        ends = np.append(starts[1:], len(data))
        return mix((sums[ends] - sums[starts]) * self._down[starts])
