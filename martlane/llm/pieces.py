"""Cut texts into the pieces that a byte-pair tokenizer merges within.

Tokenizers first split a text by a pattern (contractions, runs of letters,
digits or other signs, white space) and merge bytes only inside a piece. Here
that pattern is a small deterministic transducer over character classes that
emits 1 where a piece starts. Texts are laid end to end and cut into equal
chunks. Each chunk yields a map from the state it is entered in to the state
it is left in; the maps compose by a parallel prefix scan, which gives every
chunk its entry state, and all chunks are then read side by side. So a text of
any length takes the same steps as many short ones.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

CHUNK = 256

# Character classes, then symbols that also say what follows.
UNKNOWN, LETTER, NUMBER, OTHER, SPACE, WHITE = range(6)
(S_LETTER, S_NUMBER, S_OTHER, S_SHORT, S_LONG, S_SPACE_WORD, S_SPACE, S_WHITE_WORD, S_WHITE, S_END, S_INSIDE) = range(11)
# States: what the piece being read is made of.
FRESH, LETTERS, NUMBERS, OTHERS, LEAD, BLANKS, ONE_LEFT, TWO_LEFT = range(8)


def _table(leading_space: bool, digit_runs: bool) -> tuple[np.ndarray, np.ndarray]:
    """Next state and emission by symbol * 8 + state.

    ``leading_space``: one space belongs to the word after it, and white space
    forms pieces. ``digit_runs``: digits form runs instead of single pieces.
    """
    to = np.zeros((11, 8), np.uint8)
    emit = np.ones((11, 8), np.uint8)

    def put(symbol: int, state: int, joins: tuple[int, ...] = ()) -> None:
        to[symbol] = state
        emit[symbol, list(joins)] = 0

    put(S_LETTER, LETTERS, (LETTERS, LEAD, ONE_LEFT, TWO_LEFT))
    to[S_LETTER, ONE_LEFT], to[S_LETTER, TWO_LEFT] = FRESH, ONE_LEFT
    put(S_NUMBER, NUMBERS, (NUMBERS, LEAD) if digit_runs else ())
    put(S_OTHER, OTHERS, (OTHERS, LEAD))
    for symbol, state in ((S_SHORT, ONE_LEFT), (S_LONG, TWO_LEFT)):
        put(symbol, state, (OTHERS, LEAD))
        to[symbol, [OTHERS, LEAD]] = OTHERS
    put(S_SPACE_WORD, LEAD if leading_space else FRESH)
    put(S_WHITE_WORD, FRESH)
    put(S_SPACE, BLANKS, (BLANKS,))
    put(S_WHITE, BLANKS, (BLANKS,))
    put(S_END, FRESH)
    put(S_INSIDE, FRESH, tuple(range(8)))
    return to.ravel(), emit.ravel()


def scan_states(symbols: np.ndarray, to: np.ndarray) -> np.ndarray:
    """The state in which each chunk (a column of ``symbols`` * 8) is entered."""
    chunks = symbols.shape[1]
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], chunks, axis=1)
    for row in symbols:
        maps = to[row + maps]
    # Inclusive prefix scan: after step k each map covers 2^k chunks.
    reach = 1
    while reach < chunks:
        later = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
        maps = np.concatenate([maps[:, :reach], later], axis=1)
        reach *= 2
    return np.concatenate([[FRESH], maps[FRESH, :-1]]).astype(np.uint8)


class PieceSplitter:
    """Splits texts as the pre-tokenizer of a ``tokenizers`` JSON file does."""

    def __init__(self, tokenizer: Tokenizer, leading_space: bool, digit_runs: bool) -> None:
        self.pre = tokenizer.pre_tokenizer
        self.to, self.emit = _table(leading_space, digit_runs)
        self.classes = np.zeros(0x110000, np.uint8)
        self.classes[ord(" ")] = SPACE
        self.special = {
            t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        self.special_pattern = regex.compile(
            "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) or r"(?!)"
        )

    def _class(self, char: str) -> int:
        """Ask the pre-tokenizer itself, so that both know the same characters."""

        def joined(first: str) -> bool:
            return [x[1] for x in self.pre.pre_tokenize_str(first + char)] == [(0, 2)]

        if joined("a"):
            return LETTER
        if joined("!"):
            return OTHER
        return WHITE if joined("\n") or not self.pre.pre_tokenize_str("\n" + char) else NUMBER

    def symbols(self, text: str, ends: np.ndarray) -> np.ndarray:
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kind = self.classes[code]
        if (new := code[kind == UNKNOWN]).size:
            for c in np.unique(new).tolist():
                self.classes[c] = self._class(chr(c))
            kind = self.classes[code]
        special = [m.span() for m in self.special_pattern.finditer(text)]
        symbol = np.array([0, S_LETTER, S_NUMBER, S_OTHER, S_SPACE, S_WHITE], np.uint8)[kind]
        word = (kind >= LETTER) & (kind <= OTHER)
        word[ends] = False
        for a, b in special:
            word[a:b] = False
        blank = np.flatnonzero(kind[:-1] >= SPACE)
        blank = blank[word[blank + 1]]
        symbol[blank] = np.where(kind[blank] == SPACE, S_SPACE_WORD, S_WHITE_WORD)
        # Contractions: the only places where the letters themselves matter.
        quote = np.flatnonzero(code[:-2] == ord("'"))
        one, two = code[quote + 1], code[quote + 2]
        symbol[quote[np.isin(one, [ord(c) for c in "stmd"])]] = S_SHORT
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        symbol[quote[long]] = S_LONG
        symbol[ends] = S_END
        for a, b in special:
            symbol[a], symbol[a + 1 : b] = S_END, S_INSIDE
        self.code = code
        return symbol

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Distinct pieces as UTF-8, each piece's number among them, and the
        number of pieces of each text."""
        joined = "\0".join(texts) + "\0\0"
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        symbol = self.symbols(joined, ends)[:-1]
        chunks = -(-len(symbol) // CHUNK)
        rows = np.full(chunks * CHUNK, S_END, np.uint8)
        rows[: len(symbol)] = symbol
        rows = np.ascontiguousarray(rows.reshape(chunks, CHUNK).T) * np.uint8(8)
        state = scan_states(rows, self.to)
        emitted = np.empty_like(rows)
        for at, row in enumerate(rows):
            cell = row + state
            emitted[at], state = self.emit[cell], self.to[cell]
        starts = np.flatnonzero(emitted.T.ravel()[: len(symbol)])
        code = self.code[: len(symbol)]
        width = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        at = np.concatenate([[0], np.cumsum(width, dtype=np.int32)]).astype(np.int32)
        stops = np.append(starts[1:], len(symbol))
        is_end = np.zeros(len(symbol), bool)
        is_end[ends] = True
        keep = ~is_end[starts]
        per_text = np.diff(np.searchsorted(starts, ends, "left"), prepend=-1) - 1
        pieces = pa.BinaryArray.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(np.append(at[starts], at[stops[-1]])), pa.py_buffer(joined.encode())]
        ).dictionary_encode()
        return pieces.dictionary, pieces.indices.to_numpy(zero_copy_only=False)[keep], per_text


def byte_letters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write bytes as.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load(text: str) -> tuple[Tokenizer, dict[str, int], list[tuple[str, str]]]:
    """A tokenizer from its JSON text, with its vocabulary and ranked merges."""
    model = json.loads(text)["model"]
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    return Tokenizer.from_str(text), model["vocab"], merges


#: How byte-level vocabularies split a text: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_encoding(text: str) -> tiktoken.Encoding:
    """A byte-level vocabulary whose ids ascend as its merges rank, for encoding
    whole texts. Special tokens are only read as such where a call allows them."""
    source, letters = json.loads(text), byte_letters()
    special = {t["content"]: t["id"] for t in source["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in source["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
