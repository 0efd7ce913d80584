"""A byte-pair tokenizer compiled into a deterministic finite-state transducer.

Byte-pair encoding has two properties that make it finite-state:

* a token sequence is the encoding of its text exactly when every pair of
  neighbouring tokens is (no merge would cross the border between the two);
* dropping the last token of an encoding leaves the encoding of the shorter
  text.

So the encoding of a word read so far is known from one number per position:
its last token. A state holds what future bytes can still depend on: for
each start of a vocabulary entry that is still being matched, where it is in
the vocabulary's prefix tree, which token ended right before it, and how many
tokens there were. Reading a byte moves to another state and emits the change
in the number of tokens (it can be zero or negative when a longer token
replaces several). The sum over a word is its token count.

States are built when a text first needs them and kept for the process, up
to a bound on memory; beyond it the tables start afresh.
"""

from __future__ import annotations

NO_TOKEN = -1
NEVER = 1 << 60


class Vocabulary:
    """Merge ranks and tokens as byte strings, from ``(left, right)`` merges.

    ``token_bytes`` maps a token id to its bytes; ``merges`` lists
    ``(left id, right id, merged id)`` in order of rank.
    """

    def __init__(self, token_bytes: dict[int, bytes], merges: list[tuple[int, int, int]]) -> None:
        self.bytes = token_bytes
        self.rank = {(a, b): r for r, (a, b, _) in enumerate(merges)}
        self.merged = {(a, b): c for a, b, c in merges}
        self.parts = {c: (r, a, b) for r, (a, b, c) in enumerate(merges)}
        self.single = {v: k for k, v in token_bytes.items() if len(v) == 1 and k not in self.parts}

    def edge(self, token: int, right: bool) -> list[tuple[int, int]]:
        """The tokens that stood at one edge of ``token`` while it was merged,
        each with the rank of the merge that consumed it."""
        out, until = [], NEVER
        while True:
            out.append((token, until))
            if token not in self.parts:
                return out
            until, a, b = self.parts[token]
            token = b if right else a


class BpeTransducer:
    """Counts the tokens of single words (pieces that no merge crosses)."""

    def __init__(self, vocabulary: Vocabulary, max_states: int = 150_000) -> None:
        self.vocab = vocabulary
        self.max_states = max_states
        # The prefix tree: node -> {byte: child}, and the token that ends at a node.
        self.child: list[dict[int, int]] = [{}]
        self.ends: list[int] = [NO_TOKEN]
        for token in [*vocabulary.single.values(), *vocabulary.parts]:
            node = 0
            for byte in vocabulary.bytes[token]:
                node = self.child[node].setdefault(byte, len(self.child))
                if node == len(self.child):
                    self.child.append({})
                    self.ends.append(NO_TOKEN)
            self.ends[node] = token
        self.right: dict[int, list[tuple[int, int]]] = {}
        self.left: dict[int, list[tuple[int, int]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self._clear()

    def _clear(self) -> None:
        start = ((0, NO_TOKEN, 0),)
        self.ids = {start: 0}
        self.states = [start]
        self.steps: list[dict[int, tuple[int, int]]] = [{}]

    def neighbours(self, a: int, b: int) -> bool:
        """Whether ``a`` followed by ``b`` is the encoding of their joined text.

        ``a`` NO_TOKEN: whether ``b`` is the encoding of its own text.
        """
        known = self.fits.get((a, b))
        if known is None:
            if a == NO_TOKEN:
                known = b not in self.vocab.parts or self._own_encoding(b)
            else:
                known = self.neighbours(NO_TOKEN, b) and not self._crossed(a, b, NEVER)
            self.fits[a, b] = known
        return known

    def _own_encoding(self, token: int) -> bool:
        """Whether merging the token's two parts is what happens to its text."""
        rank, a, b = self.vocab.parts[token]
        if not (self.neighbours(NO_TOKEN, a) and self.neighbours(NO_TOKEN, b)):
            return False
        return not self._crossed(a, b, rank)

    def _crossed(self, a: int, b: int, own: int) -> bool:
        """Whether a merge other than ``own`` crosses the border of two tokens.

        It does when it ranks before the merges that consume the two tokens at
        the border; of equal merges the leftmost comes first.
        """
        right = self.right.get(a)
        if right is None:
            right = self.right[a] = self.vocab.edge(a, True)
        left = self.left.get(b)
        if left is None:
            left = self.left[b] = self.vocab.edge(b, False)
        rank = self.vocab.rank
        for x, x_until in right:
            for y, y_until in left:
                r = rank.get((x, y))
                if r is not None and r < x_until and r <= y_until and r != own:
                    return True
        return False

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """Build one transition: (next state, tokens emitted)."""
        matches, last, count, child, ends = [], NO_TOKEN, 0, self.child, self.ends
        for node, before, tokens in self.states[state]:
            node = child[node].get(byte)
            if node is not None:
                if child[node]:
                    matches.append((node, before, tokens))
                # One token at most ends here; the longest are tried first.
                if last == NO_TOKEN and ends[node] != NO_TOKEN:
                    if self.neighbours(before, ends[node]):
                        last, count = ends[node], tokens + 1
        key = (*[(n, b, t - count) for n, b, t in matches], (0, last, 0))
        to = self.ids.get(key)
        if to is None:
            to = self.ids[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        found = self.steps[state][byte] = (to, count)
        return found

    def _room(self) -> None:
        if len(self.states) > self.max_states:
            self._clear()
        if len(self.fits) > 2 * self.max_states:
            self.fits.clear()

    def count(self, word: bytes) -> int:
        """The number of tokens of one word."""
        self._room()
        steps, state, total = self.steps, 0, 0
        for byte in word:
            state, emitted = steps[state].get(byte) or self.step(state, byte)
            total += emitted
        return total
