"""Byte-pair encoding (BPE) of one piece of text by dynamic programming over its prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. Each prefix therefore has exactly one valid last token: the one that ends there
and is compatible with the last token of the preceding prefix. Storing that token for every byte
position gives the encodings of all prefixes, and appending bytes never changes earlier entries.
"""

from collections.abc import Callable, Sequence
from math import inf

# A cache is cleared when an insert would take it past this size.
MAX_CACHE_ENTRIES = 600_000


class BoundedCache(dict):
    """A size-limited memoization cache whose hits cost only a dict lookup."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class PrefixEncoder:
    """A BPE encoder in which a token's index in ``tokens`` is both its ID and its merge rank."""

    def __init__(self, tokens: Sequence[bytes]):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self._stems = {
            token[:size] for token in tokens for size in range(len(token) + 1)
        }
        self._no_token = len(tokens)
        self._longest_token = max(map(len, tokens))
        self._histories = BoundedCache(self._merge_history)
        self._may_follow = BoundedCache(self._stay_apart)
        self._states = {}

    def encode(self, piece: bytes, last_ids: Sequence[int] = ()) -> list[int]:
        """Encode ``piece`` as token IDs, reusing ``last_ids`` from :meth:`last_tokens` if given.

        A piece that is already in the vocabulary maps directly to its token, without merging.
        """
        if piece in self.ranks:
            return [self.ranks[piece]]
        return self.read_tokens(last_ids or self.last_tokens(piece))

    def last_tokens(self, piece: bytes, prefix_ids: Sequence[int] = ()) -> list[int]:
        """Return the ID of the valid last token for each non-empty prefix of ``piece``.

        ``prefix_ids`` holds the results for the leading bytes, computed before an append or edit.
        """
        last_ids = [self._no_token, *prefix_ids]
        is_compatible = self._may_follow
        state = self._state(
            self._longest_stem(piece[: len(prefix_ids)]) if prefix_ids else b""
        )
        for byte in piece[len(prefix_ids) :]:
            state, matches = state[byte]
            for token, prev_offset, pair_key in matches:
                if is_compatible[pair_key + last_ids[prev_offset]]:
                    last_ids.append(token)
                    break
        return last_ids[1:]

    def mend(
        self, piece: bytes, prefix_ids: list[int], suffix_ids: list[int]
    ) -> list[int]:
        """Update :meth:`last_tokens` after an edit, reusing the unchanged prefix and suffix.

        ``prefix_ids`` remain valid. No entry looks back further than the maximum token length, so
        ``suffix_ids`` can be reused once that many consecutive recomputed entries match them.
        """
        last_ids = prefix_ids
        edit_end = len(piece) - len(suffix_ids)
        lookback = self._longest_token
        window = 2 * lookback
        while len(
            last_ids := self.last_tokens(piece[: edit_end + window], last_ids)
        ) < len(piece):
            if last_ids[-lookback:] == suffix_ids[window - lookback : window]:
                return last_ids + suffix_ids[window:]
            window *= 2
        return last_ids

    def read_tokens(self, last_ids: Sequence[int]) -> list[int]:
        """Reconstruct the encoding by backtracking from the end of ``last_ids``."""
        token_ids = []
        end = len(last_ids)
        tokens = self.tokens
        while end:
            token_ids.append(token := last_ids[end - 1])
            end -= len(tokens[token])
        return token_ids[::-1]

    def _longest_stem(self, text: bytes) -> bytes:
        """Return the longest suffix of ``text`` that is a prefix of some token."""
        text = text[-self._longest_token :]
        while text not in self._stems:
            text = text[1:]
        return text

    def _state(self, prefix: bytes) -> BoundedCache:
        """Return the state for ``prefix`` in the vocabulary's lazily built Aho-Corasick automaton.

        A state maps a byte to the next state and the tokens that end at that byte, longest first.
        """

        def compute_transition(
            byte: int,
        ) -> tuple[BoundedCache, list[tuple[int, int, int]]]:
            next_prefix = self._longest_stem(prefix + bytes([byte]))
            matches = [
                (token, start - len(next_prefix), token * (self._no_token + 1))
                for start in range(len(next_prefix))
                if (token := self.ranks.get(next_prefix[start:])) is not None
            ]
            return self._state(next_prefix), matches

        if prefix not in self._states:
            self._states[prefix] = BoundedCache(compute_transition)
        return self._states[prefix]

    def _merge_history(self, token: int) -> list[tuple[bytes, bytes, float]]:
        """Run BPE on a token's bytes, returning (first part, last part, merge rank) per step."""
        parts = [bytes([byte]) for byte in self.tokens[token]]
        history = []
        while True:
            ranks = [
                self.ranks.get(left + right, inf)
                for left, right in zip(parts, parts[1:])
            ]
            min_rank = min(ranks, default=inf)
            history.append((parts[0], parts[-1], min_rank))
            if min_rank == inf:
                return history
            merge_index = ranks.index(min_rank)
            parts[merge_index : merge_index + 2] = [self.tokens[min_rank]]

    def _stay_apart(self, pair_key: int) -> bool:
        """Return whether BPE can produce the right token and no merge crosses the pair boundary."""
        right, left = divmod(pair_key, self._no_token + 1)
        right_history = self._histories[right]
        if right_history[-1][0] != self.tokens[right]:
            return False
        if left == self._no_token:
            return True
        left_history = self._histories[left]
        left_step = 0
        right_step = 0
        while True:
            (_, tail, left_rank), (head, _, right_rank) = (
                left_history[left_step],
                right_history[right_step],
            )
            # Rank ties are broken in favour of the leftmost merge.
            if left_rank > self.ranks.get(tail + head, inf) <= right_rank:
                return False
            if left_rank > right_rank:
                right_step += 1
            elif left_rank == inf:
                return True
            else:
                left_step += 1
