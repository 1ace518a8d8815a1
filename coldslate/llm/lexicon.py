"""Exact and fuzzy matching of words against a lexicon."""

from collections.abc import Iterable, Sequence

# Maximum number of cached DFA states before the cache is reset.
MAX_STATES = 100_000

# (trie node, edits used, character needed to complete a transposition or "").
NfaState = tuple[int, int, str]

# (edit distance, term index).
Match = tuple[int, int]


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms must match exactly to avoid false
    positives, as must very long ones, which are whole clauses in scripts without spaces.
    """
    return 0 if not 4 <= len(term) <= 64 else 1 if len(term) < 8 else 2


class LexiconAutomaton:
    """The intersection of a trie of terms with the Levenshtein automaton.

    An edit is an insertion, deletion, substitution or adjacent transposition. Early edits would
    expand the whole trie, so a word is scanned from both ends (Mihov and Schulz, 2004): forwards
    with at most half of a term's edits in its first half, and backwards with none in its second.
    """

    def __init__(self, terms: Sequence[str]):
        forward, backward, self._exact = [], [], {}
        for term_index, term in enumerate(terms):
            self._exact.setdefault(term, (0, term_index))
            if max_edits := max_edit_distance(term):
                first_half = len(term) // 2 + 1
                second_half = (len(term) + 1) // 2
                forward.append(
                    (
                        term_index,
                        term,
                        [max_edits // 2] * first_half + [max_edits] * second_half,
                    )
                )
                backward.append(
                    (
                        term_index,
                        term[::-1],
                        [0] * second_half + [max_edits] * first_half,
                    )
                )
        self._forward = _Reader(forward).read
        self._backward = _Reader(backward).read

    def match(self, word: str) -> Match | None:
        """Return the nearest term within its edit limit, if any. Ties go to the lowest index."""
        if word in self._exact:
            return self._exact[word]
        forward = self._forward(word)
        backward = self._backward(word[::-1])
        return min(forward, backward) if forward and backward else forward or backward


class _State(dict):
    """A DFA state (a set of reachable NFA states) that lazily maps characters to next states."""

    __slots__ = ("found", "places", "reader")

    def __init__(self, reader: "_Reader", nfa_states: tuple[NfaState, ...]):
        self.reader = reader
        self.places = nfa_states
        self.found = reader.nearest_term(nfa_states)

    def __missing__(self, char: str) -> "_State | None":
        state = self[char] = self.reader.advance(self.places, char)
        return state


class _Reader:
    """A single-direction automaton built from indexed terms and their per-depth edit budgets.

    Matching costs one lookup per character regardless of lexicon size, and most words are rejected
    after a few characters. DFA states are built lazily on first use.
    """

    def __init__(self, terms: Iterable[tuple[int, str, list[int]]]):
        self._children, self._terms = [{}], {}
        # Each node's edit budget, and the largest budget reachable from it with one more edit.
        self._budgets, self._ahead = {0: 0}, {0: 0}
        for term_index, term, budgets in terms:
            path = [0]
            for char in term:
                path.append(
                    self._children[path[-1]].setdefault(char, len(self._children))
                )
                if path[-1] == len(self._children):
                    self._children.append({})
            for depth, node in enumerate(path):
                self._budgets[node] = max(self._budgets.get(node, 0), budgets[depth])
                self._ahead[node] = max(
                    self._ahead.get(node, 0), *budgets[depth : depth + 3]
                )
            self._terms.setdefault(path[-1], (term_index, budgets[-1]))
        self._reset()

    def read(self, word: str) -> Match | None:
        if len(self._states) > MAX_STATES:
            self._reset()
        state = self._start
        for char in word:
            if (state := state[char]) is None:
                return None
        return state.found

    def nearest_term(self, nfa_states: Iterable[NfaState]) -> Match | None:
        candidates = [
            (edits, self._terms.get(node))
            for node, edits, pending_char in nfa_states
            if not pending_char
        ]
        matches = [
            (edits, entry[0])
            for edits, entry in candidates
            if entry and edits <= entry[1]
        ]
        return min(matches, default=None)

    def advance(self, nfa_states: Iterable[NfaState], char: str) -> _State | None:
        next_states = []
        for node, edits, pending_char in nfa_states:
            if pending_char:
                next_states += [(node, edits, "")] if pending_char == char else []
                continue
            if char in self._children[node]:
                next_states.append((self._children[node][char], edits, ""))
            if edits < self._ahead[node]:
                next_states.append((node, edits + 1, ""))
                for skipped_char, child in self._children[node].items():
                    next_states.append((child, edits + 1, ""))
                    if char in self._children[child]:
                        next_states.append(
                            (self._children[child][char], edits + 1, skipped_char)
                        )
        return self._state(next_states)

    def _reset(self) -> None:
        self._states = {}
        self._start = self._state([(0, 0, "")])

    def _state(self, stack: list[NfaState]) -> _State | None:
        """Return the DFA state for the epsilon closure (deletions), keeping minimum edit counts."""
        min_edits = {}
        while stack:
            node, edits, pending_char = stack.pop()
            if edits < min_edits.get((node, pending_char), self._budgets[node] + 1):
                min_edits[node, pending_char] = edits
                if not pending_char and edits < self._ahead[node]:
                    stack += [
                        (child, edits + 1, "")
                        for child in self._children[node].values()
                    ]
        nfa_states = tuple(
            sorted(
                (node, edits, pending_char)
                for (node, pending_char), edits in min_edits.items()
            )
        )
        if nfa_states and nfa_states not in self._states:
            self._states[nfa_states] = _State(self, nfa_states)
        return self._states.get(nfa_states)
