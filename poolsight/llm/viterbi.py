"""Subword segmentation of a single word: Viterbi decoding driven by an Aho-Corasick automaton.

The automaton reads each character once. Its output links list every piece that ends at that
position, longest first, and each piece is a candidate for the position's best score.

In a unigram model any piece may follow any other, and the highest-scoring path is chosen. In a BPE
model the scores are merge ranks, and maximizing their sum does not reproduce BPE. Instead, a piece
may follow another only if running BPE on their concatenation yields exactly those two pieces.
Exactly one path satisfies this constraint, and it equals the BPE encoding of the whole word: any
merge across a piece boundary would also have occurred for that pair in isolation.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from functools import lru_cache
from math import inf

_PAIR_CACHE_SIZE = 1 << 18

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0


class _TrieNode:
    """A trie node representing a prefix of one or more pieces.

    Attributes:
        children: the child nodes, keyed by the next character.
        failure: the failure link, to the longest proper suffix that is also in the trie.
        output: the longest piece that ends here, as (piece, length, score, output link), where the
            output link is the next shorter match. None if no piece ends here.
    """

    __slots__ = ("children", "failure", "output")

    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.failure: _TrieNode | None = None
        self.output: tuple | None = None


class Segmenter:
    """Segments words into vocabulary pieces. With `by_merging`, the scores are BPE merge ranks."""

    def __init__(self, scores: Mapping[str, float], by_merging: bool) -> None:
        self._scores = scores
        self._root = _build_automaton(scores)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._may_follow = (
            lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart) if by_merging else None
        )

    def __call__(self, word: str) -> list[str]:
        """Segment a word. A character not covered by any piece is emitted as its own piece."""
        root, may_follow = self._root, self._may_follow
        state = root
        best_scores = [0.0]
        best_pieces = [""]
        for character in word:
            while character not in state.children and state is not root:
                state = state.failure
            state = state.children.get(character, root)

            max_score = -inf
            best_piece = ""
            output = state.output
            while output:
                piece, length, score, output = output
                score += best_scores[-length]
                if score > max_score and (
                    not may_follow or may_follow(best_pieces[-length], piece)
                ):
                    max_score, best_piece = score, piece
                    if may_follow:
                        break
            if (
                character not in self._scores
                and best_scores[-1] + self._unknown_score > max_score
            ):
                max_score = best_scores[-1] + self._unknown_score
                best_piece = character
            best_scores.append(max_score)
            best_pieces.append(best_piece)

        pieces, end = [], len(word)
        while end:
            pieces.append(best_pieces[end])
            end -= len(best_pieces[end])
        return pieces[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE (best rank first, leftmost on ties) yields exactly these two pieces."""
        symbols = list(left + right)
        get_rank = self._scores.get
        while len(symbols) > 1:
            ranks = [
                get_rank(first + second, -inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            best_rank = max(ranks)
            if best_rank == -inf:
                break
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


def _build_automaton(scores: Mapping[str, float]) -> _TrieNode:
    """Build a trie of the pieces, set failure and output links breadth-first, and return the root."""
    root = _TrieNode()
    for piece in scores:
        state = root
        for character in piece:
            if character not in state.children:
                state.children[character] = _TrieNode()
            state = state.children[character]

    queue = deque([(root, "")])
    while queue:
        parent, prefix = queue.popleft()
        for character, state in parent.children.items():
            suffix = parent.failure
            while suffix and character not in suffix.children:
                suffix = suffix.failure
            state.failure = suffix.children[character] if suffix else root
            text = prefix + character
            output_link = state.failure.output
            state.output = (
                (text, len(text), scores[text], output_link)
                if text in scores
                else output_link
            )
            queue.append((state, text))
    return root
