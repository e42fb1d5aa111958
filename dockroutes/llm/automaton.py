"""Compile byte-level BPE merges into a deterministic finite automaton (DFA) over tokens.

The automaton accepts exactly the token sequences that BPE produces (Berglund, Martens and van der
Merwe, "Constructing a BPE tokenization DFA", 2024). It starts as one state with a self-loop for
every byte. Applying a merge ``u v`` adds an arc ``uv`` alongside every arc ``u``, and redirects all
``u`` arcs to a copy of their target state that has no ``v`` arc. A word is encoded by finding the
unique path whose labels concatenate to it.

All arcs with the same label share a target state, so the transition table needs only one bit per
state and label. Rows are split into copy-on-write pages: a copied row shares every page that the
merge does not modify.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping, Sequence
from typing import NamedTuple

PAGE_SHIFT = 10
PAGE_BITS = 1 << PAGE_SHIFT
FULL_PAGE = (1 << PAGE_BITS) - 1
NO_LABEL = -1
BYTES = [bytes([byte]) for byte in range(256)]

Merge = tuple[bytes, bytes]


class Automaton(NamedTuple):
    """DFA lookup tables. A state is identified by its offset in ``rows``; the start state is 0."""

    rows: array
    pages: list[int]
    # Indexed by label: target state, length in bytes and vocabulary id.
    targets: array
    lengths: array
    token_ids: array
    # A byte trie of the labels, the longest matching label at each trie node, and for each label
    # the longest label that is a proper prefix of it.
    trie: dict[int, int]
    longest: array
    shorter: array

    def has_arc(self, state: int, label: int) -> bool:
        """Return whether ``state`` has a transition on ``label``."""
        return (
            self.pages[self.rows[state + (label >> PAGE_SHIFT)]] >> label % PAGE_BITS
            & 1
            == 1
        )

    def _longest_label(self, word: bytes, start: int) -> int:
        node, trie = 0, self.trie
        for position in range(start, len(word)):
            child = trie.get(node << 8 | word[position])
            if child is None:
                break
            node = child
        return self.longest[node]

    def encode(self, word: bytes) -> list[int]:
        """Encode one pre-tokenized word as token ids.

        Tries the longest label first and backtracks when none matches. Each prefix has a unique
        path, so no position is entered twice and the running time is linear in the word length.
        """
        path, position, label = [], 0, self._longest_label(word, 0)
        while position < len(word):
            state = self.targets[path[-1]] if path else 0
            while label != NO_LABEL and not self.has_arc(state, label):
                label = self.shorter[label]
            if label == NO_LABEL:
                position -= self.lengths[path[-1]]
                label = self.shorter[path.pop()]
            else:
                path.append(label)
                position += self.lengths[label]
                label = self._longest_label(word, position)
        return [self.token_ids[label] for label in path]


def _assign_token_labels(
    merges: Sequence[Merge],
) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """Return each token's label and the exclusive end of its label range.

    A token's range covers all tokens formed by merging onto its right. Later merges get lower
    labels within the range, so the labels of unapplied merges always stay contiguous.
    """
    known_tokens = set(BYTES)
    for left, right in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError(
                f"The merge {left!r} {right!r} comes too early or repeats a token"
            )
        known_tokens.add(left + right)
    range_sizes = dict.fromkeys(known_tokens, 1)
    for left, right in reversed(merges):
        range_sizes[left] += range_sizes[left + right]
    labels, free_range_ends, next_label = {}, {}, 0
    for token in BYTES:
        labels[token] = next_label
        free_range_ends[token] = next_label = next_label + range_sizes[token]
    for left, right in merges:
        token = left + right
        free_range_ends[token] = free_range_ends[left]
        labels[token] = free_range_ends[left] = (
            free_range_ends[left] - range_sizes[token]
        )
    return labels, {
        token: label + range_sizes[token] for token, label in labels.items()
    }


def _add_state(automaton: Automaton, source_state: int, excluded_labels: range) -> int:
    """Add and return a copy of ``source_state`` with no arcs for ``excluded_labels``."""
    rows, pages = automaton.rows, automaton.pages
    state = len(rows)
    rows.extend(
        rows[source_state : source_state + (len(automaton.targets) >> PAGE_SHIFT) + 1]
    )
    clear_mask = (1 << len(excluded_labels)) - 1 << excluded_labels.start % PAGE_BITS
    for page in range(
        excluded_labels.start >> PAGE_SHIFT, (excluded_labels[-1] >> PAGE_SHIFT) + 1
    ):
        remaining_bits = pages[rows[state + page]] & ~clear_mask
        rows[state + page] = len(pages) if remaining_bits else 0
        pages.extend([remaining_bits] if remaining_bits else [])
        clear_mask >>= PAGE_BITS
    return state


def compile_merges(
    merges: Sequence[Merge], vocabulary: Mapping[bytes, int]
) -> Automaton:
    """Build the automaton by applying the merges in priority order."""
    labels, range_ends = _assign_token_labels(merges)
    tokens = sorted(labels, key=labels.get)
    automaton = Automaton(
        rows=array("i", [1] * ((len(tokens) >> PAGE_SHIFT) + 1)),
        pages=[0, FULL_PAGE],
        targets=array("i", [0] * len(tokens)),
        lengths=array("i", map(len, tokens)),
        token_ids=array("i", (vocabulary[token] for token in tokens)),
        trie={},
        longest=array("i", [NO_LABEL]),
        shorter=array("i", [NO_LABEL] * len(tokens)),
    )
    # Rows start with every label's bit set, including those of later merges. A state without ``v``
    # must not accept tokens that later merges extend from ``v``, so that whole range is cleared.
    targets, reachable = automaton.targets, set(BYTES)
    for left, right in merges:
        u = labels[left]
        v = labels[right]
        uv = labels[left + right]
        if {left, right} <= reachable and automaton.has_arc(targets[u], v):
            reachable.add(left + right)
            targets[uv] = targets[v]
            targets[u] = _add_state(automaton, targets[u], range(v, range_ends[right]))
        range_ends[left] = uv

    trie, longest = automaton.trie, automaton.longest
    for token in sorted(reachable):
        node = 0
        for byte in token:
            if node << 8 | byte not in trie:
                trie[node << 8 | byte] = len(longest)
                longest.append(longest[node])
            node = trie[node << 8 | byte]
        automaton.shorter[labels[token]], longest[node] = longest[node], labels[token]
    return automaton
