"""Fixed-depth parse tree that clusters lines into templates (He et al., "Drain", 2017).

Lines are routed to a leaf by token count and then by their leading tokens. Within a leaf, a line
joins the cluster of the first similar *representative*, or starts a new cluster. Each cluster
defines a template, with a wildcard at every position where its lines differ.

Similar lines differ in at most k positions. If the positions are split into k + 1 *blocks*, at
least one block must match exactly (pigeonhole principle), so candidates are found by blocking key.
"""

import math
import re
from collections import defaultdict
from operator import ne

WILDCARD = b"<*>"

# Tokens containing a digit, an address or a path are treated as variables up front.
_VARIABLE_BYTES = b"0123456789@/"
_VARIABLE_PATTERN = re.compile(b"[" + _VARIABLE_BYTES + b"]")


def tokens_of(line: bytes) -> list[bytes]:
    """Split a line on ASCII whitespace and mask variable tokens with wildcards.

    A line that is mostly variables, such as a row of numbers, is treated as data and left unmasked.
    """
    tokens = line.split()
    if len(line.translate(None, _VARIABLE_BYTES)) == len(line):
        return tokens
    masked = [
        WILDCARD if _VARIABLE_PATTERN.search(token) else token for token in tokens
    ]
    return masked if 2 * masked.count(WILDCARD) <= len(tokens) else tokens


def leaf_path(tokens: list[bytes], depth: int) -> bytes:
    """Build the leaf key from the token count and the first ``depth`` tokens."""
    return b" ".join([b"%d" % len(tokens), *tokens[:depth]])


def max_mismatches(length: int, similarity: float) -> int:
    """Return the maximum Hamming distance between two similar lines of ``length`` tokens."""
    return length - math.ceil(round(similarity * length, 9))


def blocking_keys(tokens: list[bytes], depth: int, similarity: float) -> list[bytes]:
    """Return one key per block, made of the block index and the block's tokens.

    Adjacent words tend to co-occur, so blocks are strided rather than contiguous.
    """
    num_blocks = max_mismatches(len(tokens), similarity) + 1
    return [
        b" ".join([b"%d" % block, *tokens[depth + block :: num_blocks]])
        for block in range(num_blocks)
    ]


class Leaf:
    """Stores the cluster representatives of one leaf, up to ``capacity`` tokens."""

    def __init__(self, depth: int, similarity: float, capacity: float = math.inf):
        self._depth = depth
        self._similarity = similarity
        self._room = capacity
        self._founders: list[tuple[int, list[bytes]]] = []
        self._holders: defaultdict[bytes, list[int]] = defaultdict(list)

    def add(self, line: int, tokens: list[bytes]) -> int | None:
        """Cluster a line and return its representative, or None if unmatched and the leaf is full."""
        keys = blocking_keys(tokens, self._depth, self._similarity)
        for index in sorted(set().union(*filter(None, map(self._holders.get, keys)))):
            candidate_line, candidate_tokens = self._founders[index]
            if sum(map(ne, tokens, candidate_tokens)) < len(keys):
                return candidate_line
        if self._room <= 0:
            return None
        for key in keys:
            self._holders[key].append(len(self._founders))
        self._founders.append((line, tokens))
        self._room -= len(tokens)
        return line
