"""Trees as balanced parentheses: two bits a node, with subtrees found by excess.

A node opens a parenthesis, its children follow, and the node closes it. The
excess at a position is how many parentheses are open there. The least excess of
every block of ``BLOCK`` positions is kept, so that the search for a closing
parenthesis skips the blocks that can't hold it.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512


class Parentheses:
    """``opens`` tells for each position whether a parenthesis opens there."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.least = np.minimum.reduceat(self.excess, np.arange(0, len(opens), BLOCK)) if len(opens) else self.excess
        # Nodes, and nodes without children, before each position.
        self.rank = np.append(0, np.cumsum(opens))
        self.leaves = np.append(0, np.cumsum(opens[:-1] & ~opens[1:]))

    def find_close(self, at: int) -> int:
        """Where the parenthesis that opens at ``at`` closes."""
        wanted = self.excess[at] - 1
        block = at // BLOCK
        end = (block + 1) * BLOCK
        found = self.excess[at:end] <= wanted
        first = int(found.argmax())
        if found[first]:
            return at + first
        block += 1 + int((self.least[block + 1 :] <= wanted).argmax())
        return block * BLOCK + int((self.excess[block * BLOCK : (block + 1) * BLOCK] <= wanted).argmax())

    def subtrees(self) -> tuple[np.ndarray, np.ndarray]:
        """Per node in order of opening: the number of nodes that opened when its subtree ends, and its leaves."""
        starts = np.flatnonzero(self.opens)
        closes = np.fromiter(map(self.find_close, starts.tolist()), np.int64, len(starts))
        return self.rank[closes], self.leaves[closes] - self.leaves[starts]
