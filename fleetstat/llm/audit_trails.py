"""Strings of edits that share their beginnings.

A search that keeps several best edit strings at once would copy them at every step. Here each
string is a chain of pieces that points back to the one it extends. Every piece also points 2, 4,
8 ... pieces back and knows a hash of its whole string, so two strings are compared in
logarithmic time: halving steps find where they part, and the pieces there decide.
"""

from __future__ import annotations

MODULUS, BASE = (1 << 61) - 1, 1_000_003


class Trails:
    """A tree of strings; number 0 is the empty one.

    Compared strings must have equally many pieces, and of two different pieces in one place
    neither may begin with the other.
    """

    def __init__(self):
        self.pieces, self.hashes = [""], [0]
        self.back: list[tuple[int, ...]] = [()]  # 1, 2, 4 ... pieces back

    def add(self, trail: int, piece: str) -> int:
        """The number of the string ``trail`` with ``piece`` behind it."""
        back, at, level = [trail], trail, 0
        while len(self.back[at]) > level:
            at = self.back[at][level]
            back.append(at)
            level += 1
        self.pieces.append(piece)
        self.hashes.append((self.hashes[trail] * BASE + hash(piece)) % MODULUS)
        self.back.append(tuple(back))
        return len(self.pieces) - 1

    def before(self, a: int, a_piece: str, b: int, b_piece: str) -> bool:
        """Whether ``a`` with ``a_piece`` comes before ``b`` with ``b_piece`` in the alphabet's order."""
        if a == b:
            return a_piece < b_piece
        if self.hashes[a] == self.hashes[b]:
            return (self.text(a), a_piece) < (self.text(b), b_piece)  # equal, or a collision
        first, second = a, b
        for level in range(len(self.back[a]) - 1, -1, -1):
            if level < len(self.back[first]):
                x, y = self.back[first][level], self.back[second][level]
                if self.hashes[x] != self.hashes[y]:
                    first, second = x, y
        if self.back[first][0] != self.back[second][0]:
            # Equal hashes of different chains: only the strings themselves can tell.
            return self.text(a) < self.text(b)
        return self.pieces[first] < self.pieces[second]

    def text(self, trail: int) -> str:
        """The whole string."""
        pieces = []
        while trail:
            pieces.append(self.pieces[trail])
            trail = self.back[trail][0]
        return "".join(reversed(pieces))
