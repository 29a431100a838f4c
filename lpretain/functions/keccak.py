"""Keccak-256, the hash that names contract events; hashlib only has the later SHA-3, which pads differently.

It hashes one short declaration at a time while a plan is built, never table rows.
"""

from __future__ import annotations

_LANE = (1 << 64) - 1
_RATE = 136  # bytes taken in between two permutations


def _turn(lane: int, bits: int) -> int:
    return (lane << bits | lane >> (64 - bits)) & _LANE if bits else lane


def _permute(a: dict[tuple[int, int], int]) -> None:
    """24 rounds over 5 x 5 lanes of 64 bits, in place."""
    register = 1
    for _ in range(24):
        column = [a[x, 0] ^ a[x, 1] ^ a[x, 2] ^ a[x, 3] ^ a[x, 4] for x in range(5)]
        for x, y in a:
            a[x, y] ^= column[(x - 1) % 5] ^ _turn(column[(x + 1) % 5], 1)
        x, y, moving = 1, 0, a[1, 0]
        for step in range(24):
            x, y = y, (2 * x + 3 * y) % 5
            moving, a[x, y] = a[x, y], _turn(moving, (step + 1) * (step + 2) // 2 % 64)
        for y in range(5):
            row = [a[x, y] for x in range(5)]
            for x in range(5):
                a[x, y] = row[x] ^ (~row[(x + 1) % 5] & row[(x + 2) % 5])
        for j in range(7):
            register = (register << 1 ^ (register >> 7) * 0x71) & 0xFF
            if register & 2:
                a[0, 0] ^= 1 << ((1 << j) - 1)


def keccak256(data: bytes) -> bytes:
    """The 32-byte hash of data."""
    padded = bytearray(data + bytes(_RATE - len(data) % _RATE))
    padded[len(data)] ^= 0x01
    padded[-1] ^= 0x80
    lanes = {(x, y): 0 for y in range(5) for x in range(5)}
    for start in range(0, len(padded), _RATE):
        for i, place in enumerate(list(lanes)[: _RATE // 8]):
            lanes[place] ^= int.from_bytes(padded[start + 8 * i : start + 8 * i + 8], "little")
        _permute(lanes)
    return b"".join(lanes[x, 0].to_bytes(8, "little") for x in range(4))
