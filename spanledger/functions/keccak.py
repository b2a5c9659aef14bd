"""Keccak-256 for hashing event signatures. ``hashlib`` only provides the SHA-3 variant.

It runs only on the small set of event declarations, never on logs. See FIPS 202 for the algorithm.
"""

import struct
import sys
from functools import reduce
from operator import xor

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 136


def _rotate_left(lane: int, bits: int) -> int:
    return (lane << bits | lane >> (64 - bits)) % 2**64


def _permute(lanes: list[int]) -> list[int]:
    lfsr = 1
    for _ in range(24):
        parity = [reduce(xor, lanes[x::5]) for x in range(5)]
        theta = [
            lane ^ parity[(i - 1) % 5] ^ _rotate_left(parity[(i + 1) % 5], 1)
            for i, lane in enumerate(lanes)
        ]
        rho_pi, x, y = theta.copy(), 1, 0
        for step in range(1, 25):
            lane = _rotate_left(theta[x + 5 * y], step * (step + 1) // 2 % 64)
            x, y = y, (2 * x + 3 * y) % 5
            rho_pi[x + 5 * y] = lane
        rows = (rho_pi[start : start + 5] for start in range(0, 25, 5))
        lanes = [
            row[x] ^ (~row[(x + 1) % 5] & row[(x + 2) % 5])
            for row in rows
            for x in range(5)
        ]
        for power in range(7):
            lanes[0] ^= (lfsr & 1) << (2**power - 1)
            lfsr = (lfsr << 1) ^ (0x171 if lfsr & 0x80 else 0)
    return lanes


def keccak256(message: bytes, padding: int = 0x01) -> str:
    """Return the digest as ``0x`` followed by 64 hex digits. Set ``padding`` to 0x06 for SHA3-256."""
    padded = bytearray([*message, padding])
    padded += bytes(-len(padded) % _BLOCK_BYTES)
    padded[-1] |= 0x80
    lanes = [0] * 25
    for block in struct.iter_unpack("<17Q", padded):
        lanes = _permute([*map(xor, lanes, block), *lanes[len(block) :]])
    return "0x" + struct.pack("<4Q", *lanes[:4]).hex()
