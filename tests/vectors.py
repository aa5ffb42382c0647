"""Calldata built byte by byte in plain Python, independently of the library's encoder."""

from __future__ import annotations

EXEC = bytes.fromhex("6a761202")
BATCH = bytes.fromhex("8d80ff0a")


def word(n: int) -> bytes:
    return n.to_bytes(32, "big")


def addr(i: int) -> bytes:
    """A made-up 20-byte address for tests."""
    return bytes([0xA0 + (i % 16)]) + i.to_bytes(19, "big")


def pad(b: bytes) -> bytes:
    return b + bytes((-len(b)) % 32)


def record(to: bytes, data: bytes = b"", operation: int = 0, value: int = 0) -> bytes:
    return bytes([operation]) + to + word(value) + word(len(data)) + data


def batch_call(packed: bytes) -> bytes:
    return BATCH + word(32) + word(len(packed)) + pad(packed)


def execution(to: bytes, data: bytes = b"", operation: int = 0, value: int = 0, signatures: bytes = b"",
              safe_tx_gas: int = 0, base_gas: int = 0, gas_price: int = 0, gas_token: bytes = bytes(20),
              refund: bytes = bytes(20)) -> bytes:
    head = [
        bytes(12) + to, word(value), word(320), word(operation), word(safe_tx_gas), word(base_gas),
        word(gas_price), bytes(12) + gas_token, bytes(12) + refund, word(352 + len(pad(data))),
    ]
    return EXEC + b"".join(head) + word(len(data)) + pad(data) + word(len(signatures)) + pad(signatures)
