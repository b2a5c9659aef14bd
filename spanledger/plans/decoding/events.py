"""Built-in event definitions, used to decode logs without a contract ABI."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanledger.functions.abi import (
    WORD_BYTES,
    read_hex_at,
    read_dynamic_bytes,
    add_hex_prefix,
)
from spanledger.functions.hexadecimal import is_hex_bytes, is_word, word_to_address
from spanledger.functions.keccak import keccak256
from spanledger.plans.chain.logs import TOPICS


class Event:
    """An event parsed from a Solidity declaration, with column expressions to match and decode its logs.

    ``topic`` defaults to the Keccak-256 hash of the event signature. Tuple parameters are not supported.
    """

    def __init__(self, declaration: str, topic: str | None = None) -> None:
        self.name, _, param_list = declaration.removesuffix(")").partition("(")
        params = [parameter.split() for parameter in param_list.split(",")]
        self.inputs = [
            {"name": name, "type": abi_type, "indexed": bool(flags)}
            for abi_type, *flags, name in params
        ]
        self.topic = topic or keccak256(
            f"{self.name}({','.join(abi_type for abi_type, *_ in params)})".encode()
        )
        self._indexed = [
            parameter["name"] for parameter in self.inputs if parameter["indexed"]
        ]
        self._in_data = [
            parameter["name"] for parameter in self.inputs if not parameter["indexed"]
        ]
        self._varies_in_size = any(
            abi_type.endswith(("bytes", "string", "]")) for abi_type, *_ in params
        )

    def description(self) -> dict:
        """Return the event as an ABI entry."""
        return {
            "type": "event",
            "name": self.name,
            "inputs": self.inputs,
            "topic": self.topic,
        }

    def emitted(self) -> Column:
        """Return a predicate matching well-formed, non-removed logs of this event."""
        data = F.col("data")
        is_match = ~F.col("event_removed") & (F.col("topic_0") == self.topic)
        for index, topic in enumerate(map(F.col, TOPICS[1:])):
            is_match &= is_word(topic) if index < len(self._indexed) else topic.isNull()
        if not self._in_data:
            return is_match
        extra_digits = (
            F.octet_length(data) - len("0x") - 2 * WORD_BYTES * len(self._in_data)
        )
        return (
            is_match
            & is_hex_bytes(data)
            & (extra_digits >= 0 if self._varies_in_size else extra_digits == 0)
        )

    def word(self, name: str) -> Column:
        """Extract a fixed-size parameter as a ``0x``-prefixed, 64-digit hex string."""
        if name in self._indexed:
            return F.col(TOPICS[self._indexed.index(name) + 1])
        return add_hex_prefix(
            read_hex_at(F.col("data"), self._in_data.index(name) * WORD_BYTES)
        )

    def address(self, name: str) -> Column:
        """Extract an ``address`` parameter."""
        return word_to_address(self.word(name))

    def content(self, name: str) -> Column:
        """Extract a ``bytes`` parameter as a ``0x``-prefixed hex string."""
        return add_hex_prefix(
            read_dynamic_bytes(F.col("data"), self._in_data.index(name))
        )


TOKEN_TRANSFER = Event(
    "Transfer(address indexed from, address indexed to, uint256 value)"
)
NFT_TRANSFER = Event(
    "Transfer(address indexed from, address indexed to, uint256 indexed tokenId)"
)

# Events defined by ERC-20, ERC-721, ERC-1155, ERC-173 and ERC-1967.
STANDARD_EVENTS = (
    TOKEN_TRANSFER,
    Event("Approval(address indexed owner, address indexed spender, uint256 value)"),
    NFT_TRANSFER,
    Event(
        "Approval(address indexed owner, address indexed approved, uint256 indexed tokenId)"
    ),
    Event(
        "ApprovalForAll(address indexed owner, address indexed operator, bool approved)"
    ),
    Event(
        "TransferSingle(address indexed operator, address indexed from, address indexed to, uint256 id, uint256 value)"
    ),
    Event(
        "TransferBatch(address indexed operator, address indexed from, address indexed to,"
        " uint256[] ids, uint256[] values)"
    ),
    Event("URI(string value, uint256 indexed id)"),
    Event(
        "OwnershipTransferred(address indexed previousOwner, address indexed newOwner)"
    ),
    Event("Upgraded(address indexed implementation)"),
)
