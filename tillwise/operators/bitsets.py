"""Bit matrix representation of one task's baskets, in which itemset containment is a bitwise AND."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


class ItemBitsets:
    """A bitmap index with one bitset per item and one bit per holder (an invoice or a customer)."""

    def __init__(self, table: pa.Table, holder_col: str = "invoice_no"):
        encoded_items = table["item"].combine_chunks().dictionary_encode()
        encoded_holders = table[holder_col].combine_chunks().dictionary_encode()
        self.items = encoded_items.dictionary.to_pylist()
        self.holders = encoded_holders.dictionary
        self._row_of = {item: row_index for row_index, item in enumerate(self.items)}

        # The extra last row is an all-zero sentinel for items that are not in this table.
        self.bits = np.zeros(
            (len(self.items) + 1, len(self.holders) // 64 + 1), np.uint64
        )
        word_index, bit_offset = np.divmod(
            encoded_holders.indices.to_numpy().astype(np.uint64), 64
        )
        np.bitwise_or.at(
            self.bits,
            (encoded_items.indices.to_numpy(), word_index),
            np.uint64(1) << bit_offset,
        )

    def holding(self, items: Iterable[str]) -> np.ndarray:
        """Return the bitset of holders that have all of ``items``."""
        return np.bitwise_and.reduce(
            self.bits[[self._row_of.get(item, -1) for item in items]]
        )


def count_bits(bits: np.ndarray) -> np.ndarray:
    """Return the number of set bits in each row."""
    return np.bitwise_count(bits).sum(axis=-1, dtype=np.int64)


def bit_positions(bits: np.ndarray) -> np.ndarray:
    """Return the positions of the set bits in a single row."""
    return np.flatnonzero(
        np.unpackbits(bits.astype("<u8").view(np.uint8), bitorder="little")
    )
