"""Vectorized text processing within a Spark task, using flat NumPy arrays.

Words and word n-grams are identified by 64-bit hashes.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.documents import WHITE_SPACE, text_or_empty

# Target block size in bytes. A block extends past it to the end of its last document.
BLOCK_BYTES = 1 << 20
SPACE = ord(" ")
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_folding_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return bytes(
        SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


FOLD_CASE = _build_folding_table(WHITE_SPACE)
FOLD_CASE_AND_PUNCTUATION = _build_folding_table(WHITE_SPACE + string.punctuation)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one row per document: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of_sizes(values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return Ragged(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, doc_index: int) -> np.ndarray:
        return self.values[self.bounds[doc_index] : self.bounds[doc_index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The document index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.bounds)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` per document."""
        totals = np.zeros(len(self), np.int64 if values.dtype == bool else values.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return each document's distinct values in ascending order, and their counts."""
        sorted_values = self.values.copy()
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            sorted_values[start:end].sort()
        is_first = np.ones(len(sorted_values) + 1, bool)
        is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
        is_first[self.bounds] = True
        return self.holding(sorted_values).where(is_first[:-1]), np.diff(
            np.flatnonzero(is_first)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert rows of 64-bit integers to an Arrow list array (Spark's `array<bigint>`)."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


def text_bytes() -> Column:
    """Cast the text to binary, appending a newline so words never span adjacent documents."""
    return F.concat(text_or_empty(), F.lit("\n")).cast("binary").alias("text_bytes")


def split_into_blocks(texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
    """Split a `text_bytes` column into blocks of whole documents, yielding (row slice, block)."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    start = 0
    while start < len(texts):
        end = min(int(np.searchsorted(bounds, bounds[start] + BLOCK_BYTES)), len(texts))
        values = np.frombuffer(content, np.uint8)[bounds[start] : bounds[end]]
        yield slice(start, end), Ragged(values, bounds[start : end + 1] - bounds[start])
        start = end


def map_blocks(
    docs: DataFrame,
    func: Callable[[Ragged], Sequence],
    schema: str,
    *passthrough: Column | str,
) -> DataFrame:
    """Apply `func` to each block, returning the `passthrough` columns plus those in `schema`."""
    input_df = docs.select(*passthrough, text_bytes())
    output_schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(schema).fields]
    )
    names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, block in split_into_blocks(batch.columns[-1]):
                yield pa.record_batch(
                    [*batch[row_slice].columns[:-1], *func(block)], names
                )

    return input_df.mapInArrow(process_batches, output_schema)


def translate_bytes(values: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(values.tobytes().translate(table), np.uint8)


def uint64_windows(values: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight-byte sliding window at each offset as a uint64, zero-padding the end."""
    return np.ndarray(
        len(values), f"{byte_order}u8", values.tobytes() + bytes(8), strides=(1,)
    )


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def mixed(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """A tokenized block: word hashes per document, and each word's byte offsets in the block."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def split_words(block: Ragged, folding_table: bytes = FOLD_CASE) -> Words:
    normalized = translate_bytes(block.values, folding_table)
    boundaries = np.flatnonzero(np.diff(normalized != SPACE, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    chunks = uint64_windows(normalized)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk = chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mixed(chunk + remaining.view(np.uint64) * HASH_BASE)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = Ragged.of_sizes(np.repeat(long_words, extra_chunks), extra_chunks)
    offsets = starts[word_indices.values] + 8 * ranges(
        np.ones_like(extra_chunks), extra_chunks
    )
    hashes[long_words] = mixed(
        hashes[long_words]
        + word_indices.sums(hash_chunks(offsets, ends[word_indices.values] - offsets))
    )
    return Words(Ragged(hashes, np.searchsorted(starts, block.bounds)), starts, ends)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash every `width`-word shingle, in order. Shorter non-empty documents yield one shingle."""
    padded = np.zeros(len(words.values) + (len(words) + 1) * width, np.uint64)
    padded[np.arange(len(words.values)) + words.owners * width] = words.values
    hashes = padded[:-width].copy()
    for offset in range(1, width):
        hashes *= HASH_BASE
        hashes += padded[offset : offset - width]
    sizes = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    starts = words.bounds[:-1] + np.arange(len(words)) * width
    return Ragged.of_sizes(mixed(hashes[ranges(starts, sizes)]), sizes)


class KeyIndex:
    """A lookup index over an ascending array of distinct 64-bit keys.

    A hash table resolves most lookups in one probe; collisions fall back to binary search.
    """

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._bits = (4 * len(keys) + 1).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int32)
        self._slots[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * HASH_BASE >> 64 - self._bits).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not found."""
        indices = self._slots.take(self._slot(keys)).astype(np.int64)
        if len(self._keys):
            collisions = np.flatnonzero(
                (self._keys.take(indices) != keys) & (indices >= 0)
            )
            candidates = np.searchsorted(self._keys[:-1], keys[collisions])
            indices[collisions] = np.where(
                self._keys[candidates] == keys[collisions], candidates, -1
            )
        return indices
