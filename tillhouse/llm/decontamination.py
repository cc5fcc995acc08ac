"""Detect documents that contain benchmark items, even if their passages are reordered.

A seed is an n-gram of `min_match` tokens and is the join key between documents and items. Every
tile (contiguous match) consists of seeds, so greedy string tiling only runs on pairs whose shared
seeds cover enough of the item. Tokens are words with ASCII punctuation removed and A-Z lowercased.

A benchmark with a small token count is broadcast to avoid a shuffle. A larger one is joined to the
documents in `seed_join`, and only candidate texts are shuffled for tiling.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillhouse.llm.blocks import (
    FOLD_CASE_AND_PUNCTUATION,
    KeyIndex,
    Ragged,
    split_into_blocks,
    map_blocks,
    ranges,
    shingles,
    split_words,
    text_bytes,
)
from tillhouse.llm.documents import semi_join_docs, row_key, anti_join_docs
from tillhouse.llm.seed_join import find_candidate_pairs
from tillhouse.llm.tiling import greedy_tiles
from tillhouse.operators.keyed import skew_join
from tillhouse.sources.scratch import Scratch

_TILES_SCHEMA = "array<struct<item_start: int, text_start: int, length: int>>"
_LEAKS_SCHEMA = f"array<struct<item_id: long, covered: int, coverage: double, tiles: {_TILES_SCHEMA}>>"


@dataclass(frozen=True)
class TilingConfig:
    """An item has leaked if tiles of at least `min_match` tokens cover `percent` of its tokens.

    A benchmark is broadcast if it has at most `part_tokens` tokens (8 bytes each). For a larger
    one, each text is compared with chunks of about that many tokens. This setting bounds memory
    usage and does not affect results.
    """

    min_match: int = 5
    percent: int = 50
    part_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Tiles need a token, and the percentage must be from 1 to 100."
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one row per document row and leaked benchmark item.

    The output columns are `doc_id`, `row_key`, `item_id`, `covered`, `coverage` and `tiles`.

    `benchmark` must have an integer `item_id` and `text`. Texts with fewer than `min_match` tokens,
    including null and empty ones, never match on either side. Rows of both tables are compared
    independently, regardless of their ids. If either table is empty, the result is empty. Texts are
    never truncated, and other columns are ignored regardless of name. Ties between tiles of equal
    length are broken by start position.
    """

    def tokenize(block: Ragged) -> list:
        tokens = _tokenize(block)
        return [tokens.to_arrow(), shingles(tokens, config.min_match).to_arrow()]

    item_id = F.col("item_id").cast("long")
    tokenized = map_blocks(
        benchmark, tokenize, "tokens array<long>, seeds array<long>", item_id
    )
    with Scratch(docs.sparkSession) as scratch:
        items, metrics = scratch.stage_measured(
            tokenized.where(F.size("tokens") >= config.min_match).distinct(),
            tokens=F.coalesce(F.sum(F.size("tokens")), F.lit(0)),
        )
        if metrics["tokens"] <= config.part_tokens:
            leaks = _find_leaks_by_broadcast(docs, items, config)
        else:
            leaks = _find_leaks_by_join(docs, items, config, scratch)
    return leaks.select("row_key.doc_id", "row_key", F.inline("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows not flagged by `find_leaks`, preserving all columns."""
    contaminated_keys = find_leaks(docs, benchmark, config).select("row_key").distinct()
    return anti_join_docs(docs, contaminated_keys, Scratch(docs.sparkSession))


def _tokenize(block: Ragged) -> Ragged:
    return split_words(block, FOLD_CASE_AND_PUNCTUATION).hashes


def _unpack_items(items: pa.Table) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the item ids, the flattened tokens and the token count of each item."""
    token_lists = items["tokens"].combine_chunks()
    sizes = token_lists.value_lengths().to_numpy()
    return items["item_id"].to_pylist(), token_lists.flatten().to_numpy(), sizes


def _find_leaks_by_broadcast(
    docs: DataFrame, items: DataFrame, config: TilingConfig
) -> DataFrame:
    unpacked_items = _unpack_items(items.select("item_id", "tokens").toArrow())
    broadcast_items = docs.sparkSession.sparkContext.broadcast(unpacked_items)
    arrow_type = to_arrow_type(DataType.fromDDL(_LEAKS_SCHEMA))
    seed_index = None

    def find_block_leaks(block: Ragged) -> list:
        nonlocal seed_index
        seed_index = seed_index or _SeedIndex(*broadcast_items.value, config)
        return [pa.array(seed_index.leaks_per_text(_tokenize(block)), arrow_type)]

    return map_blocks(docs, find_block_leaks, f"leaks {_LEAKS_SCHEMA}", row_key())


def _find_leaks_by_join(
    docs: DataFrame, items: DataFrame, config: TilingConfig, scratch: Scratch
) -> DataFrame:
    result_scratch = Scratch(docs.sparkSession)
    item_chunks = result_scratch.stage(
        _find_candidate_items(docs, items, config, scratch)
    )
    candidates = semi_join_docs(docs, item_chunks, result_scratch).select(
        row_key(), text_bytes()
    )
    schema = StructType([candidates.schema["row_key"]]).add(
        "leaks", DataType.fromDDL(_LEAKS_SCHEMA)
    )
    arrow_type = to_arrow_type(schema["leaks"].dataType)

    def find_text_leaks(text: np.ndarray, chunk: pa.ListScalar) -> list[dict]:
        seed_index = _SeedIndex(
            *_unpack_items(pa.Table.from_struct_array(chunk.values)), config
        )
        return seed_index.leaks_per_text(Ragged(text, np.array([0, len(text)])))[0]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, block in split_into_blocks(batch["text_bytes"]):
                texts, rows = _tokenize(block), batch[row_slice]
                leaks = [
                    find_text_leaks(texts[i], chunk)
                    for i, chunk in enumerate(rows["items"])
                ]
                columns = [rows["row_key"], pa.array(leaks, arrow_type)]
                yield pa.record_batch(columns, ["row_key", "leaks"])

    return skew_join(candidates, item_chunks, ["row_key"]).mapInArrow(
        process_batches, schema
    )


def _find_candidate_items(
    docs: DataFrame, items: DataFrame, config: TilingConfig, scratch: Scratch
) -> DataFrame:
    """Return the candidate `items` for each `row_key`, split across rows to limit chunk size."""

    def compute_seeds(block: Ragged) -> Ragged:
        return shingles(_tokenize(block), config.min_match)

    size = F.size("tokens").cast("long")
    min_covered = F.ceil(size * config.percent / 100)
    items = items.withColumns(
        {"item": F.xxhash64("item_id", "tokens"), "size": size, "needed": min_covered}
    )
    pairs = scratch.stage(
        find_candidate_pairs(docs, items, compute_seeds, config.min_match, scratch)
    )
    chunk_counts = pairs.groupBy("row_key").agg(
        F.ceil(F.sum("size") / config.part_tokens).alias("parts")
    )
    contents = items.select("item", F.struct("item_id", "tokens").alias("content"))
    return (
        skew_join(skew_join(pairs, chunk_counts, ["row_key"]), contents, ["item"])
        .groupBy("row_key", F.pmod("item", "parts"))
        .agg(F.collect_list("content").alias("items"))
        .select("row_key", "items")
    )


class _SeedIndex:
    """Inverted index from each seed to its positions in the flattened item tokens."""

    def __init__(
        self,
        ids: list[int],
        tokens: np.ndarray,
        sizes: np.ndarray,
        config: TilingConfig,
    ):
        self.ids, self.tiling = ids, config
        self.items = Ragged.of_sizes(tokens.view(np.uint64), sizes)
        seeds = shingles(self.items, config.min_match)
        unique_seeds, counts = np.unique(seeds.values, return_counts=True)
        positions = ranges(self.items.bounds[:-1], seeds.sizes)[
            np.argsort(seeds.values)
        ]
        self.index = KeyIndex(unique_seeds)
        self.positions = Ragged.of_sizes(positions, counts)

    def leaks_per_text(self, texts: Ragged) -> list[list[dict]]:
        seeds = shingles(texts, self.tiling.min_match)
        seed_ids = seeds.holding(self.index.find(seeds.values))
        leaks = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(seed_ids.sums(seed_ids.values >= 0)).tolist():
            leaks[row] = list(self._leaks(texts[row], seed_ids[row]))
        return leaks

    def _leaks(self, text: np.ndarray, seed_ids: np.ndarray) -> Iterator[dict]:
        hits = np.flatnonzero(seed_ids >= 0)
        start = int(hits[0])
        end = hits[-1] + self.tiling.min_match
        for item in self._well_seeded(np.unique(seed_ids[hits])).tolist():
            tiles = greedy_tiles(
                self.items[item], text[start:end], self.tiling.min_match
            )
            covered = sum(tile.length for tile in tiles)
            size = len(self.items[item])
            if 100 * covered >= self.tiling.percent * size:
                yield {
                    "item_id": self.ids[item],
                    "covered": covered,
                    "coverage": covered / size,
                    "tiles": [
                        (item_start, start + offset, length)
                        for item_start, offset, length in sorted(tiles)
                    ],
                }

    def _well_seeded(self, seed_ids: np.ndarray) -> np.ndarray:
        """Return items whose seed coverage, an upper bound on tile coverage, meets the threshold."""
        starts = self.positions.bounds[seed_ids]
        ends = self.positions.bounds[seed_ids + 1]
        positions = np.sort(self.positions.values[ranges(starts, ends - starts)])
        width = self.tiling.min_match
        bounds = self.items.bounds
        covered_per_seed = np.minimum(
            np.diff(positions, append=positions[-1] + width), width
        )
        items, group_starts = np.unique(
            np.searchsorted(bounds, positions, "right") - 1, return_index=True
        )
        thresholds = self.tiling.percent * (bounds[items + 1] - bounds[items])
        return items[
            100 * np.add.reduceat(covered_per_seed, group_starts) >= thresholds
        ]
