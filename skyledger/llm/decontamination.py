"""Detect benchmark items in documents with a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is a poor signal for a short item in a long document.
Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al., VLDB 2016), and for each
partition the documents are split into windows the size of its largest item. If a document contains
a fraction t of an item's n shingles, one permutation gives the item and some window of u shingles
the same minimum with probability at least t * n / (n + u - 1), wherever those shingles occur. Each
partition derives its number of permutations from this bound. Candidates are then verified exactly.

A boilerplate phrase makes every item containing it a candidate for every text containing it. To
limit the cost, texts with too few of a partition's shingles to contain any item are pruned, and the
rest are verified in batches.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    explode_indices,
    make_text_udf,
)
from skyledger.llm.minhash import min_hashes
from skyledger.llm.words import Words, deduplicate_lists, mix64
from skyledger.sources.scratch import materialize

_MATCHES_SCHEMA = "array<struct<item_id long, containment double>>"
_SHINGLE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SearchSettings:
    """Match criteria and tuning options for benchmark leak detection.

    * ``threshold``: minimum fraction of an item's distinct shingles that a document must contain.
    * ``shingle_words``: words per shingle. A shorter item is one shingle and must match in full.
    * ``min_item_words``: items with fewer words are too short to indicate a leak and never match.
    * ``miss_chance``: maximum false negative probability for a leak exactly at the threshold.
    * ``block_chars``: approximate number of benchmark characters indexed per document scan.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    min_item_words: int = 3
    miss_chance: float = 1e-6
    block_chars: int = 4_000_000


def _gather(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the selected lists' values and, for each value, its list's position in ``indices``."""
    parent_idx, position = explode_indices(np.diff(offsets)[indices])
    return values[offsets[indices][parent_idx] + position], parent_idx


@dataclass(frozen=True)
class _Partition:
    """Inverted index from MinHash values to items of similar size.

    A text can only match an item if at least ``threshold * smallest`` of its shingles are in
    ``shingles``.
    """

    window: int
    permutations: int
    values: pd.Index
    items: np.ndarray
    item_bounds: np.ndarray
    shingles: pd.Index
    smallest: int

    @classmethod
    def of(
        cls,
        items: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
        settings: SearchSettings,
    ) -> _Partition:
        sizes = np.diff(offsets)[items]
        hit_prob = min(
            settings.threshold * sizes.min() / (sizes.min() + sizes.max() - 1), 0.99
        )
        permutations = math.ceil(math.log(settings.miss_chance) / math.log1p(-hit_prob))
        item_shingles, _ = _gather(shingles, offsets, items)
        signatures = min_hashes(
            item_shingles, lengths_to_offsets(sizes)[:-1], permutations
        ).ravel()
        values, counts = np.unique(signatures, return_counts=True)
        items_by_hash = items[np.argsort(signatures) % len(items)].astype(np.int32)
        return cls(
            window=int(sizes.max()),
            permutations=permutations,
            values=pd.Index(values),
            items=items_by_hash,
            item_bounds=lengths_to_offsets(counts),
            shingles=pd.Index(pd.unique(item_shingles)),
            smallest=int(sizes.min()),
        )

    def _meetings(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return text and ``values`` indices for windows' MinHash collisions, sorted by text."""
        text_idx, window_idx = explode_indices(-(-np.diff(offsets) // self.window))
        signatures = min_hashes(
            shingles, offsets[text_idx] + window_idx * self.window, self.permutations
        )
        hash_idx = self.values.get_indexer(signatures.ravel())
        hits = np.flatnonzero(hash_idx >= 0)
        return np.divmod(
            np.unique(text_idx[hits % len(text_idx)] << 32 | hash_idx[hits]), 1 << 32
        )

    def candidates(
        self, shingles: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[np.ndarray]:
        """Yield batches of pairs with a MinHash collision, packed as ``text_idx << 32 | item_idx``.

        Excluding its first text, a batch has at most ``_SHINGLE_BATCH_SIZE`` item shingles.
        """
        text_idx, hash_idx = self._meetings(shingles, offsets)
        candidate_texts, inverse_idx = np.unique(text_idx, return_inverse=True)
        text_shingles, candidate_idx = _gather(shingles, offsets, candidate_texts)
        overlap_counts = np.bincount(
            candidate_idx, self.shingles.get_indexer(text_shingles) >= 0
        )
        has_min_overlap = overlap_counts[inverse_idx] / self.smallest >= threshold
        text_idx = text_idx[has_min_overlap]
        hash_idx = hash_idx[has_min_overlap]

        costs = np.bincount(text_idx, np.diff(self.item_bounds)[hash_idx]) * self.window
        splits = (
            np.flatnonzero(np.diff(np.cumsum(costs)[text_idx] // _SHINGLE_BATCH_SIZE))
            + 1
        )
        for text_batch, hash_batch in zip(
            np.split(text_idx, splits), np.split(hash_idx, splits)
        ):
            item_idx, hit_idx = _gather(self.items, self.item_bounds, hash_batch)
            yield pd.unique(text_batch[hit_idx] << 32 | item_idx)


@dataclass(frozen=True)
class _ItemIndex:
    """Index of one benchmark block: distinct shingles per item and partitions by shingle width."""

    item_ids: pa.Array
    shingles: np.ndarray
    bounds: np.ndarray
    partitions: dict[int, list[_Partition]]
    threshold: float

    @classmethod
    def of(cls, items: pa.Table, settings: SearchSettings) -> _ItemIndex:
        words = Words.of(items["text"].combine_chunks())
        shingles, offsets = deduplicate_lists(*words.shingles(settings.shingle_words))
        items_by_partition: dict[tuple[int, int], list[int]] = {}
        for item_idx, (n_words, size) in enumerate(
            zip(np.diff(words.bounds), np.diff(offsets))
        ):
            if n_words >= max(settings.min_item_words, 1):
                key = (
                    min(int(n_words), settings.shingle_words),
                    int(size - 1).bit_length(),
                )
                items_by_partition.setdefault(key, []).append(item_idx)
        partitions: dict[int, list[_Partition]] = {}
        for (width, _), item_indices in items_by_partition.items():
            partition = _Partition.of(
                np.array(item_indices), shingles, offsets, settings
            )
            partitions.setdefault(width, []).append(partition)
        item_ids = items["item_id"].combine_chunks()
        return cls(item_ids, shingles, offsets, partitions, settings.threshold)

    def to_bytes(self) -> bytes:
        """Serialize the index as plain data, so pickling works without this package installed."""
        partitions = {
            width: list(map(vars, group)) for width, group in self.partitions.items()
        }
        return pickle.dumps(vars(self) | {"partitions": partitions})

    @classmethod
    def from_bytes(cls, serialized: bytes) -> _ItemIndex:
        fields = pickle.loads(serialized)
        partitions = {
            width: [_Partition(**partition) for partition in group]
            for width, group in fields.pop("partitions").items()
        }
        return cls(partitions=partitions, **fields)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the matching items for each text, with their exact containment scores."""
        words = Words.of(texts)
        pairs = [np.zeros(0, np.int64)]
        scores = [np.zeros(0)]
        for width, partitions in self.partitions.items():
            shingles, offsets = words.shingles(width)
            for partition in partitions:
                for batch in partition.candidates(shingles, offsets, self.threshold):
                    batch_scores = self._containment(
                        *np.divmod(batch, 1 << 32), shingles, offsets
                    )
                    pairs.append(batch[batch_scores >= self.threshold])
                    scores.append(batch_scores[batch_scores >= self.threshold])
        pairs = np.concatenate(pairs)
        scores = np.concatenate(scores)
        order = np.argsort(pairs)
        text_idx, item_idx = np.divmod(pairs[order], 1 << 32)
        matches = to_struct_array(
            item_id=self.item_ids.take(item_idx), containment=scores[order]
        )
        return to_list_array(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), matches
        )

    def _containment(
        self,
        text_idx: np.ndarray,
        item_idx: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        salts = mix64(np.arange(len(offsets), dtype=np.uint64))
        candidates = np.unique(text_idx)
        text_shingles, candidate_idx = _gather(shingles, offsets, candidates)
        item_shingles, pair_idx = _gather(self.shingles, self.bounds, item_idx)
        is_match = pd.Index(item_shingles ^ salts[text_idx[pair_idx]]).isin(
            text_shingles ^ salts[candidates[candidate_idx]]
        )
        return (
            np.bincount(pair_idx, is_match, len(item_idx))
            / np.diff(self.bounds)[item_idx]
        )


def _build_index_blocks(
    items: DataFrame, n_blocks: int, settings: SearchSettings
) -> DataFrame:
    """Build a serialized ``index`` for each ``block``, including empty ones, one task per block."""

    def build_index(table: pa.Table) -> pa.Table:
        index = _ItemIndex.of(table, settings)
        return pa.table({"block": table["block"][:1], "index": [index.to_bytes()]})

    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)).cast("int")
    # Empty placeholder items never match, and ensure that every block produces a row.
    placeholders = items.sparkSession.range(n_blocks, numPartitions=1).select(
        "id", F.lit(""), F.col("id").cast("int")
    )
    partitioned = (
        items.withColumn("block", block)
        .union(placeholders)
        .repartitionById(n_blocks, "block")
    )
    return materialize(
        partitioned.groupBy("block").applyInArrow(
            build_index, "block int, index binary"
        )
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each benchmark item in a document.

    ``benchmark`` must have ``item_id`` and ``text``. Tasks index it in blocks of about
    ``block_chars`` characters. Documents are scanned once per block and are never shuffled.

    Null and empty texts never match. Items are deduplicated, but duplicate documents are each
    reported. Null ids are reported as null, and other columns are ignored.
    """
    if not 0 < settings.threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna(
        subset="text"
    )
    items = materialize(items.distinct())
    n_blocks = (
        items.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // settings.block_chars + 1
    indexes = _build_index_blocks(items, n_blocks, settings)

    def search_block(block: int) -> DataFrame:
        [(serialized,)] = (
            indexes.where(F.col("block") == block).select("index").collect()
        )
        search_udf = make_text_udf(
            _ItemIndex.from_bytes(serialized).search, _MATCHES_SCHEMA
        )
        return materialize(documents.select("doc_id", F.inline(search_udf("text"))))

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all columns.

    Rows are keyed by both id and text, so a clean row is kept even if its id is null or duplicated.
    """
    row_key = F.xxhash64(documents["doc_id"], documents["text"])
    leaks = find_leaks(
        documents.select(row_key.alias("doc_id"), "text"), benchmark, settings
    )
    contaminated_keys = materialize(leaks.select("doc_id").distinct())
    return documents.join(
        contaminated_keys, row_key == contaminated_keys["doc_id"], "left_anti"
    )
