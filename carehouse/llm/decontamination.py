"""Detect benchmark contamination in training documents.

Questions and answers are split into segments and indexed with BM25 weights. Each document is split into
overlapping passages, so any copy of a segment is fully contained in one of them, and each passage retrieves all
segments that score above a threshold. Retrieved items are then verified by n-gram overlap against the whole
document. Long exact matches are looked up directly, since one may span two segments and retrieve neither.
Matching ignores case, punctuation and whitespace. The corpus is only scanned, never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from carehouse.llm.block_max_wand import BlockMaxIndex
from carehouse.llm.common.arrays import (
    KeyHashTable,
    to_list_array,
    distinct,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from carehouse.llm.common.batches import apply_text_udf
from carehouse.llm.common.words import split_normalised_words
from carehouse.operators.frames import union_all
from carehouse.operators.joins import lookup_join
from carehouse.sources.scratch import materialize

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_PASSAGES_PER_SEARCH = 4096
_LEAK_METRICS = ("bm25_share", "question_overlap", "answer_overlap")
_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64()} | dict.fromkeys(_LEAK_METRICS, pa.float64()))
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that determine whether a document leaks a benchmark item.

    A passage retrieves a segment of up to `segment_words` words if it reaches `min_bm25_share` of the segment's
    score against itself. Overlap is the fraction of words covered by n-grams of length `phrase_words` that also
    occur in the document; a shorter question or answer must match in full. An item is leaked if the overlap of its
    question, of a long answer, or of question and answer combined is at least `min_overlap`. An answer is long
    if it has at least half of `segment_words` words.

    Regardless of overlap, a document also leaks an item if they share `segment_words` consecutive words, which may
    span the question and the answer. If no segment was retrieved, such a leak has a `bm25_share` of 0.

    Each index is broadcast and holds at most roughly `index_words` words. A larger benchmark is sharded across
    several indexes, with one corpus scan per shard. Sharding does not affect the result.
    """

    segment_words: int = 32
    min_bm25_share: float = 0.5
    phrase_words: int = 4
    min_overlap: float = 0.6
    index_words: int = 2_000_000

    @property
    def long_answer_words(self) -> int:
        return self.segment_words // 2


def completion_items(benchmark: DataFrame, answer_fraction: float = 0.25) -> DataFrame:
    """Split each item's `text` into a completion task: the leading words as `question`, the rest as `answer`."""
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    question_length = F.ceil(F.size(words) * (1 - answer_fraction)).cast("int")
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `bm25_share` and both overlaps for each row of `docs` and each item it leaks.

    `items` has `item_id`, `question` and `answer`, and is deduplicated. Null texts are treated as empty. An empty
    document leaks nothing, an empty question or answer has overlap 0, and an item without words never matches. Null
    ids are passed through, other columns are ignored, and the result is empty if either input is empty.
    """
    return union_all(
        docs.select("doc_id", F.inline(leaks)) for leaks in _leak_columns(items, rules)
    )


def flag_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Aggregate `find_leaks` per `doc_id` into a `contaminated` flag, leaked `item_ids` and each metric's maximum."""
    leaks = docs.select("doc_id").unionByName(
        find_leaks(docs, items, rules), allowMissingColumns=True
    )
    return leaks.groupBy("doc_id").agg(
        (F.count("bm25_share") > 0).alias("contaminated"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *[F.coalesce(F.max(name), F.lit(0.0)).alias(name) for name in _LEAK_METRICS],
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak and return the rest unchanged."""
    for shard_id, leaks in enumerate(_leak_columns(items, rules)):
        # Materialize between shards so that no task holds more than one index.
        docs = (materialize(docs) if shard_id else docs).where(F.size(leaks) == 0)
    return docs


class _NgramIndex:
    """An inverted index from n-grams of `size` words to items, which are given as arrays of word hashes."""

    def __init__(self, items: list[np.ndarray], size: int):
        self._size = size
        hashes = np.concatenate([np.empty(0, np.uint64), *items])
        ngrams, item_indices = self._runs(
            hashes, sizes_to_offsets(np.array([len(item) for item in items], np.int64))
        )
        order = np.argsort(ngrams)
        self._holders = item_indices[order]
        self._offsets = run_offsets(ngrams[order])
        self._table = KeyHashTable(ngrams[order[self._offsets[:-1]]])

    def copies(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (text index, item index) pairs that share an n-gram."""
        ngrams, text_indices = self._runs(hashes, offsets)
        ngram_ids = self._table.find(ngrams)
        ngram_ids, text_indices = (
            ngram_ids[ngram_ids >= 0],
            text_indices[ngram_ids >= 0],
        )
        for start, stop in pairwise(run_offsets(text_indices)):
            matches = distinct(ngram_ids[start:stop])
            entries = concat_ranges(
                self._offsets[matches],
                self._offsets[matches + 1] - self._offsets[matches],
            )
            yield from (
                (int(text_indices[start]), item_idx)
                for item_idx in distinct(self._holders[entries]).tolist()
            )

    def _runs(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of each n-gram that does not cross a text boundary."""
        ngrams = window_hashes(hashes, self._size)
        text_indices = offsets_to_row_indices(offsets)
        starts = np.flatnonzero(
            text_indices[: len(ngrams)] == text_indices[self._size - 1 :]
        )
        return ngrams[starts], text_indices[starts]


class _LeakSearcher:
    """Candidate retrieval and verification for the items in one index shard."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules):
        self._items = items.sort_by("item").combine_chunks()
        self._rules = rules
        item_indices = np.searchsorted(
            self._items["item"].to_numpy(), postings["item"].to_numpy()
        )
        segment_keys, entries = np.unique(
            item_indices << 32 | postings["segment"].to_numpy(), return_inverse=True
        )
        self._item_of_entry = segment_keys >> 32
        self._index = BlockMaxIndex(
            postings["term"].to_numpy(), entries, postings["weight"].to_numpy()
        )
        self._runs = _NgramIndex(
            [np.concatenate(self._parts(item_idx)) for item_idx in range(len(items))],
            rules.segment_words,
        )

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        words = split_normalised_words(texts)
        hashes, offsets = words.hashes(), words.offsets()
        exact_matches = set(self._runs.copies(hashes, offsets))
        scores = dict.fromkeys(exact_matches, 0.0)
        for text_idx, item_idx, score in self._retrieve(hashes, offsets):
            scores[text_idx, item_idx] = max(score, scores.get((text_idx, item_idx), 0))
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), score in sorted(scores.items()):
            if overlaps := self._verify(
                hashes[offsets[text_idx] : offsets[text_idx + 1]],
                item_idx,
                (text_idx, item_idx) in exact_matches,
            ):
                leaks[text_idx].append(
                    (
                        self._items["item_id"][item_idx].as_py(),
                        round(score, 6),
                        *overlaps,
                    )
                )
        return pa.array(leaks, _LEAKS_TYPE)

    def _retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item index, score) candidates, querying with two-segment passages that overlap by half."""
        stride = self._rules.segment_words
        passage_counts = np.maximum((np.diff(offsets) - 1) // stride, 1)
        text_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
        starts = offsets[text_indices] + stride * concat_ranges(0, passage_counts)
        term_ids = self._index.term_numbers(hashes)
        indexed_positions = np.flatnonzero(term_ids >= 0)
        term_starts, term_stops = np.searchsorted(
            indexed_positions,
            [starts, np.minimum(starts + 2 * stride, offsets[text_indices + 1])],
        )

        for batch_start in range(0, len(text_indices), _PASSAGES_PER_SEARCH):
            batch = slice(batch_start, batch_start + _PASSAGES_PER_SEARCH)
            sizes = term_stops[batch] - term_starts[batch]
            queries = np.repeat(np.arange(len(sizes)), sizes)
            terms = term_ids[
                indexed_positions[concat_ranges(term_starts[batch], sizes)]
            ]
            passages, entries, scores = self._index.search(
                queries, terms, self._rules.min_bm25_share
            )
            yield from zip(
                text_indices[batch][passages].tolist(),
                self._item_of_entry[entries].tolist(),
                scores.tolist(),
            )

    def _parts(self, item_idx: int) -> list[np.ndarray]:
        return [
            self._items[part][item_idx].values.to_numpy().view(np.uint64)
            for part in ("question", "answer")
        ]

    def _verify(
        self, text_hashes: np.ndarray, item_idx: int, has_exact_match: bool
    ) -> list[float]:
        """Return the question and answer overlaps if the text leaks the item, otherwise an empty list."""
        parts = self._parts(item_idx)
        covered = np.array(
            [
                _count_covered_words(part, text_hashes, self._rules.phrase_words)
                for part in parts
            ]
        )
        sizes = np.array([len(part) for part in parts])
        overlaps = covered / np.maximum(sizes, 1)
        long_answer_overlap = (
            overlaps[1] if sizes[1] >= self._rules.long_answer_words else 0
        )
        max_overlap = max(overlaps[0], long_answer_overlap, covered.sum() / sizes.sum())
        return (
            overlaps.tolist()
            if has_exact_match or max_overlap >= self._rules.min_overlap
            else []
        )


def _count_covered_words(
    part_hashes: np.ndarray, text_hashes: np.ndarray, ngram_size: int
) -> int:
    size = min(ngram_size, len(part_hashes))
    if not 0 < size <= len(text_hashes):
        return 0
    text_ngrams = np.sort(window_hashes(text_hashes, size))
    part_ngrams = window_hashes(part_hashes, size)
    is_match = (
        text_ngrams.take(np.searchsorted(text_ngrams, part_ngrams), mode="clip")
        == part_ngrams
    )
    return np.count_nonzero(np.convolve(is_match, np.ones(size)))


def _leak_columns(items: DataFrame, rules: LeakRules) -> Iterator[Column]:
    """Return one column per index shard, each listing the leaks found in `text`."""
    spark = items.sparkSession

    def hash_words(texts: pa.Array) -> pa.Array:
        words = split_normalised_words(texts)
        return to_list_array(words.hashes().view(np.int64), words.offsets())

    def build_leak_column(in_shard: Column) -> Column:
        searcher = _LeakSearcher(
            hashed_items.where(in_shard).toArrow(),
            postings.where(in_shard).toArrow(),
            rules,
        )
        searcher_bc = spark.sparkContext.broadcast(searcher)
        return apply_text_udf(
            spark,
            lambda texts: searcher_bc.value.leaks(texts),
            from_arrow_type(_LEAKS_TYPE).simpleString(),
            "text",
        )

    hashed_parts = [
        apply_text_udf(spark, hash_words, "array<long>", part).alias(part)
        for part in ("question", "answer")
    ]
    distinct_items = items.select(
        F.col("item_id").cast("long"), "question", "answer"
    ).distinct()
    hashed_items = materialize(
        distinct_items.select(
            F.monotonically_increasing_id().alias("item"), "item_id", *hashed_parts
        )
    )
    postings = materialize(_bm25_postings(hashed_items, rules))
    total_words = (
        hashed_items.agg(F.sum(F.size("question") + F.size("answer") + 1)).first()[0]
        or 0
    )
    num_shards = total_words // rules.index_words + 1
    return (
        build_leak_column(F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )


def _bm25_postings(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Compute the BM25 `weight` of each `term` per `item` and `segment`, normalised to sum to 1 per segment."""

    def split_segments(words: Column) -> Column:
        size = F.size(words).cast("long")
        num_segments = F.greatest(F.ceil(size / rules.segment_words), F.lit(1))

        def get_boundary(index: Column) -> Column:
            return F.floor(index * size / num_segments).cast("int")

        return F.transform(
            F.sequence(F.lit(1), num_segments),
            lambda n: F.slice(
                words, get_boundary(n - 1) + 1, get_boundary(n) - get_boundary(n - 1)
            ),
        )

    # Skip short answers such as "yes": they would match everywhere and are not a leak without their question.
    answer = F.col("answer")
    should_index_answer = F.size(answer) >= F.least(
        F.lit(rules.long_answer_words), F.size("question")
    )
    all_segments = F.concat(
        split_segments(F.col("question")),
        F.filter(split_segments(answer), lambda _: should_index_answer),
    )
    segments = items.select(
        "item", F.posexplode(all_segments).alias("segment", "terms")
    ).where("size(terms) > 0")
    total_segments, mean_length = segments.agg(
        F.count("*"), F.avg(F.size("terms"))
    ).first()

    terms = segments.select(
        "item",
        "segment",
        F.size("terms").alias("length"),
        F.explode("terms").alias("term"),
    )
    frequencies = terms.groupBy(*terms.columns).agg(F.count("*").alias("tf"))
    idf = F.log1p((total_segments - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias(
        "idf"
    )
    saturation = (
        F.col("tf")
        * (K1 + 1)
        / (F.col("tf") + K1 * (1 - B + B * F.col("length") / (mean_length or 1)))
    )
    bm25 = saturation * F.col("idf")
    weight = (bm25 / F.sum(bm25).over(Window.partitionBy("item", "segment"))).alias(
        "weight"
    )
    return lookup_join(
        frequencies, frequencies.groupBy("term").agg(idf), "term"
    ).select("item", "segment", "term", weight)
