"""Match lexicons of words and stems against texts, and induce lexicons from examples.

A term is the bytes of a word from `split_normalised_words` plus its trailing space, or a short prefix of a word.
Some terms are predictive whenever present. Others also have benign uses and are only predictive when frequent in a text.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.llm.common.arrays import KeyHashTable, distinct, run_offsets
from carehouse.llm.common.batches import (
    map_texts,
    packed_rows,
    apply_text_udf,
    unpack_rows,
)
from carehouse.llm.common.words import Words, split_normalised_words
from carehouse.sources.scratch import materialize

STEM_BYTES = (4, 5, 6, 7, 8)

# Returns the positive-class probability of each example in a batch.
TargetExtractor = Callable[[pa.RecordBatch], np.ndarray]

# Number of new cues evaluated per pass over the examples. Additional cues require additional passes.
_CANDIDATE_BATCH_SIZE = 8192
_MIN_PRECISION = 0.8


class Cue(NamedTuple):
    """A binary feature: `term` occurs in a text or, if `insistent` is set, satisfies `is_frequent_in_text`."""

    term: bytes
    insistent: bool = False


def is_frequent_in_text(hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return whether each text has at least two hits and at least one hit per 200 words."""
    return (hits >= 2) & (200 * hits >= word_counts)


def whole_word_terms(text: str) -> list[bytes]:
    """Return an exact-match term for each word in `text`."""
    return [
        word + b" "
        for word in split_normalised_words(pa.array([text])).strings().to_pylist()
    ]


class Lexicon:
    """A set of terms indexed for vectorised matching across texts."""

    def __init__(self, terms: Iterable[bytes]):
        self.places = {term: index for index, term in enumerate(dict.fromkeys(terms))}
        spans = Words.whole(pa.array(self.places, pa.binary()))
        self._table = KeyHashTable(spans.hashes())
        self._openings = KeyHashTable(
            distinct(
                spans.with_lengths(np.minimum(spans.lengths, STEM_BYTES[0])).hashes()
            )
        )

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and term index of every match, as parallel arrays."""
        prefixes = words.with_lengths(np.minimum(words.lengths + 1, STEM_BYTES[0]))
        candidates = np.flatnonzero(self._openings.find(prefixes.hashes()) >= 0)
        pairs = []
        for word_indices, terms in _terms_by_kind(words[candidates]):
            term_indices = self._table.find(terms.hashes())
            pairs.append(
                (
                    candidates[word_indices[term_indices >= 0]],
                    term_indices[term_indices >= 0],
                )
            )
        return tuple(map(np.concatenate, zip(*pairs)))


class Cues:
    """Distinct cues indexed for vectorised matching across texts."""

    def __init__(self, cues: Sequence[Cue]):
        self.cues = tuple(cues)
        self._lexicon = Lexicon(cue.term for cue in cues)
        self._numbers = np.full((2, len(self._lexicon.places)), -1)
        for index, cue in enumerate(cues):
            self._numbers[int(cue.insistent), self._lexicon.places[cue.term]] = index

    def marks(self, words: Words) -> np.ndarray:
        """Return a bitmask of the cues matched by each text, in `np.packbits` format."""
        word_indices, term_indices = self._lexicon.matches(words)
        pairs, hits = np.unique(
            words.texts[word_indices] << 32 | term_indices, return_counts=True
        )
        text_indices = pairs >> 32
        term_indices = pairs & 0xFFFFFFFF
        is_frequent = is_frequent_in_text(hits, words.counts()[text_indices])
        text_indices = np.append(text_indices, text_indices[is_frequent])
        cue_indices = np.append(
            self._numbers[0, term_indices], self._numbers[1, term_indices[is_frequent]]
        )
        text_indices = text_indices[cue_indices >= 0]
        cue_indices = cue_indices[cue_indices >= 0]
        bitmasks = np.zeros((words.text_count, math.ceil(len(self.cues) / 8)), np.uint8)
        np.bitwise_or.at(
            bitmasks,
            (text_indices, cue_indices // 8),
            (0x80 >> cue_indices % 8).astype(np.uint8),
        )
        return bitmasks


@dataclass(frozen=True)
class Evidence:
    """Cues associated with the positive class, and example counts grouped by the set of cues matched."""

    cues: tuple[Cue, ...]
    # Parallel arrays of group and cue indices, with one entry per match.
    groups: np.ndarray
    numbers: np.ndarray
    # One entry per group.
    positives: np.ndarray
    negatives: np.ndarray

    def cover(self, cue_filter: Callable[[Cue], bool] = bool) -> list[Cue]:
        """Select cues by greedy set cover of the positive examples, stopping when no cue adds enough gain.

        Benign words in a heavily duplicated positive text also look predictive, but add no coverage over its true cues.
        """
        group_gains = self.positives - self.negatives * _MIN_PRECISION / (
            1 - _MIN_PRECISION
        )
        eligible = np.array([cue_filter(cue) for cue in self.cues], bool)[self.numbers]
        groups = self.groups[eligible]
        cue_indices = self.numbers[eligible]
        selected = []
        while len(cue_indices):
            gains = np.bincount(cue_indices, group_gains[groups])
            if gains.max() < 0.5:
                break
            selected.append(self.cues[gains.argmax()])
            uncovered = ~np.isin(groups, groups[cue_indices == gains.argmax()])
            groups = groups[uncovered]
            cue_indices = cue_indices[uncovered]
        return selected


def induce_lexicons(
    examples: DataFrame,
    get_targets: TargetExtractor,
    max_groups: int,
    cue_filters: Sequence[Callable[[Cue], bool]] = (bool,),
    is_holdout: Column | None = None,
) -> list[list[Cue]]:
    """For each cue filter, select a `cover` of the non-holdout examples from the output of `find_significant_cues`.

    Candidates are evaluated in batches, and previously selected cues are re-evaluated alongside each batch.
    Full batches are caused by duplicates of long texts, which also inflate the base rate until rarer cues lose
    significance. After a full batch, the search is therefore repeated on the examples that are still uncovered.
    """

    def search(
        df: DataFrame, cue_filters: Sequence[Callable[[Cue], bool]]
    ) -> tuple[list[list[Cue]], bool]:
        train_df = df if is_holdout is None else df.filter(~is_holdout)
        cues = find_significant_cues(df, get_targets)
        covers = [[] for _ in cue_filters]
        had_full_batch = False
        while cue_batch := list(itertools.islice(cues, _CANDIDATE_BATCH_SIZE)):
            had_full_batch |= len(cue_batch) == _CANDIDATE_BATCH_SIZE
            if eligible_cues := [
                cue
                for cue in cue_batch
                if any(cue_filter(cue) for cue_filter in cue_filters)
            ]:
                candidates = list(
                    dict.fromkeys(itertools.chain(*covers, eligible_cues))
                )
                evidence = gather_evidence(
                    train_df, get_targets, candidates, max_groups
                )
                covers = [evidence.cover(cue_filter) for cue_filter in cue_filters]
        return covers, had_full_batch

    def extend_cover(
        selected: list[Cue], cue_filter: Callable[[Cue], bool], had_full_batch: bool
    ) -> list[Cue]:
        new_cues = selected
        while new_cues and had_full_batch:
            (new_cues,), had_full_batch = search(
                _without_cues(examples, Cues(selected)), [cue_filter]
            )
            selected = selected + new_cues
        return selected

    covers, had_full_batch = search(examples, cue_filters)
    return [
        extend_cover(selected, cue_filter, had_full_batch)
        for selected, cue_filter in zip(covers, cue_filters)
    ]


def gather_evidence(
    examples: DataFrame,
    get_targets: TargetExtractor,
    cues: Sequence[Cue],
    max_groups: int,
) -> Evidence:
    """Match `cues` against each example's `text` and group by the cues matched, keeping up to `max_groups` groups."""
    matcher = Cues(cues)

    def match_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmasks = packed_rows(matcher.marks(split_normalised_words(batch["text"])))
            yield pa.record_batch(
                [bitmasks, get_targets(batch).astype(float)], ["marks", "target"]
            )

    matches_df = map_texts(
        examples,
        match_cues,
        "marks binary, target double",
        *examples.drop("text").columns,
    )
    bitmasks, positives, counts = group_by_marks(
        matches_df, math.ceil(len(matcher.cues) / 8), max_groups
    )
    groups, byte_indices = np.nonzero(bitmasks)
    entries, bits = np.nonzero(
        np.unpackbits(bitmasks[groups, byte_indices, None], axis=1)
    )
    return Evidence(
        matcher.cues,
        groups[entries],
        8 * byte_indices[entries] + bits,
        positives,
        counts - positives,
    )


def group_by_marks(
    matches_df: DataFrame, num_bytes: int, max_groups: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct `marks` bitmasks (`num_bytes` wide), with the `target` sum and row count of each."""
    totals = (
        matches_df.groupBy("marks")
        .agg(F.round(F.sum("target"), 6), F.count("*"))
        .limit(max_groups)
    )
    bitmasks, positives, counts = totals.toArrow().sort_by("marks").columns
    return (
        unpack_rows(bitmasks, np.uint8, num_bytes),
        positives.to_numpy(),
        counts.to_numpy(),
    )


def find_significant_cues(
    examples: DataFrame, get_targets: TargetExtractor
) -> Iterator[Cue]:
    """Yield all high-precision cues that are significant after multiple-testing correction, strongest first."""

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["term", "insistent", "texts", "hits"]
        for batch in batches:
            words, targets = split_normalised_words(batch["text"]), get_targets(
                batch
            ).astype(float)
            # The empty term matches every text, so its counts give the base rate.
            yield pa.record_batch(
                [[b""], [False], [len(batch)], [targets.sum()]], names
            )
            for _, terms in _terms_by_kind(words):
                yield from (
                    pa.record_batch(columns, names)
                    for columns in _count_cue_terms(terms, words.counts(), targets)
                )

    schema = "term binary, insistent boolean, texts long, hits double"
    counts = map_texts(
        examples, count_cues, schema, *examples.drop("text").columns
    ).groupBy(*Cue._fields)
    totals = materialize(
        counts.agg(
            F.sum("texts").alias("n"), F.round(F.sum("hits"), 6).alias("hits")
        ).filter("n > 1")
    )
    base_rate, num_presence_cues, num_frequency_cues = totals.selectExpr(
        "coalesce(max((hits + 1) / (n + 2)) FILTER (WHERE length(term) = 0), 0.5)",
        "count_if(NOT insistent)",
        "count_if(insistent)",
    ).first()

    def relative_entropy(observed: Column, expected: float) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    precision = F.col("hits") / F.col("n")
    log_likelihood_ratio = F.col("n") * (
        relative_entropy(precision, base_rate)
        + relative_entropy(1 - precision, 1 - base_rate)
    )
    margin = log_likelihood_ratio - F.log(
        F.when(F.col("insistent"), num_frequency_cues).otherwise(num_presence_cues)
    )
    significant = totals.filter(
        (F.length("term") > 0)
        & (precision >= max(_MIN_PRECISION, base_rate))
        & (margin > 0)
    )
    ranked = significant.orderBy(margin.desc(), F.desc("term"), "insistent")
    for start in itertools.count(0, _CANDIDATE_BATCH_SIZE):
        rows = ranked.offset(start).take(_CANDIDATE_BATCH_SIZE)
        yield from (Cue(bytes(row.term), row.insistent) for row in rows)
        if len(rows) < _CANDIDATE_BATCH_SIZE:
            return


def _without_cues(examples: DataFrame, cues: Cues) -> DataFrame:
    def has_no_cues(texts: pa.Array) -> pa.Array:
        return pa.array(~cues.marks(split_normalised_words(texts)).any(axis=1))

    return examples.filter(
        apply_text_udf(examples.sparkSession, has_no_cues, "boolean", "text")
    )


def _count_cue_terms(
    terms: Words, word_counts: np.ndarray, targets: np.ndarray
) -> Iterator[list]:
    """Yield terms with their document frequencies and target sums, for presence cues and then frequency cues."""
    text_bits = terms.text_count.bit_length()
    pairs = terms.hashes() << text_bits | terms.texts.view(np.uint64)
    order = np.argsort(pairs)
    pair_offsets = run_offsets(pairs[order])
    present = order[pair_offsets[:-1]]
    frequent = present[
        is_frequent_in_text(np.diff(pair_offsets), word_counts[terms.texts[present]])
    ]
    for is_frequency_cue, indices in ((False, present), (True, frequent)):
        term_offsets = run_offsets(pairs[indices] >> text_bits)
        hits = np.add.reduceat(targets[terms.texts[indices]], term_offsets[:-1])
        yield [
            terms[indices[term_offsets[:-1]]].strings(),
            np.full(len(hits), is_frequency_cue),
            np.diff(term_offsets),
            hits,
        ]


def _terms_by_kind(words: Words) -> Iterator[tuple[np.ndarray, Words]]:
    """Yield (source word indices, terms) for whole words, then for the stems of each length."""
    yield np.arange(len(words.starts)), words.with_lengths(words.lengths + 1)
    for stem_length in STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths >= stem_length)
        yield word_indices, words[word_indices].with_lengths(
            np.full(len(word_indices), stem_length)
        )
