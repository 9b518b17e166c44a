"""Toxicity scoring with weak supervision.

1. The labeling functions (LFs) are word lists, regex patterns, and lexicons induced from any available labels. The
   induced lexicons cover languages and slang that the word lists miss.
2. The LFs vote on all documents, and a label model estimates their accuracies and correlations from the vote
   patterns, anchored by labels held out from lexicon induction. Duplicates with the same votes count once;
   otherwise a heavily duplicated text would make every other form of toxicity look unlikely.
3. A logistic regression over words, stems and votes is trained on the label model's posteriors and scores the texts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.llm.common.arrays import (
    mix64,
    sizes_to_offsets,
    concat_ranges,
    window_hashes,
)
from carehouse.llm.common.batches import (
    map_texts,
    packed_rows,
    apply_text_udf,
    unpack_rows,
)
from carehouse.llm.common.logistic import LinearModel, fit_logistic, sigmoid
from carehouse.llm.common.sampling import bounded_sample, uniform_hash, sample_labels
from carehouse.llm.common.words import Words, split_normalised_words
from carehouse.llm.label_model import LabelModel, fit_label_model
from carehouse.llm.lexicons import (
    Cue,
    Cues,
    group_by_marks,
    induce_lexicons,
    whole_word_terms,
)
from carehouse.llm.toxicity_voters import PATTERNS, WORD_LISTS, LabelingFunctions
from carehouse.sources.scratch import materialize

THRESHOLD = 0.7

# Vote patterns are collected to the driver, so cap their number at 2**20.
MAX_LABELING_FUNCTIONS = 20

# Maps each lexicon induced from labels to a predicate that selects its eligible cues.
_INDUCED_LEXICON_FILTERS = {
    "induced_words": lambda cue: not cue.insistent and cue.term.endswith(b" "),
    "induced_stems": lambda cue: not cue.insistent and not cue.term.endswith(b" "),
    "induced_insistent_words": lambda cue: cue.insistent and cue.term.endswith(b" "),
    "induced_insistent_stems": lambda cue: cue.insistent
    and not cue.term.endswith(b" "),
}
_HOLDOUT_FRACTION = 1 / 3
_SHINGLE_WORDS = 5
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabelingFunctions
    label_model: LabelModel
    cues: Cues
    # Feature order: LF votes, then cue matches.
    classifier: LinearModel

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                self.classifier.log_odds(
                    _extract_features(texts, self.voters, self.cues)
                )
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    word_lists: Mapping[str, str] = WORD_LISTS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_size: int = 30_000,
) -> ToxicityModel:
    """Train on the `text` of `docs` and optional `labels` that map `doc_id` to a `toxic` value of 0 or 1.

    The label model is fitted on all documents. Lexicons are induced from at most `sample_size` labelled documents,
    and the classifier is fitted on at most `sample_size` documents, labelled or not. Null and conflicting labels
    are ignored. A model trained on empty input classifies nothing as toxic.
    """
    if (
        len(word_lists) + len(patterns) + len(_INDUCED_LEXICON_FILTERS)
        > MAX_LABELING_FUNCTIONS
    ):
        raise ValueError(
            f"there can be at most {MAX_LABELING_FUNCTIONS} voters, the induced ones included"
        )
    docs = docs.select("doc_id", "text")
    if labels is None:
        labels = docs.selectExpr("doc_id", "NULL AS toxic")
    sampled_labels = sample_labels(labels, "toxic", sample_size)

    lexicons = {
        name: list(map(Cue, whole_word_terms(words)))
        for name, words in word_lists.items()
    }
    lfs = LabelingFunctions(
        lexicons | _induce_lexicons(docs.join(sampled_labels, "doc_id"), sample_size),
        patterns,
    )
    label_model = _train_label_model(
        docs.join(sampled_labels.filter(_is_holdout()), "doc_id", "left"), lfs
    )

    sampled_ids = materialize(
        bounded_sample(docs.select("doc_id").distinct(), sample_size, "doc_id")
    )
    sample = docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi").select("text")
    return ToxicityModel(
        lfs, label_model, *_train_classifier(sample, lfs, label_model, sample_size)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `score` in [0, 1], computed only from the full `text`, and `predicted` (1 if `score >= threshold`).

    Null text is treated as empty. All rows are preserved, including duplicates. Existing `score` and `predicted`
    columns are overwritten.
    """
    scored = docs.withColumn("score", _score_column(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` would score below `threshold`, unchanged. Does not shuffle."""
    return docs.filter(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_udf(docs.sparkSession, model.score, "double", "text")


def _is_holdout() -> Column:
    """Flag holdout rows. Lexicons are built to cover all their training examples, so recall needs unseen data."""
    return uniform_hash(F.lit("held back"), "doc_id") < _HOLDOUT_FRACTION


def _induce_lexicons(labelled: DataFrame, sample_size: int) -> dict[str, list[Cue]]:
    def get_labels(batch: pa.RecordBatch) -> np.ndarray:
        return batch["label"].to_numpy()

    lexicons = induce_lexicons(
        labelled,
        get_labels,
        sample_size,
        list(_INDUCED_LEXICON_FILTERS.values()),
        _is_holdout(),
    )
    return dict(zip(_INDUCED_LEXICON_FILTERS, lexicons))


def _train_label_model(docs: DataFrame, lfs: LabelingFunctions) -> LabelModel:
    def apply_lfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_normalised_words(batch["text"])
            votes = packed_rows(lfs.vote(batch["text"], words))
            yield pa.record_batch(
                [votes, batch["label"], _near_duplicate_keys(words)],
                ["votes", "label", "copy_key"],
            )

    votes_df = (
        map_texts(docs, apply_lfs, "votes binary, label int, copy_key long", "label")
        .distinct()
        .drop("copy_key")
    )
    patterns = (
        votes_df.groupBy(*votes_df.columns)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in votes_df.columns])
    )
    votes = unpack_rows(patterns["votes"], bool, len(lfs.names))
    return fit_label_model(
        votes,
        patterns["count"].to_numpy(),
        patterns["label"].cast(pa.float64()).to_numpy(),
    )


def _near_duplicate_keys(words: Words) -> np.ndarray:
    """Key each text by its min and max shingle hashes, so exact duplicates and most near duplicates share a key."""
    offsets = words.offsets()
    # Zero-pad each text so that texts shorter than a shingle still produce one.
    padded = np.insert(words.hashes(), np.repeat(offsets[1:], _SHINGLE_WORDS), 0)
    starts = offsets[:-1] + _SHINGLE_WORDS * np.arange(words.text_count)
    sizes = np.maximum(np.diff(offsets) - _SHINGLE_WORDS + 1, 1)
    shingles = window_hashes(padded, _SHINGLE_WORDS)[concat_ranges(starts, sizes)]
    shingle_offsets = sizes_to_offsets(sizes)[:-1]
    return (
        np.minimum.reduceat(shingles, shingle_offsets)
        + mix64(np.maximum.reduceat(shingles, shingle_offsets))
    ).view(np.int64)


def _train_classifier(
    sample: DataFrame, lfs: LabelingFunctions, label_model: LabelModel, sample_size: int
) -> tuple[Cues, LinearModel]:
    def compute_posteriors(batch: pa.RecordBatch) -> np.ndarray:
        return label_model.posterior(
            lfs.vote(batch["text"], split_normalised_words(batch["text"]))
        )

    cues = Cues(induce_lexicons(sample, compute_posteriors, sample_size)[0])
    num_features = len(lfs.names) + len(cues.cues)

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _extract_features(batch["text"], lfs, cues)
            targets = label_model.posterior(features[:, : len(lfs.names)])
            yield pa.record_batch([packed_rows(features), targets], ["marks", "target"])

    examples = map_texts(sample, build_examples, "marks binary, target double")
    features, positives, counts = group_by_marks(examples, num_features, sample_size)
    prior_model = LinearModel(
        np.zeros(num_features), np.log(label_model.prior / (1 - label_model.prior))
    )
    return cues, fit_logistic(
        features, positives / counts, _L2_PENALTY, counts, prior_model
    )


def _extract_features(
    texts: pa.Array, lfs: LabelingFunctions, cues: Cues
) -> np.ndarray:
    words = split_normalised_words(texts)
    return np.hstack(
        [
            lfs.vote(texts, words),
            np.unpackbits(cues.marks(words), 1, len(cues.cues)).view(bool),
        ]
    )
