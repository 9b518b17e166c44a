"""Language identification with a byte-level recurrent network.

Each text is lower-cased and split into windows. The network predicts language probabilities for every byte, and
these are averaged over the text. Windows run in parallel, so a long text needs no more time steps than a short one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.llm.common.arrays import to_list_array, concat_ranges
from carehouse.llm.common.batches import (
    clean_text,
    flatten_bytes,
    apply_text_udf,
    with_struct_fields,
)
from carehouse.llm.common.sampling import uniform_hash
from carehouse.llm.gru import PADDING, ByteGru, train

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
WINDOW_BYTES = 64
EXCERPT_CHARACTERS = 1000

_TRAINING_WINDOWS = 96
_PREDICTION_WINDOWS = 768


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteGru

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language as `lang_pred` and its mean-pooled probability as `score`."""
        pooled = np.zeros((len(texts), len(self.network.bias)))
        for text_indices, _, probs in self._labelled_windows(texts):
            np.add.at(pooled, text_indices, probs.sum(axis=0).T)
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.languages
        )
        predictions = np.where(has_letter, pooled.argmax(axis=1), len(self.languages))
        score = np.divide(
            pooled.max(axis=1),
            pooled.sum(axis=1),
            out=np.zeros(len(texts)),
            where=has_letter,
        )
        names = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [names.take(predictions), pa.array(score)], ["lang_pred", "score"]
        )

    def label_bytes(self, texts: pa.Array) -> pa.ListArray:
        """Return the most likely language for each byte of each lower-cased text, as an index into `languages`."""
        labels = [np.empty(0, np.int64)]
        labels += [
            probs.argmax(axis=1).T[valid_mask.T]
            for _, valid_mask, probs in self._labelled_windows(texts)
        ]
        return to_list_array(
            np.concatenate(labels).astype(np.int16),
            flatten_bytes(pc.utf8_lower(texts))[1],
        )

    def _labelled_windows(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(0, window_counts)
        for batch_start in range(0, len(starts), _PREDICTION_WINDOWS):
            batch = slice(batch_start, batch_start + _PREDICTION_WINDOWS)
            windows = _windows(data, starts[batch], offsets[text_indices[batch] + 1])
            yield text_indices[batch], windows != PADDING, self.network.probabilities(
                windows
            )


def train_language_model(
    docs: DataFrame,
    sample_size: int = 8000,
    steps: int = 250,
    hidden_size: int = 16,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, using one excerpt from each of up to `sample_size` documents.

    The sample and each training batch are balanced across languages, however rare. Rows with a null `lang` or no
    letters are ignored; if none remain, the model has no languages. The result is independent of row order.
    Increase `steps` and `hidden_size` as the number of languages grows.
    """
    excerpts = _sample_excerpts(docs, sample_size, seed)
    encoded_langs = excerpts["lang"].combine_chunks().dictionary_encode()
    languages = tuple(encoded_langs.dictionary.to_pylist())
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(max(len(languages), 1), hidden_size, rng)
    if len(languages) < 2:
        return LanguageModel(languages, network)

    data, offsets = flatten_bytes(pc.utf8_lower(excerpts["excerpt"].combine_chunks()))
    lang_offsets = np.searchsorted(
        encoded_langs.indices.to_numpy(), np.arange(len(languages) + 1)
    )

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=_TRAINING_WINDOWS)
        excerpt_indices = rng.integers(lang_offsets[labels], lang_offsets[labels + 1])
        starts = offsets[excerpt_indices]
        stops = offsets[excerpt_indices + 1]
        return (
            _windows(
                data,
                rng.integers(starts, np.maximum(stops - WINDOW_BYTES, starts) + 1),
                stops,
            ),
            labels,
        )

    return LanguageModel(languages, train(network, next_batch, steps))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its confidence `score` (0 to 1), using the full `text` as the only input.

    Returns `und` and 0 if the text is null or has no letters, or if the model has no languages. Ties go to the
    language that sorts first. All rows are kept, including duplicates; existing columns with either name are replaced.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            docs.sparkSession, model.identify, "lang_pred string, score double", "text"
        ),
    )


def label_positions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `byte_languages`, which shows language boundaries in multilingual text; see `label_bytes`."""
    return docs.withColumn(
        "byte_languages",
        apply_text_udf(docs.sparkSession, model.label_bytes, "array<smallint>", "text"),
    )


def _sample_excerpts(docs: DataFrame, sample_size: int, seed: int) -> pa.Table:
    """Return a sorted, stratified sample of `lang` and `excerpt`. Each excerpt starts at a pseudorandom offset."""
    labelled = docs.select("doc_id", "lang", clean_text()).filter(F.isnotnull("lang"))
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    # Approximate each row's rank in a random ordering within its language.
    approx_rank = uniform_hash(F.lit(seed), "doc_id", "text") * F.col("count")
    start = (
        uniform_hash("text")
        * F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(0))
        + 1
    )
    sample = (
        labelled.join(
            F.broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .filter(
            (approx_rank < sample_size / max(len(lang_counts), 1))
            & F.col("text").rlike(r"\p{L}")
        )
        .select(
            approx_rank,
            "lang",
            F.substring("text", start.cast("int"), EXCERPT_CHARACTERS).alias("excerpt"),
        )
    )
    excerpts = sample.orderBy(1, 2, 3).limit(sample_size).toArrow()
    return excerpts.sort_by([("lang", "ascending"), ("excerpt", "ascending")])


def _windows(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    byte_indices = np.arange(WINDOW_BYTES)[:, None] + starts
    return np.where(
        byte_indices < stops, data.take(byte_indices, mode="clip"), np.uint8(PADDING)
    )
