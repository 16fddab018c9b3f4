"""Language identification with a nearest-centroid classifier.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. Each language's vectors are clustered so that
different styles and scripts get their own centroids, and a text is assigned the language of the centroid with the
highest cosine similarity. It is *rejected* if it scores much lower than labelled texts of similar length.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from linkframe.llm.arrays import lengths_to_offsets, distinct_per_list, parent_indices
from linkframe.llm.tasks import (
    shared,
    iter_slices,
    struct_array,
    aggregate_counters,
    make_text_udf,
    with_struct_fields,
)
from linkframe.runtime.skew import top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The rejection threshold, as a fraction of the 5th-percentile cosine similarity of comparable labelled texts.
REJECTION_FRACTION = 0.4

_SLOT_BITS = 16
_NUM_SLOTS = 2**_SLOT_BITS
_NGRAM_SIZES = (2, 3)
_KMEANS_ITERATIONS = 8
_LENGTH_CLASSES = _SLOT_BITS + 1
_COSINE_BINS = 128
_MIN_COMPARABLE_TEXTS = 20

# Strip URLs, email addresses, numbers and keys, which carry no language signal.
_CODE_MARKERS = "[0-9@/]"
_CODE_PATTERN = re.compile(f"(?<![!-~])[!-~]*{_CODE_MARKERS}[!-~]*")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    Column ``c`` of ``centroids`` belongs to ``languages[owner[c]]``. ``floors`` holds the rejection thresholds,
    indexed by language and length class.
    """

    languages: Sequence[str]
    owner: np.ndarray
    idf: np.ndarray
    centroids: np.ndarray
    floors: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language index, length class and cosine similarity to the nearest centroid."""
        slots, values, offsets = _vectorize(texts, self.idf)
        similarities = _cosine_similarities(slots, values, offsets, self.centroids)
        length_class = np.log2(np.maximum(np.diff(offsets), 1)).astype(np.int64)
        return (
            self.owner[similarities.argmax(axis=1)],
            length_class,
            similarities.max(axis=1).astype(np.float64).clip(0, 1),
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Classify the texts and return a struct of the columns that ``with_language`` adds."""
        lang_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        has_letters = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letters.any():
            lang_idx[has_letters], length_class, score[has_letters] = self.nearest(
                texts.filter(has_letters)
            )
            rejected[has_letters] = (
                score[has_letters] <= self.floors[lang_idx[has_letters], length_class]
            )
        labels = pa.array([UNDETERMINED, *self.languages])
        return struct_array(
            lang_pred=labels.take(lang_idx + 1), score=score, rejected=rejected
        )


def fit_language_model(
    docs: DataFrame, num_centroids: int = 4, examples_per_language: int = 1_000
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Each language gets up to ``num_centroids`` centroids, fitted on a hash-based sample of at most
    ``examples_per_language`` distinct texts. IDF weights and rejection thresholds are computed from all eligible rows.
    """
    labelled_df = docs.select("lang", "text").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    distinct_count = approx_count_distinct("text")
    lang_counts = dict(
        labelled_df.groupBy("lang")
        .agg(distinct_count)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    if not lang_counts:
        return LanguageModel([], *np.zeros((4, 0)))
    idf = _compute_idf(labelled_df.select("text"))

    inverse_counts = create_map(
        *(
            lit(item)
            for lang, count in lang_counts.items()
            for item in (lang, 1 / max(count, 1))
        )
    )
    sample_key = pmod(xxhash64("text", "lang"), lit(2**40)) / 2**40
    sampled_df = labelled_df.filter(
        sample_key < inverse_counts[col("lang")] * (1.25 * examples_per_language + 50)
    ).distinct()
    fit_centroids = partial(_fit_spherical_kmeans, idf=idf, count=num_centroids)
    centroid_table = (
        top_per_group(sampled_df, ["lang"], [sample_key, "text"], examples_per_language)
        .groupBy("lang")
        .applyInArrow(
            lambda examples: fit_centroids(examples),
            "lang string, number bigint, centroid array<float>",
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("number", "ascending")])
    )
    labels = centroid_table["lang"].combine_chunks().dictionary_encode()
    centroids = (
        pc.list_flatten(centroid_table["centroid"])
        .to_numpy()
        .reshape(-1, _NUM_SLOTS)
        .T.copy()
    )
    model = LanguageModel(
        labels.dictionary.to_pylist(),
        labels.indices.to_numpy(),
        idf,
        centroids,
        np.zeros(0),
    )
    return replace(
        model, floors=_compute_rejection_thresholds(labelled_df.select("text"), model)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` columns. Only ``text`` is read.

    Texts without letters are labelled ``und``, scored 0 and rejected, as are all texts if the model is empty. Other
    rejected texts still report their nearest language. Ties between languages are broken alphabetically.
    """
    broadcast = shared(docs.sparkSession, model)
    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs,
        make_text_udf(lambda texts: broadcast.value.predict(texts), schema)("text"),
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def update_counts(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        counters[:_NUM_SLOTS] += np.bincount(
            _count_hashed_ngrams(batch["text"])[0], minlength=_NUM_SLOTS
        )
        counters[_NUM_SLOTS] += len(batch)

    doc_counts = aggregate_counters(texts, _NUM_SLOTS + 1, update_counts)
    return (
        1 + np.log((doc_counts[_NUM_SLOTS] + 1) / (doc_counts[:_NUM_SLOTS] + 1))
    ).astype(np.float32)


def _compute_rejection_thresholds(texts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the cosine similarity at or below which texts are rejected, per language and length class."""
    shape = (len(model.languages), _LENGTH_CLASSES, _COSINE_BINS + 1)
    broadcast = shared(texts.sparkSession, model)

    def update_histogram(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        lang_idx, length_class, similarity = broadcast.value.nearest(batch["text"])
        np.add.at(
            counters.reshape(shape),
            (lang_idx, length_class, (similarity * _COSINE_BINS).astype(np.int64)),
            1,
        )

    cumulative_counts = (
        aggregate_counters(texts, int(np.prod(shape)), update_histogram)
        .reshape(shape)
        .cumsum(axis=2)
    )
    totals = cumulative_counts[:, :, -1]
    p5 = (cumulative_counts > totals[:, :, None] / 20).argmax(axis=2) / _COSINE_BINS
    # A length class with too few texts falls back to the lowest threshold among the other classes. Thresholds from
    # longer classes are first halved for each step down in length class.
    class_gap = np.maximum(
        np.arange(_LENGTH_CLASSES) - np.arange(_LENGTH_CLASSES)[:, None], 0
    )
    reliable_p5 = np.where(totals >= _MIN_COMPARABLE_TEXTS, p5, np.inf)
    fallback_p5 = (reliable_p5[:, None, :] * 0.5**class_gap).min(axis=2)
    return REJECTION_FRACTION * np.nan_to_num(
        np.where(np.isfinite(reliable_p5), reliable_p5, fallback_p5), posinf=0
    )


def _fit_spherical_kmeans(examples: pa.Table, idf: np.ndarray, count: int) -> pa.Table:
    """Run spherical k-means (Dhillon and Modha, 2001) on one language's examples, seeded with the first ``count``."""
    texts = examples.sort_by("place")["text"].combine_chunks()
    chunks = [_vectorize(texts[span], idf) for span in iter_slices(texts)]
    slots, values = (np.concatenate([chunk[idx] for chunk in chunks]) for idx in (0, 1))
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(chunk[2]) for chunk in chunks])
    )
    text_idx = parent_indices(offsets)
    assignments = np.minimum(np.arange(len(texts)), count)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.bincount(
            assignments[text_idx] * _NUM_SLOTS + slots, values, (count + 1) * _NUM_SLOTS
        ).reshape(-1, _NUM_SLOTS)[:count]
        sums = sums[np.bincount(assignments, minlength=count)[:count] > 0]
        centroids = (
            sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        ).astype(np.float32)
        assignments = _cosine_similarities(
            slots, values, offsets, centroids.T.copy()
        ).argmax(axis=1)
    centroid_ids = np.arange(len(centroids))
    return pa.table(
        {
            "lang": examples["lang"].take(0 * centroid_ids),
            "number": centroid_ids,
            "centroid": list(centroids),
        }
    )


def _cosine_similarities(
    slots: np.ndarray, values: np.ndarray, offsets: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    spans = pairwise(offsets.tolist())
    return np.array(
        [
            values[start:end] @ centroids.take(slots[start:end], 0)
            for start, end in spans
        ]
    )


def _vectorize(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse TF-IDF vectors as ``(slots, values, offsets)``."""
    slots, term_freqs, offsets = _count_hashed_ngrams(texts)
    values = (1 + np.log(term_freqs.astype(np.float32))) * idf[slots]
    norms = np.sqrt(np.bincount(parent_indices(offsets), values * values, len(texts)))
    return (
        slots,
        values / np.repeat(norms.astype(np.float32), np.diff(offsets)),
        offsets,
    )


def _count_hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hash slots of each text's n-grams, their frequencies and the per-text offsets.

    All non-letters are treated as the same separator character.
    """
    has_codes = pc.match_substring_regex(texts, _CODE_MARKERS).to_pylist()
    decoded = (
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    padding = " " * (max(_NGRAM_SIZES) - 1)
    padded = [
        padding + (_CODE_PATTERN.sub("", text) if has_code else text)
        for text, has_code in zip(decoded, has_codes)
    ]
    code_points = np.frombuffer(
        f"{''.join(padded)}{padding}".encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    fold_table = np.bincount(code_points).astype(np.uint32)
    distinct_code_points = np.flatnonzero(fold_table)
    fold_table[distinct_code_points] = [
        _fold_case(chr(code_point)) for code_point in distinct_code_points.tolist()
    ]
    letters = fold_table[code_points]

    count = len(letters) - len(padding)
    hashes, columns = np.zeros(count, np.uint32), []
    for size in range(1, max(_NGRAM_SIZES) + 1):
        hashes = (
            hashes ^ hashes >> 15 ^ letters[size - 1 : size - 1 + count]
        ) * np.uint32(0x9E3779B1 + 2 * size)
        if size in _NGRAM_SIZES:
            columns.append((hashes >> (32 - _SLOT_BITS)).astype(np.uint16))
    offsets = lengths_to_offsets([len(text) * len(columns) for text in padded])
    slots, term_freqs, offsets = distinct_per_list(
        np.column_stack(columns).ravel(), offsets
    )
    # Drop slot 0, which separator-only n-grams hash to.
    nonzero_idx = np.flatnonzero(slots)
    return (
        slots[nonzero_idx].astype(np.int64),
        term_freqs[nonzero_idx],
        np.searchsorted(nonzero_idx, offsets),
    )


def _fold_case(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )
