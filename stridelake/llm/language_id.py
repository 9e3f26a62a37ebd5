"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language to cover different scripts, styles and lengths. A prediction is rejected if the distance to the
nearest centroid exceeds that of nearly all training texts in that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import group_sums, build_list_array
from stridelake.llm.batches import map_texts_to_struct
from stridelake.llm.sampling import bounded_sample
from stridelake.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Bounds the model size. A column with higher cardinality is assumed not to contain language labels.
MAX_LANGUAGES = 500

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 18
_K_MEANS_ITERATIONS = 15


@dataclass(frozen=True)
class TrainingConfig:
    """``docs_per_language`` caps the sample size. Each language's radius covers ``radius_quantile`` of its sample."""

    docs_per_language: int = 1000
    centroids_per_language: int = 4
    radius_quantile: float = 0.995


@dataclass(frozen=True)
class _Centroids:
    idf: np.ndarray
    languages: list[str]
    vectors: np.ndarray
    radii: np.ndarray


def _letter_code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and their text indices. Non-letters and the padding around each text are zero."""
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    alphabet = np.flatnonzero(np.bincount(code_points))
    lowercase_lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    lowercase_lookup[alphabet] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, alphabet.tolist())
    ]
    return lowercase_lookup[code_points], np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in padded]
    )


def _term_frequencies(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse vectors as arrays of text index, feature index and sublinear term frequency.

    Features are the character n-grams within each word, including its leading and trailing boundaries.
    """
    letters, text_indices = _letter_code_points(texts)
    text_indices <<= _FEATURE_BITS
    hashes = np.zeros(len(letters) + 1, np.uint32)
    within_word = np.ones(len(letters) + 1, bool)
    keys = []
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes[:-1] + letters[n - 1 :] + np.uint32(n << 24)
        ) * _HASH_MULTIPLIER
        within_word = (
            within_word[:-1] & (letters[n - 2 : -1] > 0) if n > 2 else within_word[:-1]
        )
        is_valid = (
            within_word if n > 2 else (letters[n - 1 :] | letters[: len(hashes)]) > 0
        )
        keys.append((text_indices[n - 1 :] | hashes >> 32 - _FEATURE_BITS)[is_valid])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        keys >> _FEATURE_BITS,
        (keys & _NUM_FEATURES - 1).astype(np.int64),
        1 + np.log(counts, dtype=np.float32),
    )


def _vectorize(texts: list[bytes]) -> dict:
    text_indices, features, frequencies = _term_frequencies(texts)
    return {
        "features": build_list_array(text_indices, len(texts), features),
        "frequencies": build_list_array(text_indices, len(texts), frequencies),
    }


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix


def spherical_k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit at most ``k`` unit centroids to unit vectors, initialized from equal-size bins of similarity to the mean."""
    clusters = (
        np.argsort(np.argsort(vectors @ vectors.mean(axis=0), kind="stable"))
        * k
        // len(vectors)
    )
    for _ in range(_K_MEANS_ITERATIONS):
        centroids = _normalize_rows(
            (np.unique(clusters)[:, None] == clusters).astype(np.float32) @ vectors
        )
        previous_clusters = clusters
        clusters = (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(previous_clusters, clusters):
            break
    return centroids


def _fit_language(
    idf: np.ndarray, config: TrainingConfig, sample: pa.Table
) -> Iterator[dict]:
    sample = sample.sort_by("place")
    feature_lists = sample["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy()
    frequencies = sample["frequencies"].combine_chunks().flatten().to_numpy()
    vectors = np.zeros((len(sample), _NUM_FEATURES), np.float32)
    vectors[feature_lists.value_parent_indices().to_numpy(), features] = (
        frequencies * idf[features]
    )
    centroids = spherical_k_means(
        _normalize_rows(vectors), config.centroids_per_language
    )
    radius = np.quantile(
        1 - (vectors @ centroids.T).max(axis=1), config.radius_quantile, method="higher"
    )
    return (
        {
            "lang": sample["lang"][0].as_py(),
            "vector": centroid.tobytes(),
            "radius": float(radius),
        }
        for centroid in centroids
    )


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Broadcast:
    """Fit on a sample of distinct ``text`` values per language, skipping rows with a null ``lang`` or no letters."""
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    vector = map_texts_to_struct(
        _vectorize,
        "features array<int>, frequencies array<float>",
        "text",
        chunk_bytes=_CHUNK_BYTES,
    )
    with scratch_scope():
        sample = bounded_sample(valid_docs, config.docs_per_language, ["lang"])
        sample = sample.select(
            "lang", F.xxhash64("text").alias("place"), vector.alias("vector")
        )
        sample = materialize(sample.select("lang", "place", "vector.*"))
        n_docs, n_languages = sample.agg(F.count("*"), F.count_distinct("lang")).first()
        if n_languages > MAX_LANGUAGES:
            raise ValueError(
                f"lang has {n_languages} values; at most {MAX_LANGUAGES} languages can be learned"
            )
        doc_frequencies = np.zeros(_NUM_FEATURES, np.float32)
        feature_counts = (
            sample.select(F.explode("features").alias("feature"))
            .groupBy("feature")
            .count()
            .toArrow()
        )
        doc_frequencies[feature_counts["feature"].to_numpy()] = feature_counts[
            "count"
        ].to_numpy()
        idf = 1 + np.log((1 + n_docs) / (1 + doc_frequencies))

        def fit_group(language_sample: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                list(_fit_language(idf, config, language_sample))
            )

        centroids = (
            sample.groupBy("lang")
            .applyInArrow(fit_group, "lang string, vector binary, radius double")
            .toArrow()
        )
    centroids = centroids.sort_by("lang")
    vectors = np.frombuffer(
        b"".join(centroids["vector"].to_pylist()), np.float32
    ).reshape(-1, _NUM_FEATURES)
    model = _Centroids(
        idf, centroids["lang"].to_pylist(), vectors, centroids["radius"].to_numpy()
    )
    return labelled_docs.sparkSession.sparkContext.broadcast(model)


def _classify(shared: Broadcast, texts: list[bytes]) -> dict:
    model: _Centroids = shared.value
    text_indices, features, frequencies = _term_frequencies(texts)
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    weights = frequencies * model.idf[features]
    norms = np.sqrt(group_sums(weights * weights, bounds, np.float32))
    dot_products = [
        group_sums(weights * vector.take(features), bounds, np.float32)
        for vector in model.vectors
    ]
    # Append a fallback candidate for "undetermined", selected if the text has no letters or the model has no centroids.
    similarities = np.stack([*dot_products, np.where(norms > 0, -1, 1)]) / np.maximum(
        norms, 1
    )
    nearest = similarities.argmax(axis=0)
    scores = np.where(
        nearest < len(dot_products), np.clip(similarities.max(axis=0), 0, 1), 0
    )
    return {
        "lang_pred": np.array([*model.languages, UNDETERMINED])[nearest],
        "score": scores,
        "rejected": np.round(1 - scores - np.append(model.radii, 0)[nearest], 5) > 0,
    }


def identify_language(text: Column | str, model: Broadcast) -> Column:
    """Return a struct of ``lang_pred`` (nearest language), ``score`` (cosine similarity) and a ``rejected`` flag.

    If the text has no letters or the model is empty, the prediction is ``und`` with score zero and is rejected.
    Ties between languages are broken alphabetically.
    """
    ddl = "lang_pred string, score double, rejected boolean"
    return map_texts_to_struct(
        partial(_classify, model), ddl, text, chunk_bytes=_CHUNK_BYTES
    )
