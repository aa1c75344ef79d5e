"""Toxicity classifier trained on confirmed toxic and unlabelled documents (PU learning).

Features are whole words plus prefixes of three to eight characters, which cover inflected forms.
Feature values are length-normalized densities, so an isolated word does not flag a long clean
document. Scores depend only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, log, xxhash64

from gridorders.llm.arrays import (
    Batches,
    counted,
    columns_to_numpy,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rebatch,
)
from gridorders.llm.documents import doc_id, map_batches, map_columns, sanitized_text
from gridorders.llm.pu_learning import (
    SparseRows,
    calibrated_bias,
    estimate_prior,
    fit_non_negative_pu,
    sigmoid,
)
from gridorders.llm.words import split_alphanumeric_words
from gridorders.operators.rows import union_by_name
from gridorders.storage import scratch_tables

_STEM_LENGTHS = range(3, 9)
_BATCH_BYTES = 1 << 20
# Features start to saturate at one occurrence per 50 words. Text lengths are padded by 60 words.
_WORDS_PER_USE, _PADDING = 50, 60
_MIN_ENRICHMENT = 0.7
# Tolerate this many rejected clean texts as label noise, even if they are the whole validation set.
_MISLABEL_TOLERANCE = 3
_DENSITY_SUMS_SCHEMA = "feature string, in_toxic double, in_unlabelled double, toxic_texts double, squares double"


def _compute_feature_densities(
    texts: pa.Array, features: pa.Array | None = None
) -> tuple[pa.Array, SparseRows]:
    """Return `features` (by default, all found in `texts`) and their sparse density matrix."""
    words = split_alphanumeric_words(texts)
    whole_words = pc.binary_join_element_wise(words.distinct.cast(pa.string()), "", " ")
    lengths = pc.utf8_length(whole_words).to_numpy()
    terms = [whole_words]
    word_indices = [np.arange(len(whole_words))]
    for length in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(lengths > length))
        terms.append(
            pc.utf8_slice_codeunits(whole_words.take(word_indices[-1]), 0, length)
        )
    terms = pa.concat_arrays(terms)
    word_indices = np.concatenate(word_indices)
    features = terms.unique() if features is None else features
    columns = pc.index_in(terms, features).fill_null(-1).to_numpy()
    word_feature_pairs = np.sort((word_indices << 32 | columns)[columns >= 0])
    offsets = lengths_to_offsets(
        np.bincount(word_feature_pairs >> 32, minlength=len(whole_words))
    )

    features_per_word = np.diff(offsets).take(words.codes)
    feature_ids = word_feature_pairs.astype(np.uint32).take(
        concat_ranges(offsets.take(words.codes), features_per_word)
    )
    entry_keys, counts = counted(
        (parent_indices(words.offsets) << 32).repeat(features_per_word) | feature_ids
    )
    rows = entry_keys >> 32
    values = np.tanh(
        _WORDS_PER_USE * counts / (np.diff(words.offsets)[rows] + _PADDING)
    )
    return features, SparseRows(len(texts), rows, entry_keys.astype(np.int32), values)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with per-feature weights and a bias. Whole-word features end in a space."""

    features: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the predicted probability that each text is toxic."""
        features = pa.array(self.features, pa.string())
        margins = [np.zeros(0)]
        for batch in rebatch([pa.record_batch({"text": texts})], "text", _BATCH_BYTES):
            margins.append(
                _compute_feature_densities(batch["text"], features)[1].times(
                    self.weights
                )
            )
        return pa.array(sigmoid(np.concatenate(margins) + self.bias))


def _sum_densities(batches: Batches) -> Batches:
    for batch in rebatch(batches, "text", _BATCH_BYTES):
        features, densities = _compute_feature_densities(batch["text"])
        is_toxic, is_unlabelled = columns_to_numpy(batch, "toxic", "unlabelled")
        summands = {
            "in_toxic": (densities, is_toxic),
            "in_unlabelled": (densities, is_unlabelled),
            "toxic_texts": (densities._replace(values=1.0), is_toxic),
            "squares": (densities._replace(values=densities.values**2), is_toxic),
        }
        sums = [
            matrix.transposed_times(mask, len(features))
            for matrix, mask in summands.values()
        ]
        yield pa.record_batch([features, *sums], ["feature", *summands])


def _emit_sparse_entries(batches: Batches, features: pa.Array) -> Batches:
    for batch in rebatch(batches, "text", _BATCH_BYTES):
        _, rows, columns, values = _compute_feature_densities(batch["text"], features)[
            1
        ]
        yield pa.record_batch(
            {"key": batch["key"].take(rows), "feature": columns, "value": values}
        )


def _is_sampled(key: Column, sample_size: int, total: int) -> Column:
    """Return a predicate on the hash `key` that selects about `sample_size` of `total` rows."""
    return (key / 2.0**64 + 0.5) * total <= sample_size


def _sample_labelled_ids(
    labelled: DataFrame, max_ids: int, flag_column: str
) -> DataFrame:
    """Sample up to `max_ids` `doc_id`s, set `flag_column` to true, and add a broadcast hint."""
    ids = labelled.select(doc_id()).dropna().distinct()
    id_hash = xxhash64("doc_id")
    sampled_ids = (
        ids.filter(_is_sampled(id_hash, 2 * max_ids, ids.count()))
        .orderBy(id_hash)
        .limit(max_ids)
    )
    return broadcast(sampled_ids.withColumn(flag_column, lit(True)))


def _build_training_sample(
    documents: DataFrame,
    toxic_ids: DataFrame,
    clean_ids: DataFrame,
    max_unlabelled: int,
) -> DataFrame:
    """Return deduplicated sample texts with a `key` and `toxic`, `clean` and `unlabelled` flags.

    The flags are not mutually exclusive.
    """
    texts = documents.select(doc_id(), sanitized_text()).withColumn(
        "key", xxhash64("text")
    )
    flagged = texts.join(toxic_ids, "doc_id", "left").join(clean_ids, "doc_id", "left")
    is_unlabelled = _is_sampled(col("key"), max_unlabelled, documents.count())
    grouped = flagged.filter(col("toxic") | col("clean") | is_unlabelled).groupBy(
        "key", "text"
    )
    flags = ((count(flag) > 0).alias(flag) for flag in ("toxic", "clean"))
    return grouped.agg(*flags).withColumn("unlabelled", is_unlabelled)


def _select_features(
    sample: DataFrame, toxic_per_unlabelled: float, prior: float
) -> pa.Array:
    """Select features that are strongly enriched in toxic texts, by two standard errors or more."""
    sums = map_batches(sample, _sum_densities, _DENSITY_SUMS_SCHEMA)
    totals = sums.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in sums.columns[1:])
    )
    observed = col("in_toxic")
    expected = (col("in_unlabelled") + 0.1) * toxic_per_unlabelled
    deviance = 2 * (observed * log(observed / expected) - (observed - expected))
    # A feature exclusive to toxic texts is 1 / prior times as dense there as in the whole corpus.
    is_enriched = observed >= expected * prior**-_MIN_ENRICHMENT
    is_significant = (col("toxic_texts") > 1) & (
        deviance * observed >= 2**2 * col("squares")
    )
    selected = totals.filter(is_enriched & is_significant).select("feature")
    return selected.toArrow()["feature"].combine_chunks().sort()


def _fit(sample: DataFrame, prior: float) -> ToxicityModel:
    flags = sample.drop("text").toArrow().sort_by("key")
    keys, is_toxic, is_unlabelled = columns_to_numpy(
        flags, "key", "toxic", "unlabelled"
    )
    if prior in (0, 1) or not (is_toxic.any() and is_unlabelled.any()):
        clipped_prior = np.clip(prior, 1e-9, 1 - 1e-9)
        return ToxicityModel(
            (), np.zeros(0), float(np.log(clipped_prior / (1 - clipped_prior)))
        )
    features = _select_features(
        sample, float(is_toxic.sum() / is_unlabelled.sum()), prior
    )
    schema = "key bigint, feature int, value double"
    entries = map_batches(
        sample, _emit_sparse_entries, schema, features=features
    ).toArrow()
    sorted_entries = entries.sort_by([("key", "ascending"), ("feature", "ascending")])
    row_keys, columns, values = columns_to_numpy(
        sorted_entries, "key", "feature", "value"
    )
    matrix = SparseRows(len(keys), np.searchsorted(keys, row_keys), columns, values)
    weights, bias = fit_non_negative_pu(
        matrix, len(features), is_toxic, is_unlabelled, prior
    )
    return ToxicityModel(
        tuple(features.to_pylist()), weights, calibrated_bias(bias, prior)
    )


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    return map_columns(documents.sparkSession, model.scores, "double", sanitized_text())


def _estimate_prior(sample: DataFrame, max_prior: float) -> float:
    """Estimate the class prior from held-out scores on two folds, capped at `max_prior`."""
    folds = [sample.filter(f"pmod(key, 2) = {fold}") for fold in (0, 1)]
    scored = [
        holdout.withColumn("score", _score(holdout, _fit(training, max_prior))).drop(
            "text"
        )
        for training, holdout in (folds, folds[::-1])
    ]
    columns = columns_to_numpy(
        union_by_name(scored).toArrow(), "score", "toxic", "unlabelled"
    )
    return min(estimate_prior(*columns), max_prior)


def _validate_on_clean_texts(model: ToxicityModel, clean_texts: DataFrame) -> None:
    scored = clean_texts.select(_score(clean_texts, model).alias("score"))
    total, rejected = scored.selectExpr("count(*)", "count_if(score >= 0.5)").first()
    if rejected > max(total / 2, _MISLABEL_TOLERANCE):
        raise ValueError(
            f"The model rejects {rejected} of {total} texts that are labelled clean;"
            " the prior or the labels must be wrong"
        )


def train_toxicity(
    documents: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float | None = None,
    cleared: DataFrame | None = None,
    max_labelled: int = 5_000,
    max_unlabelled: int = 20_000,
    max_prior: float = 0.3,
) -> ToxicityModel:
    """Train a toxicity model using the `doc_id`s in `confirmed_toxic` as positive labels.

    Training uses the full, deduplicated texts of up to `max_labelled` confirmed documents and about
    `max_unlabelled` documents sampled from the whole corpus. Spark computes statistics for every
    feature, and the model is fitted on all features that are enriched in the toxic texts.

    `prior` is the toxic fraction of the corpus, not of the labels. If omitted, it is estimated from
    the sample, assuming it is at most `max_prior` and the confirmed texts are representative. The
    estimate is 0 if they are indistinguishable from the rest. With no confirmed texts (e.g. empty
    input), or with a prior of 0 or 1, the model predicts the prior for every text.

    `cleared` holds known non-toxic `doc_id`s. Up to `max_labelled` of them are used, for validation
    only: a `ValueError` is raised if the model rejects more than half and more than three of them.
    Null and unknown ids in the labels are ignored, and a text with both labels counts as toxic.
    """
    if prior is not None and not 0 <= prior <= 1:
        raise ValueError("The prior must lie between 0 and 1")
    toxic_ids = _sample_labelled_ids(confirmed_toxic, max_labelled, "toxic")
    clean_ids = _sample_labelled_ids(
        confirmed_toxic.limit(0) if cleared is None else cleared, max_labelled, "clean"
    )
    with scratch_tables(documents.sparkSession) as materialize:
        sample = materialize(
            _build_training_sample(documents, toxic_ids, clean_ids, max_unlabelled)
        )
        training = sample.filter("toxic OR unlabelled")
        model = _fit(
            training, _estimate_prior(training, max_prior) if prior is None else prior
        )
        _validate_on_clean_texts(model, sample.filter("clean AND NOT toxic"))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a toxicity `score` in [0, 1] for its untruncated text.

    Null or empty text gets the model's lowest score. Null ids, duplicate ids and duplicate rows
    are preserved. Other columns are ignored, and empty input produces no rows.
    """
    return documents.select(doc_id(), _score(documents, model).alias("score"))


def remove_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, preserving all columns."""
    return documents.filter(_score(documents, model) < threshold)
