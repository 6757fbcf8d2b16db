"""Toxicity scoring with a support vector machine (SVM) on the subsequence kernel.

Toxic content may be only a few characters in a text of any length, so the SVM classifies short spans.
A sentence takes its maximum span margin, and a text's score is a logistic function of its top margins.

The model is trained on labelled sentences as a multiple-instance SVM (Andrews, Tsochantaridis and
Hofmann, 2002). Every sentence of a clean text is negative. A single-sentence toxic text passes its
label to that sentence; in a longer one, the highest-scoring sentence and any other with a positive
margin are labelled toxic. Each round fits the SVM to the top span of every toxic sentence and to hard
negatives from the clean ones, selects the Nystroem landmarks from both, and relabels the sentences.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievefold.functions.columns import column
from sievefold.llm.rows import text_as_bytes
from sievefold.llm.spans import Spans, find_spans, segment_max
from sievefold.llm.string_kernel import KernelMachine
from sievefold.llm.winnowing import rolling_hashes
from sievefold.llm.words import (
    as_list,
    lengths_to_bounds,
    iter_text_slices,
    split_words,
)
from sievefold.session import broadcast_with_code, stored

THRESHOLD = 0.3
SENTENCE_END_PATTERN = re.compile(rb"(?<=\w\w[.!?]) |\n")
STEM_BYTES = (4, 6)
SKETCH_SIZE = 32
# Training is initialized from spans that are this many times more frequent in toxic texts than in clean ones.
MIN_LIFT = 10
HARD_SPANS_PER_ROUND = 1_000
DISGUISED_COPIES, DISGUISED_WEIGHT = 500, 0.1
# Penalize the top margin less than the others, so that by default one clearly toxic span is enough.
CALIBRATION_L2_PENALTIES = (0.01, 0.02, 0.2, 0.2)
SCORE_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM (None if training data was insufficient) and the logistic coefficients that calibrate it."""

    machine: KernelMachine | None
    curve: np.ndarray

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        if self.machine is None:
            return np.full(len(texts), _sigmoid(self.curve[0]))
        spans = find_spans(texts)
        return _sigmoid(
            _calibration_features(
                self.machine.margins(spans.distinct)[spans.codes], spans.bounds
            )
            @ self.curve
        )


@dataclass(frozen=True)
class ToxicityLearner:
    """Estimator that holds the hyperparameters for fitting a `ToxicityModel`.

    The SVM is fitted on a sample of the labelled texts, selected by a hash of their ids. Each class
    contributes at most `rows_per_class` whole texts, totalling at most `bytes_per_class` bytes.
    """

    rows_per_class: int = 4_000
    bytes_per_class: int = 10 << 20
    landmarks: int = 400
    decay: float = 0.7
    cost: float = 10.0
    rounds: int = 4
    seed: int = 42

    def fit(
        self,
        documents: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityModel:
        """Fit a model on the sentences or documents whose id is labelled 0 or 1 in `labels`.

        Other labels and null ids are ignored, and an id with both labels is treated as toxic. Duplicate
        rows and near-duplicates count once. Unless both classes contain words, the model returns a
        constant score of toxic texts / (all texts + 1), which is zero when there are no labels.
        """
        valid_labels = (
            labels.select(
                column(id_col).alias("id"),
                column(label_col).try_cast("double").alias("label"),
            )
            .filter("id IS NOT NULL AND label IN (0, 1)")
            .groupBy("id")
            .agg((F.max("label") == 1).alias("toxic"))
        )
        (prior_odds,) = valid_labels.selectExpr(
            "try_divide(count_if(toxic), count_if(NOT toxic))"
        ).first()
        sample = self._sample(
            documents.select(column(id_col).alias("id"), text_as_bytes(text_col)),
            valid_labels,
        )
        return self.fit_texts(
            as_list(sample["data"].combine_chunks()),
            sample["toxic"].to_numpy(),
            prior_odds,
        )

    def fit_texts(
        self, texts: Sequence[bytes], is_toxic: np.ndarray, prior_odds: float
    ) -> ToxicityModel:
        """Fit a model on in-memory labelled texts, sampled from a corpus with the given `prior_odds` of toxicity."""
        unique_indices = _deduplicate_texts(texts, is_toxic)
        split_texts = [SENTENCE_END_PATTERN.split(texts[i]) for i in unique_indices]
        is_toxic = is_toxic[unique_indices]
        spans = find_spans([sentence for text in split_texts for sentence in text])
        sentences = _Sentences(
            spans, lengths_to_bounds(map(len, split_texts)), is_toxic
        )
        rng = np.random.default_rng(self.seed)
        toxic_counts, clean_counts = sentences.text_counts()
        if not (toxic_counts.any() and clean_counts.any()):
            return ToxicityModel(
                None, np.log([max(is_toxic.sum(), 1e-30) / (1 + (~is_toxic).sum())])
            )

        span_scores = _initial_log_odds(spans.distinct, toxic_counts, clean_counts)
        is_hard = np.zeros(len(spans.distinct), bool)
        hardness = clean_counts + rng.random(len(is_hard))
        for _ in range(self.rounds):
            witness_counts = np.bincount(
                sentences.witnesses(span_scores), minlength=len(is_hard)
            )
            ranked_negatives = np.argsort(
                np.where(clean_counts > 0, -hardness, np.inf)
            )[: np.count_nonzero(clean_counts)]
            is_hard[ranked_negatives[:HARD_SPANS_PER_ROUND]] = is_hard[
                rng.choice(ranked_negatives, HARD_SPANS_PER_ROUND // 2)
            ] = True
            svm = self._fit_spans(
                spans.distinct,
                witness_counts,
                clean_counts * is_hard,
                ranked_negatives,
                rng,
            )
            span_scores = hardness = svm.margins(spans.distinct)
        features = _calibration_features(
            span_scores[spans.codes], spans.bounds[sentences.bounds]
        )
        coefficients = _fit_platt_scaling(features, is_toxic)
        coefficients[0] += np.log(prior_odds * (~is_toxic).sum() / is_toxic.sum())
        return ToxicityModel(svm, coefficients)

    def _fit_spans(
        self,
        spans: list[bytes],
        toxic_counts: np.ndarray,
        clean_counts: np.ndarray,
        ranked_negatives: np.ndarray,
        rng: np.random.Generator,
    ) -> KernelMachine:
        """Fit the SVM, weighting each span by the toxic sentences it represents or the clean texts it occurs in."""
        positives = np.argsort(-toxic_counts, kind="stable")[
            : np.count_nonzero(toxic_counts)
        ]
        negatives = np.flatnonzero(clean_counts)
        landmark_codes = [
            *positives[: self.landmarks // 2],
            *ranked_negatives[: self.landmarks],
        ][: self.landmarks]
        # Augment with misspelled copies to widen the margin against obfuscated toxic spans.
        sampled_codes = rng.choice(
            len(toxic_counts), DISGUISED_COPIES, p=toxic_counts / toxic_counts.sum()
        )
        augmented = [_insert_random_letter(spans[code], rng) for code in sampled_codes]
        weights = np.sqrt(
            np.concatenate([toxic_counts[positives], clean_counts[negatives]])
        )
        return KernelMachine.fit(
            [*(spans[code] for code in [*positives, *negatives]), *augmented],
            np.repeat([1, -1, 1], [len(positives), len(negatives), len(augmented)]),
            self.cost * np.append(weights, np.full(len(augmented), DISGUISED_WEIGHT)),
            [spans[code] for code in landmark_codes],
            self.decay,
        )

    def _sample(self, texts: DataFrame, labels: DataFrame) -> pa.Table:
        hashed_labels = labels.withColumn("draw", F.xxhash64("id", F.lit(self.seed)))
        class_samples = (
            hashed_labels.filter(predicate).orderBy("draw").limit(self.rows_per_class)
            for predicate in ("toxic", "NOT toxic")
        )
        texts = texts.join(F.broadcast(DataFrame.union(*class_samples)), "id")
        with_size = texts.select(
            "*", F.length("data").alias("size"), F.xxhash64("data").alias("content")
        )
        candidates = stored(
            with_size.filter(F.col("size") <= self.bytes_per_class).distinct(),
            "labelled-sample",
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy("draw")
        )
        within_budget = (
            candidates.groupBy("toxic", "draw")
            .agg(
                F.min("content").alias("content"),
                F.min_by("size", "content").alias("size"),
            )
            .withColumn("running", cumulative_bytes)
            .filter(F.col("running") <= self.bytes_per_class)
        )
        return (
            candidates.join(
                F.broadcast(within_budget), ["draw", "content"], "left_semi"
            )
            .toArrow()
            .sort_by("draw")
        )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each document's id, its `score` from 0 to 1, and `predicted` (1 if the score is at least `threshold`).

    The score depends only on the full text, so duplicate rows get the same score. Null and empty
    texts, and texts without words, get the model's lowest score. Empty input gives an empty result.
    """
    scored = documents.select(
        column(id_col).alias("id"),
        _score_column(documents, model, text_col).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    ).withColumnRenamed("id", id_col)


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the documents that score below `threshold`. Does not trigger a shuffle."""
    return documents.filter(_score_column(documents, model, text_col) < threshold)


@dataclass(frozen=True)
class _Sentences:
    """Spans grouped by sentence. Text i contains the sentences from `bounds[i]` to `bounds[i + 1]`."""

    spans: Spans
    bounds: np.ndarray
    toxic: np.ndarray

    def text_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document frequency of each span in toxic texts and in clean texts."""
        counts = np.zeros((2, len(self.spans.distinct)), np.int64)
        text_bounds = self.spans.bounds[self.bounds]
        for is_toxic, start, stop in zip(
            self.toxic.tolist(), text_bounds[:-1], text_bounds[1:], strict=True
        ):
            counts[int(is_toxic), self.spans.codes[start:stop]] += 1
        return counts[1], counts[0]

    def witnesses(self, span_scores: np.ndarray) -> np.ndarray:
        """Label the sentences from `span_scores` and return the highest-scoring span of each toxic sentence."""
        sentence_scores = self.spans.maxima(span_scores)
        text_indices = np.repeat(np.arange(len(self.toxic)), np.diff(self.bounds))
        is_positive = self.toxic[text_indices] & (
            (sentence_scores > 0)
            | (
                sentence_scores
                == segment_max(sentence_scores, self.bounds)[text_indices]
            )
        )
        witness_scores = np.repeat(
            np.where(is_positive, sentence_scores, np.nan), np.diff(self.spans.bounds)
        )
        return self.spans.codes[span_scores[self.spans.codes] == witness_scores]


def _score_column(documents: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    broadcast_model = broadcast_with_code(documents.sparkSession, model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slices = iter_text_slices(
                [pa.record_batch({"data": batch})], SCORE_BATCH_BYTES
            )
            yield pa.array(
                np.concatenate(
                    [[], *(broadcast_model.value.scores(texts) for _, texts in slices)]
                )
            )

    return score(text_as_bytes(text_col))


def _insert_random_letter(span: bytes, rng: np.random.Generator) -> bytes:
    """Return the span with one of its letters doubled or followed by a random letter."""
    position = int(rng.integers(len(span))) + 1
    letter = (
        span[position - 1]
        if rng.random() < 0.5
        else rng.integers(ord("a"), ord("z") + 1)
    )
    return span[:position] + bytes([letter]) + span[position:]


def _deduplicate_texts(texts: Sequence[bytes], is_toxic: np.ndarray) -> list[int]:
    """Return the indices of texts that are not near-duplicates of an earlier text in the same class.

    Without deduplication, every word of a frequently duplicated toxic text would look toxic.
    """
    words = split_words(texts)
    shingles = rolling_hashes(words.hashes(), 3)
    seen_by_class = (set(), set())
    unique_indices = []
    for i, (start, stop) in enumerate(pairwise(words.bounds)):
        sketch = set(
            np.unique(shingles[start : max(start, stop - 2)])[:SKETCH_SIZE].tolist()
        )
        seen = seen_by_class[int(is_toxic[i])]
        if len(sketch & seen) <= SKETCH_SIZE // 2:
            unique_indices.append(i)
        seen |= sketch
    return unique_indices


def _initial_log_odds(
    spans: list[bytes], toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Estimate the log odds that each span, or its stem, is toxic from document frequencies alone."""
    toxic_fraction = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    log_ratios = toxic_counts * np.log(MIN_LIFT) - (
        toxic_counts + clean_counts
    ) * np.log(1 + toxic_fraction * (MIN_LIFT - 1))
    max_log_ratios = log_ratios
    for length in STEM_BYTES:
        stems = (
            pa.array([span[:length] for span in spans])
            .dictionary_encode()
            .indices.to_numpy()
        )
        max_log_ratios = np.maximum(
            max_log_ratios, np.bincount(stems, log_ratios)[stems]
        )
    return np.where(log_ratios > 0, max_log_ratios, log_ratios) - np.log(len(spans))


def _calibration_features(margins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return an intercept and each text's largest, second-largest and roughly 99th-percentile margins."""
    top_margins = np.full((len(bounds) - 1, 3), -1.0)
    for i, (start, stop) in enumerate(pairwise(bounds.tolist())):
        if count := stop - start:
            top_margins[i] = np.sort(margins[start:stop])[
                [-1, -min(2, count), -min(2 + count // 100, count)]
            ]
    return np.column_stack([np.ones(len(top_margins)), top_margins.clip(-1, 1)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_platt_scaling(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to smoothed labels (Platt, 1999) and return its coefficients."""
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        scores = _sigmoid(features @ coefficients)
        hessian = features.T @ (features * (scores * (1 - scores))[:, None]) + np.diag(
            CALIBRATION_L2_PENALTIES
        )
        coefficients += np.linalg.solve(
            hessian,
            features.T @ (targets - scores) - CALIBRATION_L2_PENALTIES * coefficients,
        )
    return coefficients
