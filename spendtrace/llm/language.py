"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit splits the languages into two classes. One binary naive
Bayes classifier per bit is trained on hashed byte n-grams. The predicted language is the one whose
codeword has the lowest loss against the classifier scores, with each bit weighted by its measured
reliability for that language. A text is ambiguous if the top two languages have nearly equal
probabilities.

N-grams are counted over the full training set. Only the per-bit scales and reliabilities are
estimated from a bounded sample. Model size depends only on the number of languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    lit,
    pmod,
    xxhash64,
)

from spendtrace.llm.batches import to_list_array, to_matrix, map_texts, sum_partitions
from spendtrace.llm.columns import unique_column_name, sanitize_text

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"

MAX_LANGUAGES = 128
CALIBRATION_TEXTS = 2000
MIN_MARGIN = 0.05

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
WINDOW_BYTES = 1 << 15
# Interpolation weight for smoothing each class's n-gram distribution with the all-language mean.
SMOOTHING = 0.1
# Pseudocount of uninformative n-grams added to each text, which lowers confidence on short texts.
PRIOR_NGRAMS = 20
SHARPNESS = 4.0

ASCII_NON_LETTERS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model with +1/-1 codewords, per-bit n-gram weights and per-language bit reliabilities."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Convert rows of classifier scores to language probabilities by loss-weighted decoding."""
        scores = scores.clip(-1, 1)
        loss = np.exp(-scores) @ (self.reliability * (self.codewords > 0)).T
        loss += np.exp(scores) @ (self.reliability * (self.codewords < 0)).T
        unnormalized_probs = np.exp(-SHARPNESS * loss)
        return unnormalized_probs / unnormalized_probs.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_df: DataFrame,
    calibration_size: int = CALIBRATION_TEXTS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with a null label or no letters.

    Calibration uses a hash-based sample of up to roughly `calibration_size` distinct texts per
    language. Raises ValueError if there are more than `max_languages` languages.
    """
    examples = labelled_df.select("lang", sanitize_text("text").alias("text")).filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    text_counts_df = examples.groupBy("lang").agg(approx_count_distinct("text"))
    text_counts = dict(text_counts_df.limit(max_languages + 1).collect())
    if len(text_counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    languages = sorted(text_counts)
    codewords = make_codewords(len(text_counts))
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, np.zeros((1 << BUCKET_BITS, 0)), codewords
        )

    weights = _compute_log_odds(_count_ngrams(examples, languages), codewords)
    label_idx = array_position(lit(languages), col("lang")).cast("int") - 1
    text_count = lit([text_counts[language] for language in languages])[label_idx]
    sample_df = examples.filter(pmod(xxhash64("text"), text_count) < calibration_size)
    weights_bc = labelled_df.sparkSession.sparkContext.broadcast(weights)
    scores = map_texts(
        "text",
        lambda t: to_list_array(_compute_bit_scores(t, weights_bc.value)),
        "array<double>",
    )
    labels, raw_scores = (
        sample_df.select(label_idx, scores).distinct().toArrow().columns
    )
    score_matrix = to_matrix(raw_scores, weights.shape[1])
    return _calibrate_model(
        languages, codewords, weights, labels.to_numpy(), score_matrix
    )


def predict_language(
    text: Column | str, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> Column:
    """Return a struct of the predicted `lang`, its probability `score` and an `ambiguous` flag.

    A text is ambiguous if the top two probabilities differ by less than `min_margin`. Ties are
    broken alphabetically. The result is `und` with score 0 if the text is null or has no letters,
    or if the model has no languages.
    """
    model_bc = SparkSession.active().sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        fitted_model = model_bc.value
        probs = fitted_model.probabilities(
            _compute_bit_scores(texts, fitted_model.weights)
        )
        probs[
            ~pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        ] = 0
        # Prepend two zero columns as fallbacks for the best and second-best predictions.
        padded_probs = np.hstack([np.zeros((len(texts), 2)), probs])
        labels = pa.array(
            [UNDETERMINED_LANGUAGE, UNDETERMINED_LANGUAGE, *fitted_model.languages]
        )
        second_best, best = np.sort(padded_probs, axis=1)[:, -2:].T
        is_ambiguous = (best > 0) & (best - second_best < min_margin)
        return pa.StructArray.from_arrays(
            [
                labels.take(padded_probs.argmax(axis=1)),
                pa.array(best),
                pa.array(is_ambiguous),
            ],
            ["lang", "score", "ambiguous"],
        )

    return map_texts(
        text, predict, "struct<lang: string, score: double, ambiguous: boolean>"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows whose text has no letters or an ambiguous language, leaving the rest unchanged.

    A model with no languages never flags text as ambiguous, so it keeps every row with a letter.
    """
    prediction_col = unique_column_name(docs, "verdict")
    predictions_df = docs.filter(col("text").rlike(LETTER_PATTERN)).withColumn(
        prediction_col, predict_language("text", model, min_margin)
    )
    return predictions_df.filter(~col(prediction_col)["ambiguous"]).drop(prediction_col)


def make_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language. Any two differ in more than half of their bits.

    Uses an exhaustive code (one bit per split) for up to six languages, and Hadamard rows otherwise.
    """
    rows = np.arange(num_languages)[:, None]
    if num_languages <= 6:
        bits = np.arange(1, 1 << max(num_languages - 1, 0)) >> rows
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (num_languages - 1).bit_length()) & rows
        )
    return np.where(bits & 1, 1.0, -1.0)


def _iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all byte n-grams in the lowercased words, one window at a time.

    Unigrams are excluded because unrelated scripts share individual bytes.
    """
    words = text.lower().encode().translate(ASCII_NON_LETTERS_TO_SPACE).split()
    text_bytes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    for start in range(0, len(text_bytes), WINDOW_BYTES):
        window = text_bytes[start : start + WINDOW_BYTES + MAX_NGRAM_LENGTH - 1].astype(
            np.uint32
        )
        ngrams_by_order = [window]
        for shift in range(1, MAX_NGRAM_LENGTH):
            ngrams_by_order.append(ngrams_by_order[-1][:-1] << 8 | window[shift:])
        packed = np.concatenate(
            [ngrams[:WINDOW_BYTES] for ngrams in ngrams_by_order[1:]]
        )
        yield (packed * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)).astype(np.intp)


def _count_ngrams(examples: DataFrame, languages: list[str]) -> np.ndarray:
    row_by_language = {language: row for row, language in enumerate(languages)}

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for language, text in zip(
            batch["lang"].to_pylist(), batch["text"], strict=True
        ):
            for buckets in _iter_ngram_buckets(text.as_py()):
                np.add.at(counts[row_by_language[language]], buckets, 1.0)

    return sum_partitions(examples, update_counts, (len(languages), 1 << BUCKET_BITS))


def _compute_log_odds(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute log odds per bucket and bit, weighting languages equally. Unseen buckets get zero."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = SMOOTHING * frequencies.mean(axis=0)[:, None] + 1e-9

    def compute_log_likelihood(class_mask: np.ndarray) -> np.ndarray:
        return np.log(
            (1 - SMOOTHING) * frequencies.T @ (class_mask / class_mask.sum(axis=0))
            + background
        )

    return (
        compute_log_likelihood(codewords > 0) - compute_log_likelihood(codewords < 0)
    ).astype(np.float32, order="C")


def _compute_bit_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute the smoothed mean n-gram weight for each text and bit."""
    scores = np.zeros((len(texts), weights.shape[1]))
    for text_scores, text in zip(scores, texts, strict=True):
        ngram_count = PRIOR_NGRAMS
        for buckets in _iter_ngram_buckets(text.as_py()):
            text_scores += np.ones(len(buckets), weights.dtype) @ weights.take(
                buckets, axis=0
            )
            ngram_count += len(buckets)
        text_scores /= ngram_count
    return scores


def _calibrate_model(
    languages: list[str],
    codewords: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
    scores: np.ndarray,
) -> LanguageModel:
    """Shift and scale each bit so the languages nearest its decision boundary score +1 and -1."""
    scores_by_language = [
        scores[labels == row] if row in labels else codewords[[row]]
        for row in range(len(languages))
    ]
    medians = np.array(
        [np.median(lang_scores, axis=0) for lang_scores in scores_by_language]
    )
    min_positive = np.where(codewords > 0, medians, np.inf).min(axis=0)
    max_negative = np.where(codewords < 0, medians, -np.inf).max(axis=0)
    midpoint = (min_positive + max_negative) / 2
    scale = np.maximum((min_positive - max_negative) / 2, 0.01)
    is_seen = weights.any(axis=1, keepdims=True)
    scaled_weights = (is_seen * (weights - midpoint) / scale).astype(np.float32)
    accuracy = np.array(
        [
            (((lang_scores - midpoint) * codeword > 0).sum(axis=0) + 1)
            / (len(lang_scores) + 2)
            for lang_scores, codeword in zip(scores_by_language, codewords, strict=True)
        ]
    )
    return LanguageModel(
        languages, codewords, scaled_weights, accuracy / accuracy.sum(axis=1)[:, None]
    )
