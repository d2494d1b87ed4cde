"""Language identification with one character model per language, choosing the lowest per-character cross-entropy.

Some labelled documents are held out to calibrate a rejection threshold for each language. A text whose best model
exceeds its threshold is rejected as an unknown language. Short texts have higher variance and get a wider margin.
Only lowercased letters are modelled; each run of other characters is collapsed to a single space.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from showtally.llm import kneser_ney
from showtally.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    slice_by_weight,
    run_start_mask,
)
from showtally.llm.frames import sanitize_text, with_text_features
from showtally.llm.sampling import sample_texts

UNDETERMINED = "und"

PREDICTION_SCHEMA = pa.schema(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "cross_entropy": pa.float64(),
        "n_scored": pa.int64(),
    }
)

_NGRAM_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "gram": pa.binary(), "uses": pa.int64()}
)

# Every fifth sampled document of a language is held out for calibration; the rest are used for training.
_HOLDOUT_INTERVAL = 5
_MIN_CALIBRATION_DOCS = 3

# At this many characters, sampling noise and topic contribute equally to the variance of a text's cross-entropy.
_SHORT_TEXT_LENGTH = 400

# Tail quantiles are unreliable in small samples, so thresholds are at least this many robust standard deviations
# above the median.
_MIN_DEVIATIONS = 8

_NGRAMS_PER_BATCH = 1 << 21
_MODELS_PER_BATCH = 8
_OTHER, _MARK, _LETTER = range(3)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models with their median cross-entropy (``usual``) and rejection margin for long texts (``room``)."""

    order: int
    languages: list[str]
    models: list[list[kneser_ney.NgramLevel]]
    usual: np.ndarray
    room: np.ndarray


def train_language_models(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    documents_per_language: int = 1000,
    false_rejection_rate: float = 0.002,
) -> LanguageModels:
    """Train a model for every non-null language that has at least one text containing a letter.

    The sample is limited to the ``documents_per_language`` distinct texts with the lowest hashes in each language,
    without truncation. N-grams are not pruned, and there is no limit on the number of languages. Every task receives
    all models, so that parameter also controls their memory usage.
    Thresholds target a rejection rate of at most ``false_rejection_rate`` on texts similar to the labelled ones. A
    language with too few texts to calibrate only rejects texts that score worse than a uniform distribution.
    """
    char_classes = _build_char_class_table()
    texts = labelled_df.select(
        F.col(lang_col).cast("string").alias("label"),
        sanitize_text(text_col).alias("text"),
    )
    sample = sample_texts(
        texts.where(F.col("text").rlike(r"\p{L}")), documents_per_language
    )
    sample = sample.withColumnRenamed("label", "lang")
    is_holdout = F.col("rank") % _HOLDOUT_INTERVAL == 0
    partial_counts = sample.where(~is_holdout).mapInArrow(
        lambda batches: _count_ngrams(batches, order, char_classes),
        from_arrow_schema(_NGRAM_COUNTS_SCHEMA),
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    models = []
    for language in languages:
        lang_counts = counts.filter(pc.field("lang") == language)
        ngrams = np.frombuffer(
            b"".join(lang_counts["gram"].to_pylist()), np.uint32
        ).reshape(-1, order)
        models.append(kneser_ney.estimate_model(ngrams, lang_counts["uses"].to_numpy()))
    uniform_entropy = np.full(len(languages), np.log2(kneser_ney.ALPHABET_SIZE))
    uncalibrated = LanguageModels(
        order, languages, models, uniform_entropy, np.zeros(len(languages))
    )
    return _calibrate(uncalibrated, sample.where(is_holdout), false_rejection_rate)


def identify_language(
    docs: DataFrame, models: LanguageModels, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``PREDICTION_SCHEMA`` columns, computed for each row from its full text alone.

    ``lang_pred`` is the language with the lowest ``cross_entropy``, in bits per character over ``n_scored`` characters,
    with ties broken by code point order. It is set even if the text is ``rejected``. ``score`` is a confidence from
    0 to 1, normalized over all languages and an unknown-language class, and is below 0.5 for a rejected text.

    Texts that are null, empty or contain no letters are rejected as ``und`` with score 0. If no language was
    trained, all other texts are also ``und`` but are not rejected. Duplicate rows get the same result, and empty
    input returns no rows.
    """
    char_classes = _build_char_class_table()
    return with_text_features(
        docs,
        text_col,
        PREDICTION_SCHEMA,
        lambda texts: _predict_languages(texts, models, char_classes),
    )


def _calibrate(
    models: LanguageModels, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    scored = identify_language(holdout_df, models).where("lang_pred = lang")
    scored = scored.select("lang", "cross_entropy", "n_scored").collect()
    medians = models.usual.copy()
    margins = models.room.copy()
    for language, rows in groupby(sorted(scored), key=lambda row: row.lang):
        _, entropies, lengths = map(np.array, zip(*rows))
        if len(entropies) >= _MIN_CALIBRATION_DOCS:
            lang_idx = models.languages.index(language)
            medians[lang_idx] = np.median(entropies)
            residuals = (entropies - medians[lang_idx]) / _length_spread_factor(lengths)
            robust_std = max(
                1.4826 * np.median(np.abs(residuals)), 0.05 * medians[lang_idx]
            )
            margins[lang_idx] = max(
                np.quantile(residuals, 1 - false_rejection_rate),
                _MIN_DEVIATIONS * robust_std,
            )
    return replace(models, usual=medians, room=margins)


def _length_spread_factor(lengths: np.ndarray) -> np.ndarray:
    """Return the standard deviation of cross-entropy at each text length, relative to that of very long texts."""
    return np.sqrt(1 + _SHORT_TEXT_LENGTH / lengths)


def _build_char_class_table() -> np.ndarray:
    """Classify each code point as a letter, mark or other, up to one past the last Unicode mark."""
    all_chars = "".join(map(chr, range(0xE01F1)))
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in ((_LETTER, r"\p{L}+"), (_MARK, r"\p{M}+")):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def _iter_ngram_batches(
    texts: pa.Array, order: int, char_classes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of distinct n-grams, with the n-gram index and text index of each character to predict.

    Each text is padded with a leading context of spaces and one trailing space. Texts without letters are skipped.
    """
    prefix = " " * order
    padded = [f"{prefix}{text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(list(map(len, padded)))[:-1]
    classes = char_classes.take(code_points, mode="clip")
    in_word = classes != _OTHER
    is_target = in_word | np.roll(in_word, 1)
    keep_mask = is_target.copy()
    keep_mask[offsets[:, None] + np.arange(order)] = True
    windows = sliding_window_view(
        np.where(in_word, code_points, ord(" "))[keep_mask], order
    )
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.add.reduceat(keep_mask, offsets)
    )[order - 1 :]
    is_scored = (
        is_target[keep_mask][order - 1 :]
        & (np.maximum.reduceat(classes, offsets) == _LETTER)[text_ids]
    )
    for start in range(0, len(windows), _NGRAMS_PER_BATCH):
        chunk = slice(start, start + _NGRAMS_PER_BATCH)
        ngram_ids = (
            pa.array(kneser_ney.hash_ngrams(windows[chunk]))
            .dictionary_encode()
            .indices.to_numpy()
        )
        distinct_ngrams = windows[chunk][
            np.flatnonzero(run_start_mask(np.maximum.accumulate(ngram_ids)))
        ]
        yield distinct_ngrams, ngram_ids[is_scored[chunk]], text_ids[chunk][
            is_scored[chunk]
        ]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, char_classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_weight(byte_lengths(texts), _NGRAMS_PER_BATCH):
                for distinct_ngrams, ngram_ids, _ in _iter_ngram_batches(
                    texts[chunk], order, char_classes
                ):
                    counts = np.bincount(ngram_ids, minlength=len(distinct_ngrams))
                    ngrams = pa.array(
                        [ngram.tobytes() for ngram in distinct_ngrams[counts > 0]],
                        pa.binary(),
                    )
                    yield pa.record_batch(
                        [pa.repeat(language, len(ngrams)), ngrams, counts[counts > 0]],
                        _NGRAM_COUNTS_SCHEMA,
                    )


def _predict_languages(
    texts: pa.Array, models: LanguageModels, char_classes: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    total_bits = np.zeros((len(models.languages), len(texts)))
    lengths = np.zeros(len(texts), np.int64)
    batch_starts = range(0, len(models.models), _MODELS_PER_BATCH)
    model_batches = [
        models.models[start : start + _MODELS_PER_BATCH] for start in batch_starts
    ]
    for distinct_ngrams, ngram_ids, text_ids in _iter_ngram_batches(
        texts, models.order, char_classes
    ):
        text_starts = np.flatnonzero(run_start_mask(text_ids))
        lengths[text_ids[text_starts]] += np.diff(text_starts, append=len(text_ids))
        surprisals = (
            kneser_ney.compute_surprisals(model_batch, distinct_ngrams)
            for model_batch in model_batches
        )
        for lang_bits, lang_surprisals in zip(
            total_bits, chain.from_iterable(surprisals)
        ):
            lang_bits[text_ids[text_starts]] += np.add.reduceat(
                lang_surprisals.take(ngram_ids), text_starts
            )

    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    rejected = lengths == 0
    min_entropy = np.zeros(len(texts))
    is_scored = (lengths > 0) & bool(models.languages)
    if is_scored.any():
        entropies = total_bits[:, is_scored] / lengths[is_scored]
        best_idx, min_entropy[is_scored] = entropies.argmin(axis=0), entropies.min(
            axis=0
        )
        thresholds = models.usual[best_idx] + models.room[
            best_idx
        ] * _length_spread_factor(lengths[is_scored])
        # Adjacent characters are strongly correlated, so scale the evidence by only the square root of the length.
        log_norm = np.logaddexp2.reduce(
            (min_entropy[is_scored] - np.vstack([entropies, thresholds]))
            * np.sqrt(lengths[is_scored])
        )
        labels[is_scored], scores[is_scored] = np.array(models.languages, object)[
            best_idx
        ], np.exp2(-log_norm)
        rejected[is_scored] = min_entropy[is_scored] > thresholds
    return dict(
        zip(
            PREDICTION_SCHEMA.names,
            [labels, scores, rejected, pa.array(min_entropy, mask=~is_scored), lengths],
        )
    )
