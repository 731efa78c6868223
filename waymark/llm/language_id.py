"""Identify languages with multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts within each partition and shuffles only per-bucket sums. The model
is a fixed-size matrix that is broadcast and multiplied by each batch's sparse n-gram matrix.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.rows import wrap_rows, unwrap_rows
from waymark.llm.sharing import broadcast_with_code, configure_arrow_batch_size

UNDETERMINED = "und"

# Maximum model size in cells (languages times buckets). Bounds the data that is collected and broadcast.
MAX_MODEL_CELLS = 1 << 25

_CHUNK_BYTES = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Characters other than letters and marks map to the separator _GAP. Marks sort above it, and letters above all marks.
_GAP, _LETTER = 1, 1 << 21


def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters, keeps marks and maps the rest to a separator."""
    table = np.full(sys.maxunicode + 1, _GAP, np.uint32)
    for code_point in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            table[code_point] = (
                code_point
                if category == "M"
                else _LETTER + ord(chr(code_point).lower()[0])
            )
    return table


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the n-grams of 1 to ``max_order`` characters in each word, including its boundary separators."""

    max_order: int = 4
    bucket_bits: int = 18
    symbol_of: np.ndarray = field(
        default_factory=_build_normalization_table, repr=False, compare=False
    )

    @property
    def n_columns(self) -> int:
        """Number of feature columns: one per bucket, plus column 0 for invalid n-grams."""
        return (1 << self.bucket_bits) + 1

    def runs(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated symbols and text start offsets for each CPU-cache-sized chunk of binary texts."""
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(sizes + 1, dtype=np.int64) // _CHUNK_BYTES, prepend=-1)
        )
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
            padded = [
                " " + (raw or b"").decode(errors="replace")
                for raw in texts[start:end].to_pylist()
            ]
            code_points = np.frombuffer(
                ("".join(padded) + " " * self.max_order).encode("utf-32-le"), "<u4"
            )
            yield self.symbol_of.take(code_points), np.cumsum(
                [0, *map(len, padded[:-1])]
            )

    def columns(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each position's column index, per n-gram order. With the text offsets, these form a CSR matrix."""
        size = len(symbols) - self.max_order
        is_word_char = symbols != _GAP
        hashes = np.zeros(size, np.uint32)
        is_valid = is_word_char[:size]
        for order in range(1, self.max_order + 1):
            hashes = (
                hashes ^ (hashes >> 15) ^ symbols[order - 1 :][:size]
            ) * _HASH_MULTIPLIER
            if order == 2:
                is_valid = is_valid | is_word_char[1:][:size]
            elif order > 2:
                is_valid = is_valid & is_word_char[order - 2 :][:size]
            yield (((hashes >> (32 - self.bucket_bits)) + 1) * is_valid).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with log priors per language and log probabilities per language and feature column."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``(language, score)`` for each binary text."""
        labels = pa.array([UNDETERMINED, *self.languages])
        label_indices = [np.empty(0, int)]
        scores = [np.empty(0)]
        for symbols, offsets in self.hasher.runs(texts):
            best_index, score = (
                self._most_probable(symbols, offsets) if self.languages else (-1, 0.0)
            )
            has_letters = np.maximum.reduceat(symbols, offsets) >= _LETTER
            label_indices.append((best_index + 1) * has_letters)
            scores.append(score * has_letters)
        columns = [
            labels.take(np.concatenate(label_indices)),
            pa.array(np.concatenate(scores)),
        ]
        return pa.StructArray.from_arrays(columns, ["language", "score"])

    def _most_probable(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        log_joint = np.repeat(self.log_priors[:, None], len(offsets), axis=1)
        for columns in self.hasher.columns(symbols):
            for row, weights in zip(log_joint, self.log_probabilities):
                row += np.add.reduceat(weights.take(columns), offsets, dtype=np.float64)
        # Temper the posterior: every n-gram order counts the same letters, which would make it overconfident.
        odds = np.exp((log_joint - log_joint.max(axis=0)) / self.hasher.max_order)
        return log_joint.argmax(axis=0), 1 / odds.sum(axis=0)


def train_language_model(
    docs: DataFrame,
    hasher: NgramHasher | None = None,
    smoothing: float = 0.1,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train on the full text of all rows with a non-null text and label. If there are none, the model is empty.

    Raises ``ValueError`` instead of dropping a language if the model would exceed :data:`MAX_MODEL_CELLS`.
    """
    configure_arrow_batch_size(docs.sparkSession)
    hasher = hasher or NgramHasher()
    label = F.col(label_col).cast("string")
    text = F.col(text_col).cast("binary")
    labelled = docs.select(label.alias("label"), text.alias("text")).dropna()
    max_languages = MAX_MODEL_CELLS >> hasher.bucket_bits
    doc_counts = dict(sorted(labelled.groupBy("label").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages: use a hasher with fewer bucket_bits"
        )
    languages = list(doc_counts)
    broadcast_hasher = broadcast_with_code(docs.sparkSession, hasher)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(
            (len(languages), broadcast_hasher.value.n_columns), np.int64
        )
        for batch in batches:
            for language in pc.unique(batch["label"]).to_pylist():
                for symbols, _ in broadcast_hasher.value.runs(
                    batch["text"].filter(pc.equal(batch["label"], language))
                ):
                    for columns in broadcast_hasher.value.columns(symbols):
                        np.add.at(partial_counts[languages.index(language)], columns, 1)
        cells = np.flatnonzero(partial_counts)
        yield pa.record_batch(
            {"cell": cells.astype(np.int32), "n": partial_counts.ravel()[cells]}
        )

    sums = (
        labelled.mapInArrow(count_ngrams, "cell int, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), hasher.n_columns))
    counts.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    counts[:, 0] = 0
    # Buckets never observed in training get zero weight, so they do not favour any language.
    is_observed = counts.any(axis=0)
    smoothed = counts[:, is_observed] + smoothing
    weights = np.zeros(counts.shape, np.float32)
    weights[:, is_observed] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        hasher,
        languages,
        np.log([n / sum(doc_counts.values()) for n in doc_counts.values()]),
        weights,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, predicted solely from the full text, and its confidence ``score`` from 0 to 1.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first. Each row is classified independently, and other columns pass through.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    rows = wrap_rows(docs, guess=predict(F.col(text_col).cast("binary")))
    return unwrap_rows(
        rows, lang_pred=F.col("guess.language"), score=F.col("guess.score")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return, unchanged, the documents classified as one of ``languages`` (default: any) at ``min_score`` or above."""
    predictions = identify_languages(wrap_rows(docs, text=F.col(text_col)), model)
    allowed_languages = [
        language
        for language in languages or model.languages
        if language != UNDETERMINED
    ]
    return unwrap_rows(
        predictions.filter(
            F.col("lang_pred").isin(allowed_languages) & (F.col("score") >= min_score)
        )
    )
