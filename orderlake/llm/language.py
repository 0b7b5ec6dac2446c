"""Language identification using multinomial naive Bayes over hashed character n-grams.

Letters are lowercased and all other characters are treated as spaces. Every n-gram of one to four characters
in the full text is hashed into a bucket. A batch of texts thus forms a compressed sparse row (CSR)
matrix, which is multiplied by the broadcast matrix of log-probabilities.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import iter_text_slices

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_PADDING = " " * (_MAX_NGRAM_ORDER - 1)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_CHARS = 1 << 16
_SLICE_BYTES = 1 << 20

# Caps the total number of matrix cells: with many languages, each gets fewer hash buckets.
_MAX_CELL_BITS = 24
_MIN_BUCKET_BITS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. `log_probabilities` has shape (languages, buckets) and uses at most 64 MiB."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


@cache
def _build_alphabet() -> np.ndarray:
    """Build a code point lookup table that maps letters and combining marks to lowercase and the rest to 0."""
    symbols = np.zeros(sys.maxunicode + 1, np.uint32)
    for code_point in range(len(symbols)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            symbols[code_point] = ord(chr(code_point).lower()[0])
    return symbols


def _iter_ngram_buckets(
    texts: list[str], alphabet: np.ndarray, bits: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield, per window, the slice of texts it overlaps, their start offsets and the hash buckets by n-gram order.

    N-grams with no letters hash to bucket 0, which has zero weight.
    """
    padded_text = _PADDING + _PADDING.join(texts) + _PADDING
    offsets = np.cumsum([0] + [len(text) + len(_PADDING) for text in texts])
    for start in range(0, offsets[-1], _WINDOW_CHARS):
        stop = min(start + _WINDOW_CHARS, offsets[-1])
        symbols = alphabet.take(
            np.frombuffer(
                padded_text[start : stop + len(_PADDING)].encode("utf-32-le"), "<u4"
            )
        )
        buckets = np.empty((_MAX_NGRAM_ORDER, stop - start), np.intp)
        hashes = np.zeros(stop - start, np.uint32)
        for lag in range(_MAX_NGRAM_ORDER):
            hashes += symbols[len(_PADDING) - lag : len(symbols) - lag]
            hashes *= _HASH_MULTIPLIER
            buckets[lag] = hashes >> np.uint32(32 - bits)
        rows = slice(
            np.searchsorted(offsets, start, side="right") - 1,
            np.searchsorted(offsets, stop),
        )
        yield rows, np.maximum(offsets[rows] - start, 0), buckets


def _count_ngrams(
    labelled_docs: DataFrame, languages: list[str], bits: int
) -> np.ndarray:
    """Count n-grams by language and bucket, pre-aggregating per partition to avoid shuffling individual n-grams."""
    broadcast_alphabet = labelled_docs.sparkSession.sparkContext.broadcast(
        _build_alphabet()
    )
    language_indices = {language: index for index, language in enumerate(languages)}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(language_indices), 1 << bits), np.int64)
        for batch in batches:
            for language in batch["lang"].unique():
                for _, texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language)),
                    _SLICE_BYTES,
                ):
                    for _, _, buckets in _iter_ngram_buckets(
                        texts.to_pylist(), broadcast_alphabet.value, bits
                    ):
                        counts[language_indices[language.as_py()]] += np.bincount(
                            buckets.ravel(), minlength=1 << bits
                        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": cells.astype(np.int32), "count": counts.ravel()[cells]}
        )

    partial_counts = labelled_docs.mapInArrow(count_partition, "cell int, count bigint")
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), 1 << bits))
    counts.ravel()[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    return counts


def fit_language_model(
    docs: DataFrame, bucket_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Fit the model on the `text` and `lang` of every labelled row, including duplicates.

    A language is included if any of its texts contains a letter. A model with no languages always predicts "und".
    More than 65,536 distinct labels raise a ValueError, since `lang` then holds something other than languages.
    """
    labelled_docs = docs.select("lang", "text").dropna(subset="lang")
    max_labels = 1 << (_MAX_CELL_BITS - _MIN_BUCKET_BITS)
    label_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(max_labels + 1)
    )
    if len(label_counts) > max_labels:
        raise ValueError(
            f"lang has over {max_labels} values, far more than there are languages"
        )

    counts = _count_ngrams(
        labelled_docs,
        list(label_counts),
        min(bucket_bits, _MAX_CELL_BITS - (len(label_counts) - 1).bit_length()),
    )
    has_ngrams = counts[:, 1:].any(axis=1)
    counts = counts[has_ngrams] + smoothing
    doc_counts = np.array(list(label_counts.values()))[has_ngrams]
    log_probabilities = np.log(
        counts / counts[:, 1:].sum(axis=1, keepdims=True)
    ).astype(np.float32)
    log_probabilities[:, 0] = 0
    return LanguageModel(
        tuple(compress(label_counts, has_ngrams)),
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
    )


def _compute_posteriors(
    texts: list[str],
    alphabet: np.ndarray,
    log_priors: np.ndarray,
    log_probabilities: np.ndarray,
) -> np.ndarray:
    log_likelihoods = np.zeros((len(texts), len(log_probabilities)))
    for rows, starts, buckets in _iter_ngram_buckets(
        texts, alphabet, log_probabilities.shape[1].bit_length() - 1
    ):
        for language_index, weights in enumerate(log_probabilities):
            log_likelihoods[rows, language_index] += np.add.reduceat(
                weights.take(buckets).sum(axis=0), starts, dtype=np.float64
            )
    # All n-gram orders cover the same characters, so average their log-likelihoods instead of summing them.
    logits = log_priors + log_likelihoods / _MAX_NGRAM_ORDER
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior probability `score` to every row, based only on its full `text`.

    Texts that are null, empty or have no letters get "und" with score 0. Ties are broken by language
    sort order. Long texts are scored in windows, and no shuffle is needed.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (_build_alphabet(), model.log_priors, model.log_probabilities)
    )
    labels = [*model.languages, UNDETERMINED]

    @F.arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        label_indices = np.zeros(len(column), np.int64)
        scores = np.zeros(len(column))
        for offset, text_slice in iter_text_slices(column, _SLICE_BYTES):
            texts, rows = text_slice.to_pylist(), slice(
                offset, offset + len(text_slice)
            )
            posteriors = _compute_posteriors(texts, *broadcast_model.value)
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            label_indices[rows] = np.where(
                has_letter, posteriors.argmax(axis=1), len(labels) - 1
            )
            scores[rows] = np.where(has_letter, posteriors.max(axis=1), 0)
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(label_indices), pa.array(scores)],
            ["lang_pred", "score"],
        )

    # Wrap the UDF in a generator expression so it runs once, even if its output is both filtered on and selected.
    return docs.drop("lang_pred", "score").select(
        "*", F.inline(F.array(predict("text")))
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose language score is at least `min_score`, filling a null `lang` with the prediction.

    Texts with no letters are always dropped. If the model has no languages, all other texts are kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_docs = identify_language(
        docs.select("text", F.struct("*").alias("row")), model
    )
    filtered_docs = scored_docs.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return filtered_docs.withColumn(
        "row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    ).select("row.*")
