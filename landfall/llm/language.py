"""Language identification with averaged hashed subword embeddings (Joulin et al., 2016).

Subwords are the 2-, 3- and 4-byte n-grams of a text's lowercased words, including word boundaries.
Their embeddings are averaged and fed to a linear softmax. The model has a fixed size and is fitted
on a bounded sample; prediction reads every byte of every text and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import raw_bytes, slice_batches, unaligned_view
from landfall.llm.frames import BroadcastObject, select_id_and_text
from landfall.llm.words import SPACE

UNDETERMINED = "und"

_BUCKET_BITS = 17
_DIMENSIONS = 16
_LEARNING_RATE = 1.0
_PIECE_BYTES = (6, 200)
_CALIBRATION_PIECES = 3000
_HOLDOUT_MODULUS = 8
_SLICE_BYTES = 32 * 1024
_LETTER = r"\p{L}"
_NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    embeddings: np.ndarray
    """One row per hash bucket. Row 0 is the all-zero padding row for positions with no subword."""
    output: np.ndarray
    sharpness: float = 1.0
    length_exponent: float = 0.0
    """Logits are scaled by ``sharpness * n_subwords ** length_exponent``."""
    min_score: float = 0.0

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities.

        Length scaling is capped at the maximum snippet length used for calibration.
        """
        length_scale = (
            np.clip(n_subwords, 1, 3 * _PIECE_BYTES[1])[:, None] ** self.length_exponent
        )
        return _softmax(logits * self.sharpness * length_scale)


def train_language_model(
    labelled: DataFrame,
    sample_documents: int = 2000,
    sample_bytes: int = 4 * 1024 * 1024,
    steps_per_language: int = 3000,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model by stochastic gradient descent on a sample of ``text`` and ``lang``.

    The sample has at most ``sample_documents`` distinct whole texts and ``sample_bytes`` bytes,
    drawn round-robin across languages. Rows with a null language or no letters are skipped. One
    eighth is held out to calibrate the scores and find the lowest threshold at which predictions
    on short snippets reach ``precision``. If there are no valid rows, the model has no languages.
    """
    sample = _draw_sample(labelled, sample_documents, sample_bytes)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        tuple(languages.tolist()),
        np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32),
        rng.normal(0, 1, (_DIMENSIONS, len(languages))).astype(np.float32),
    )
    if not sample.num_rows:
        return model
    subwords, offsets = _hash_subwords(sample["text"])

    def sample_snippets(
        rows: np.ndarray, count: int
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield (subwords, label) for random snippets, from a word to a few sentences long."""
        rows = rng.choice(rows, count)
        sizes = np.exp(rng.uniform(*np.log(_PIECE_BYTES), count)).astype(int)
        sizes = np.minimum(sizes, np.diff(offsets)[rows])
        starts = rng.integers(offsets[rows], offsets[rows + 1] - sizes, endpoint=True)
        for start, size, label in zip(starts, sizes, labels[rows], strict=True):
            snippet = subwords[:, start : start + size]
            if snippet.any():
                yield snippet[snippet > 0], label

    is_holdout = sample["turn"].to_numpy() % _HOLDOUT_MODULUS == 0
    steps = steps_per_language
    _run_sgd(
        model,
        list(sample_snippets(np.flatnonzero(~is_holdout), steps * len(languages))),
    )
    if not is_holdout.any():
        return model
    holdout_examples = list(
        sample_snippets(np.flatnonzero(is_holdout), _CALIBRATION_PIECES)
    )
    return _calibrate(model, holdout_examples, precision) if holdout_examples else model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its calibrated ``score`` and ``rejected`` for every row.

    Predictions depend only on the text, so identical texts get identical results; ties go to the
    language that sorts first. A prediction is rejected if its score is below the model's
    ``min_score``. If the text is null or has no letters, or the model has no languages, the
    prediction is ``und`` with score 0 and is rejected.
    """
    broadcast_model = BroadcastObject(docs.sparkSession, model)
    return select_id_and_text(docs).mapInArrow(
        lambda batches: _predict(batches, broadcast_model.value),
        "doc_id bigint, lang_pred string, score double, rejected boolean",
    )


def _draw_sample(labelled: DataFrame, max_documents: int, max_bytes: int) -> pa.Table:
    """Sample on hashes and sizes first, so only the selected texts are shuffled and collected."""
    valid_docs = labelled.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    valid_docs = valid_docs.withColumn("draw", F.xxhash64("text", "lang"))
    # Salt to parallelize the top-k: a language's smallest hashes are among the smallest per salt.
    salt = F.pmod("draw", F.lit(labelled.sparkSession.sparkContext.defaultParallelism))
    salted_window = Window.partitionBy("lang", "salt").orderBy("draw")
    candidates = (
        valid_docs.select("lang", "draw", F.octet_length("text").alias("size"))
        .distinct()
        .withColumn("salt", salt)
        .withColumn("place", F.row_number().over(salted_window))
        .filter(F.col("place") <= max_documents)
        .drop("salt", "place")
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("turn") <= max_documents)
        .orderBy("turn", "draw")
        .limit(max_documents)
    )
    rank_by_hash = {}
    for row in candidates.collect():
        if row["size"] <= max_bytes:
            rank_by_hash[row["draw"]], max_bytes = row["turn"], max_bytes - row["size"]
    is_sampled = F.expr(f"draw IN ({', '.join(map(str, rank_by_hash)) or 'NULL'})")
    sample = valid_docs.filter(is_sampled).distinct().toArrow().sort_by("draw")
    ranks = pa.array(map(rank_by_hash.get, sample["draw"].to_pylist()), pa.int64())
    return sample.append_column("turn", ranks)


def _hash_subwords(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets by subword length and byte position (0 if none), and the text offsets."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.fill_null("")), " ", ""
    )
    raw, offsets = raw_bytes(padded)
    data = raw.tobytes().translate(_NON_LETTERS_TO_SPACES) + b"   "
    fourgrams = unaligned_view(data, "<u4").copy()
    is_word_byte = np.frombuffer(data, np.uint8) != SPACE
    within_word = (
        is_word_byte[:-3] | is_word_byte[1:-2],
        is_word_byte[1:-2],
        is_word_byte[1:-2] & is_word_byte[2:-1],
    )
    buckets = np.empty((3, len(fourgrams)), np.uint32)
    for row, mask, valid in zip(
        buckets, (0xFFFF, 0xFFFFFF, 0xFFFFFFFF), within_word, strict=True
    ):
        np.multiply(
            (fourgrams & mask) * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS,
            valid,
            out=row,
        )
    return buckets, offsets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _run_sgd(model: LanguageModel, examples: list[tuple[np.ndarray, int]]) -> None:
    """Take one cross-entropy SGD step per example, decaying the learning rate linearly to zero."""
    for step, (subwords, label) in enumerate(examples):
        buckets, counts = np.unique(subwords, return_counts=True)
        weights = (counts / len(subwords)).astype(np.float32)
        hidden = weights @ model.embeddings[buckets]
        error = _softmax(hidden @ model.output)
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / len(examples))
        model.embeddings[buckets] -= np.outer(weights, model.output @ error)
        model.output[:] -= np.outer(hidden, error)


def _calibrate(
    model: LanguageModel, examples: list[tuple[np.ndarray, int]], precision: float
) -> LanguageModel:
    """Grid-search the logit scaling by held-out likelihood, then choose the score threshold."""
    hidden = np.stack(
        [model.embeddings[subwords].mean(axis=0) for subwords, _ in examples]
    )
    logits = hidden @ model.output
    sizes, labels = np.array([(len(subwords), label) for subwords, label in examples]).T

    def log_likelihood(candidate: LanguageModel) -> float:
        true_label_probs = candidate.probabilities(logits, sizes)[
            np.arange(len(labels)), labels
        ]
        return np.log(true_label_probs + 1e-12).sum()

    grid = product(np.geomspace(0.005, 4, 24), np.linspace(0, 1, 5))
    model = max(
        (replace(model, sharpness=a, length_exponent=b) for a, b in grid),
        key=log_likelihood,
    )
    scores = model.probabilities(logits, sizes).max(axis=1)
    order = np.argsort(-scores, kind="stable")
    n_correct = np.cumsum((logits.argmax(axis=1) == labels)[order])
    cutoffs = np.flatnonzero(n_correct >= precision * np.arange(1, len(order) + 1))
    return replace(
        model, min_score=float(scores[order[cutoffs[-1]]]) if len(cutoffs) else 1.0
    )


def _predict(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    languages = np.array([*model.languages, UNDETERMINED], object)
    # Averaging and the linear layer commute, so sum whichever table has fewer columns.
    table, output = model.embeddings, model.output
    if len(model.languages) < _DIMENSIONS:
        table, output = table @ output, np.eye(len(model.languages))
    for batch in slice_batches(batches, 64 * _SLICE_BYTES):
        pred_idx = np.full(batch.num_rows, -1)
        score = np.zeros(batch.num_rows)
        has_letter = np.asarray(
            pc.match_substring_regex(batch["text"], _LETTER).fill_null(False)
        )
        if model.languages and has_letter.any():
            parts = [
                _sum_subword_vectors(part["text"], table)
                for part in slice_batches([batch], _SLICE_BYTES)
            ]
            sums, counts = (
                np.concatenate(columns)[has_letter]
                for columns in zip(*parts, strict=True)
            )
            logits = sums / np.maximum(counts, 1)[:, None] @ output
            probabilities = model.probabilities(logits, counts)
            pred_idx[has_letter], score[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(languages[pred_idx], pa.string()),
                "score": score,
                "rejected": (pred_idx < 0) | (score < model.min_score),
            }
        )


def _sum_subword_vectors(
    texts: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sum of subword vectors from ``table`` and its subword count."""
    buckets, offsets = _hash_subwords(texts)
    vectors = sum(table.take(row, axis=0) for row in buckets)
    counts = np.add.reduceat(buckets > 0, offsets[:-1], axis=1, dtype=np.int32).sum(
        axis=0
    )
    return np.add.reduceat(vectors, offsets[:-1]), counts
