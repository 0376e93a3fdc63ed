"""Quality rules: plain limits on repetition and length, then a trained verdict.

A logistic regression over hashed word and character n-grams is trained on labelled documents.
Its scores are turned into probabilities on labelled rows that it wasn't trained on, and texts
under a fixed probability are rejected. Every text is measured whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shopflow.llm.logistic import fit_logistic, sigmoid, standard
from shopflow.llm.quality_features import HASHED, hashed_scores, hashed_shares, repeated_words
from shopflow.llm.quality_sample import TRAINING_ROWS, labelled_features
from shopflow.llm.textbytes import SpanCodes, Texts, find_words, grouped_order, text_function

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Texts less likely than this to be good are rejected.
KEEP_PROBABILITY = 0.5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class QualityModel:
    """Probability of good quality: ``sigmoid(slope * score + offset)`` with the score linear in the n-gram shares."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Trained on four fifths of the labelled sample and calibrated on the rest.

    Without labelled rows, or with one label only, every text gets that label's side: the model
    then says 0.5 at least, and nothing is rejected by it.
    """
    features, good = labelled_features(docs, labels, hashed_shares, rows)
    if len(set(good)) < 2:
        return QualityModel(np.zeros(HASHED), 0.0, 0.0, 0.0)
    held_out = np.arange(len(good)) % 5 == 0
    if len(set(good[held_out])) < 2:
        held_out[:] = False
    mean, spread = standard(features[~held_out])
    columns = np.column_stack([(features - mean) / spread, np.ones(len(features))])
    weights = fit_logistic(columns[~held_out], good[~held_out], penalty=1e-3)
    scores = columns @ weights
    tested = held_out if held_out.any() else ~held_out
    slope, offset = fit_logistic(np.column_stack([scores[tested], np.ones(tested.sum())]), good[tested], penalty=1e-3)
    return QualityModel(weights[:-1] / spread, float(weights[-1] - (mean / spread) @ weights[:-1]), float(slope), float(offset))


def _measure(texts: Texts, model: QualityModel, keep: float) -> dict[str, np.ndarray]:
    data, n = texts.data, len(texts)
    words = find_words(texts)
    spans = SpanCodes(data)
    codes = spans.of(words.start, words.end)
    count = np.bincount(words.text, minlength=n)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])

    breaks = np.flatnonzero(data == 10)
    start = np.union1d(texts.borders[:-1], breaks + 1)
    start = start[start < len(data)]
    end = np.append(breaks, len(data))[np.searchsorted(breaks, start)]
    end = np.minimum(end, texts.borders[texts.owner(start) + 1])
    lines = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[lines], end[lines]
    owner = texts.owner(start)
    order, new = grouped_order(owner, spans.of(start, end))

    repeated = np.bincount(words.text, weights=repeated_words(texts, words, codes), minlength=n).astype(np.int64)
    failed = (count < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * count)
    good = sigmoid(model.slope * (hashed_scores(texts, words, codes, model.weights) + model.bias) + model.offset)
    return {
        "n_words": count,
        "word_chars": np.bincount(words.text, weights=points[words.end] - points[words.start], minlength=n).astype(np.int64),
        "n_symbols": texts.totals(_SYMBOL[data]),
        "n_dup_lines": np.bincount(owner[order[~new]], minlength=n),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "good_probability": good,
        "kept": ~failed & (good >= keep),
    }


def apply_quality_rules(docs: DataFrame, model: QualityModel, keep: float = KEEP_PROBABILITY) -> DataFrame:
    """Adds the counts, ``base_failed``, ``good_probability`` and ``kept`` to every document.

    Words are runs of characters other than white space. A text fails the base rules with fewer
    than 50 words or with more than half of them in three-word windows that it repeats; NULL and
    empty texts have no words and so fail. Columns of ``docs`` with one of these names are
    replaced; all other columns and all rows stay.
    """
    schema = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, good_probability double, kept boolean"
    measured = text_function(lambda texts: _measure(texts, model, keep), schema)
    names = [field.split(" ")[0] for field in schema.split(", ")]
    others = [name for name in docs.columns if name.lower() not in names]
    return docs.select(*(docs[name] for name in others), measured("text").alias("_measured")).select(*others, "_measured.*")
