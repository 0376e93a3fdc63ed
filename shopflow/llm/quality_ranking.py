"""Quality scores learned from preferences between pairs of documents.

In the Bradley-Terry model, a document wins against another with the probability
``sigmoid(score - other score)``. Scores are linear in measures of a text's shape, so training
on the pairs is a logistic regression over differences of these measures. The cut between good
and poor is a quantile of the scores of all documents: it leaves the labelled share of poor texts
below it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.logistic import fit_logistic, standard
from shopflow.llm.quality_features import SHAPE_NAMES, shapes
from shopflow.llm.quality_sample import TRAINING_ROWS, labelled_features
from shopflow.llm.textbytes import text_function

#: Pairs drawn for every document of the rarer label.
PAIRS_EACH = 50
#: Score at the quantile that parts good from poor.
CUT_SCORE = 0.3
FOLDS = 5
#: Strengths are counted in steps of this part of their spread, within this many spreads of the mean.
STEP = 0.001
REACH = 20
#: The labelled share is only an estimate. The cut may lie this many of its standard errors beside
#: the quantile, where the strengths leave a wider gap.
STANDARD_ERRORS = 2


@dataclass(frozen=True)
class RankingModel:
    """``weights`` turn measures into a strength; ``mean`` and ``spread`` are those of the sample's strengths."""

    weights: np.ndarray
    mean: float
    spread: float
    poor_share: float
    tolerance: float


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the fifth kept for tests; false for a NULL id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def train_ranking(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, seed: int = 7) -> RankingModel:
    """Learns from a sample of labelled rows outside the held-out fifth.

    The share of poor texts is that of all labelled rows outside it. Without rows of both labels
    there are no pairs: every text then scores as good.
    """
    labels = labels.where(~held_out())
    features, good = labelled_features(docs, labels, shapes, rows)
    if len(set(good)) < 2:
        return RankingModel(np.zeros(len(SHAPE_NAMES)), 0.0, 1.0, 0.0, 0.0)
    poor_share, known = labels.where("quality IN (0, 1)").agg(F.avg(1 - F.col("quality")), F.count(F.lit(1))).first()
    tolerance = STANDARD_ERRORS * (poor_share * (1 - poor_share) / known) ** 0.5
    mean, spread = standard(features)
    scaled = (features - mean) / spread
    better, worse = scaled[good == 1], scaled[good == 0]
    rng = np.random.default_rng(seed)
    count = PAIRS_EACH * min(len(better), len(worse))
    won = better[rng.integers(0, len(better), count)] - worse[rng.integers(0, len(worse), count)]
    side = np.where(np.arange(count) % 2, 1.0, -1.0)
    weights = fit_logistic(won * side[:, None], (side > 0).astype(float), penalty=1e-3) / spread
    scores = features @ weights
    return RankingModel(weights, float(scores.mean()), float(max(scores.std(), 1e-9)), float(poor_share), tolerance)


def rate_texts(docs: DataFrame, model: RankingModel) -> DataFrame:
    """Adds ``strength`` to every document: how it would fare against others, 0 being average.

    Only the text decides it. NULL and empty texts get that of a text without words. A column of
    ``docs`` with that name is replaced.
    """

    def measure(texts):
        return {"strength": (shapes(texts) @ model.weights - model.mean) / model.spread}

    others = [docs[name] for name in docs.columns if name.lower() != "strength"]
    return docs.select(*others, text_function(measure, "strength double")("text")["strength"].alias("strength"))


def quantile_cut(rated: DataFrame, share: float, tolerance: float = 0.0) -> float:
    """The strength below which about ``share`` of all documents lie, in the widest gap within ``tolerance``.

    Strengths are counted in steps, so that their number is bounded and reruns agree.
    """
    steps = F.round(F.greatest(F.least("strength", F.lit(REACH)), F.lit(-REACH)) / STEP).cast("long")
    counts = rated.groupBy(steps.alias("step")).agg(F.count(F.lit(1)).alias("documents"))
    rising = Window.orderBy("step")
    below = F.sum("documents").over(rising) / F.sum("documents").over(Window.partitionBy())
    borders = counts.select("step", F.lead("step").over(rising).alias("next"), F.abs(below - share).alias("off")).where("next IS NOT NULL")
    near = F.col("off") <= tolerance
    best = borders.orderBy(F.desc(near), F.when(near, F.col("step") - F.col("next")), "off", "step").first()
    return (best["step"] + best["next"]) / 2 * STEP if best else -REACH


def judge_strengths(rated: DataFrame, model: RankingModel, cut_score: float = CUT_SCORE) -> DataFrame:
    """Turns ``strength`` into ``held_out``, ``score`` (0 to 1) and ``predicted`` (1: good).

    Documents at the cut score ``cut_score``. Equal texts get equal scores, and where all are
    equally strong, all are good. Columns of ``rated`` with one of these names are replaced.
    """
    cut = quantile_cut(rated, model.poor_share, model.tolerance) if model.poor_share else -REACH
    shift = float(np.log(cut_score / (1 - cut_score)))
    score = 1 / (1 + F.exp(-(4 * (F.col("strength") - cut) + shift)))
    others = [name for name in rated.columns if name.lower() not in ("held_out", "score", "predicted", "strength")]
    scored = rated.select(*(rated[name] for name in others), score.alias("score"))
    return scored.select(*others, held_out().alias("held_out"), "score", (F.col("score") >= cut_score).cast("int").alias("predicted"))


def score_quality(docs: DataFrame, model: RankingModel, cut_score: float = CUT_SCORE) -> DataFrame:
    """``judge_strengths`` for documents with their texts, which are read twice: for the cut and for the scores."""
    return judge_strengths(rate_texts(docs, model), model, cut_score)
