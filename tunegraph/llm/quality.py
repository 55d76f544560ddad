"""Text quality by Bradley-Terry ranking: documents win or lose against each other.

A pair of a good and a bad document is a comparison that the good one won. The chance of that
is the logistic function of the difference of two scores, and a score is linear in features of
the text. Fitting such pairs learns an order, whatever the share of good documents is. The cut
between keeping and rejecting is then the score quantile at the share of bad labels.

Features come from the whole text alone: how often each byte occurs, and how much words, word
pairs and lines repeat. All labelled documents are learned from. They are dealt into groups, and in
each group every good document is compared with every bad one; each step of the fit adds up what the
groups say about the weights. Scoring is one pass over the documents without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.operators.ranking import global_rank
from tunegraph.session import written

#: Score at which a document is kept; the quantile cut is mapped onto it.
KEEP_AT = 0.3
_PIECE = 1 << 20
_WIDTH = 256 + 9
#: Documents of the commoner label in a group; a quarter as many of the other one, if there are, is the least.
GROUP = 2000


def features(text: str | None) -> np.ndarray:
    """Feature vector of one text; an empty or null text has all zeros but the first."""
    out = np.zeros(_WIDTH)
    raw = (text or "").encode("utf-8", "replace")
    out[256] = 1.0 if not raw else 0.0
    words = raw.split()
    if not words:
        return out
    counts = sum(np.bincount(np.frombuffer(raw[i:i + _PIECE], np.uint8), minlength=256)
                 for i in range(0, len(raw), _PIECE))
    out[:256] = np.sqrt(counts / len(raw))
    n, lines = len(words), raw.split(b"\n")
    same = sum(map(bytes.__eq__, words, words[1:]))
    out[257] = np.log1p(n) / 10
    out[258] = len(set(words)) / n
    out[259] = same / n
    out[260] = len(set(zip(words, words[1:]))) / max(1, n - 1)
    out[261] = len(set(lines)) / len(lines)
    out[262] = min(4.0, len(raw) / n / 10)
    out[263] = counts[65:91].sum() / max(1, counts[97:123].sum() + counts[65:91].sum())
    out[264] = np.log1p(len(raw) / len(lines)) / 10
    return out


@dataclass(frozen=True)
class Ranking:
    """A fitted scorer: ``weights`` over the features, ``cut`` the least score that is kept."""

    weights: np.ndarray
    cut: float
    scale: float

    def scores(self, texts: pa.Array) -> pa.Array:
        raw = np.fromiter((features(t.as_py()) @ self.weights for t in texts), float, len(texts))
        logit = np.clip(self.scale * (raw - self.cut), -30, 30) + np.log(KEEP_AT / (1 - KEEP_AT))
        return pa.array(np.where(raw >= self.cut, np.maximum(1 / (1 + np.exp(-logit)), KEEP_AT),
                                 np.minimum(1 / (1 + np.exp(-logit)), np.nextafter(KEEP_AT, 0))))


def _groups(known: DataFrame, counts: dict[bool, int], group: int) -> DataFrame:
    """good, bad: the features of each group's documents. Those of the rarer label may be in several groups."""
    rare = counts[True] < counts[False]
    groups = math.ceil(counts[not rare] / group)
    copies = min(groups, math.ceil(group / 4 * groups / counts[rare]))
    own = F.pmod(F.xxhash64("id"), F.lit(groups))
    some = F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda i: (own + i) % groups)

    def packed(rows: pa.Table) -> pa.Table:
        x, good = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, _WIDTH), rows["good"].to_numpy()
        return pa.table({"good": [x[good].tobytes()], "bad": [x[~good].tobytes()]})

    dealt = known.select("good", "x", F.explode(F.when(F.col("good") == rare, some).otherwise(F.array(own))).alias("group"))
    return written(dealt.groupBy("group").applyInArrow(packed, "good binary, bad binary"), "comparisons")


def fit_pairs(groups: DataFrame, ridge: float = 1e-3, steps: int = 12) -> np.ndarray:
    """Bradley-Terry weights by Newton steps on the logistic loss of all pairs of a good and a bad document in a group."""
    w = np.zeros(_WIDTH)

    def compared(rows: Iterator) -> Iterator[np.ndarray]:
        total = np.zeros(1 + _WIDTH + _WIDTH ** 2)
        for row in rows:
            good, bad = (np.frombuffer(x, np.float32).reshape(-1, _WIDTH).astype(float) for x in (row.good, row.bad))
            lost = 1 / (1 + np.exp(np.clip((good @ w)[:, None] - (bad @ w)[None, :], -30, 30)))
            unsure = lost * (1 - lost)
            both = good.T @ (unsure @ bad)
            curve = (good.T * unsure.sum(axis=1)) @ good + (bad.T * unsure.sum(axis=0)) @ bad - both - both.T
            total += np.concatenate([[lost.size], good.T @ lost.sum(axis=1) - bad.T @ lost.sum(axis=0), curve.ravel()])
        yield total

    for _ in range(steps):
        total = groups.rdd.mapPartitions(compared).treeReduce(np.add)
        slope, curve = total[1:1 + _WIDTH] / total[0], total[1 + _WIDTH:].reshape(_WIDTH, _WIDTH) / total[0]
        w = w + np.linalg.solve(curve + ridge * np.eye(_WIDTH), slope - ridge * w)
    return w


def fit_ranking(docs: DataFrame, labels: DataFrame, good: Column, id_col: str = "doc_id", text_col: str = "text",
                group: int = GROUP) -> Ranking | None:
    """Learn from all ``labels``; ``good`` is true, false or null (not labelled) over its rows.

    None is returned where one kind of label is missing.
    """
    @F.arrow_udf("array<float>")
    def featured(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()).astype(np.float32) for t in texts], pa.list_(pa.float32()))

    marked = labels.select(F.col(id_col).alias("id"), good.alias("good")).dropna()
    # features are a fraction of the texts, which needn't be moved to their labels
    known = written(docs.select(F.col(id_col).alias("id"), featured(text_col).alias("x")).join(marked, "id")
                    .select("id", "good", "x"), "labelled-features")
    counts = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    if len(counts) < 2:
        return None
    weights = fit_pairs(_groups(known, counts, group))

    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        return pa.array(x.flatten().to_numpy().reshape(-1, _WIDTH) @ weights)

    # the cut is between the scores where the share of bad labels ends
    ranked = global_rank(known.select("id", score("x").alias("score")), [F.col("score"), F.col("id")])
    around = ranked.filter(F.col("rank").isin(counts[False], counts[False] + 1)).agg(F.avg("score")).first()[0]
    return Ranking(weights, float(around), 1.0)


def quality_score(ranking: Ranking | None, text: Column) -> Column:
    """Score from 0 to 1 of each text; without a ranking every text scores 0.5 (kept).

    Null texts score as empty ones.
    """
    if ranking is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return ranking.scores(texts)

    return score(text)
