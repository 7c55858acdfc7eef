"""Toxicity by weak supervision: many weak voters, a generative label model, a linear classifier.

1. Voters. Terms (whole words and word beginnings) that mark toxic texts are
   found in a bounded sample of labelled rows and dealt into several lexicons;
   each lexicon votes when a text holds one of its terms. Pattern voters look at
   shouting and runs of exclamation marks.
2. Label model. Every text of the corpus is voted on, and the counts of the vote
   patterns (at most 2 to the number of voters) are fitted by expectation
   maximisation: each voter's accuracy in either class, and the correlations
   between voters, which lower the weight of voters that repeat each other.
3. Classifier. A logistic regression over all telling terms learns from the label
   model's posterior labels of the sample; it scores every text. Long texts hold
   rare words by chance, so their scores are tempered by their number of words.

Defined results: NULL and empty texts hold no term and get the score of a text
without terms; texts are read whole; repeated rows get equal scores; an empty
corpus gives no rows. Without labelled toxic rows no term can be learnt and every
score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDGE_MARKS = ".,;:!?\"'()[]{}|*%#&$<>"
PREFIX_LENGTHS = (4, 5, 6)
EXCLAMATION_RUN = re.compile(r"!!")
SHORT_TEXT = 100  # distinct words
N_PATTERNS = 2  # voters that look at patterns; they come after the lexicons


def text_tokens(text: str | None) -> set[str]:
    """The distinct lower-case words of a text without marks at their ends."""
    return {w.strip(EDGE_MARKS) for w in set((text or "").lower().split())} - {""}


def word_terms(word: str) -> list[str]:
    """What a word can be recognised by: itself, marked with ``=``, and its beginnings."""
    return ["=" + word, *(word[:n] for n in PREFIX_LENGTHS if len(word) > n)]


def pattern_votes(text: str | None) -> int:
    """Bit 0: half of the distinct words are in capitals. Bit 1: exclamation runs are frequent."""
    words = set((text or "").split())
    if not words:
        return 0
    shouted = sum(1 for w in words if len(w) > 1 and w.isupper())
    runs = len(EXCLAMATION_RUN.findall(text or ""))
    return int(2 * shouted > len(words)) | int(5 * runs > len(words)) << 1


class _Memo(dict):
    """Remembers what a function gives for a word; forgets everything when it grows too large."""

    def __init__(self, of: Callable, limit: int = 100_000):
        super().__init__()
        self._of, self._limit = of, limit

    def __missing__(self, word):
        if len(self) >= self._limit:
            self.clear()
        value = self[word] = self._of(word)
        return value


@dataclass(frozen=True)
class LabelModel:
    """Voter accuracies (chance of a vote in toxic and clean texts), weights and the prior."""

    prior: float
    hit: np.ndarray
    false_alarm: np.ndarray
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Chance of being toxic for each row of a 0/1 vote matrix.

        A voter accuses or abstains. Abstaining is no evidence, as most voters know one
        language only; a text that no lexicon accuses is clean, whatever its patterns.
        """
        logit = np.log(self.prior / (1 - self.prior)) + votes @ (self.weight * np.log(self.hit / self.false_alarm))
        return np.where(votes[:, :-N_PATTERNS].any(axis=1), 1 / (1 + np.exp(-np.clip(logit, -40, 40))), 1e-6)


def _class_correlations(votes: np.ndarray, mass: np.ndarray) -> np.ndarray:
    mean = mass @ votes / mass.sum()
    centred = votes - mean
    cov = (centred * mass[:, None]).T @ centred / mass.sum()
    sd = np.sqrt(np.maximum(np.diag(cov), 1e-9))
    return cov / np.outer(sd, sd)


def fit_label_model(patterns: Iterable[int], counts: Iterable[int], n_voters: int, steps: int = 60) -> LabelModel:
    """Fit voter accuracies and correlations to the counts of vote patterns, without labels."""
    bits = np.array(list(patterns), dtype=np.int64)
    mass = np.array(list(counts), dtype=float)
    votes = (bits[:, None] >> np.arange(n_voters) & 1).astype(float)
    toxic = np.where(votes[:, :-N_PATTERNS].any(axis=1), 0.9, 0.01)
    weight = np.ones(n_voters)
    for _ in range(steps):
        t, c = mass * toxic, mass * (1 - toxic)
        model = LabelModel(
            prior=float(np.clip(t.sum() / mass.sum(), 1e-4, 0.9)),
            hit=np.clip((t @ votes + 1) / (t.sum() + 2), 1e-5, 1 - 1e-5),
            false_alarm=np.clip((c @ votes + 0.1) / (c.sum() + 1), 1e-5, 1 - 1e-5),
            weight=weight,
        )
        together = np.maximum(_class_correlations(votes, t + 1e-9), 0) * model.prior
        together += np.maximum(_class_correlations(votes, c + 1e-9), 0) * (1 - model.prior)
        np.fill_diagonal(together, 0)
        weight = 1 / (1 + together.sum(axis=1))
        toxic = model.posterior(votes)
    return model


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over terms; ``score`` gives its chance that a text is toxic."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)
    length_weight: float = 2.0

    def temper(self, n_words: int) -> float:
        """What a text's number of distinct words takes off its evidence; nothing up to ``SHORT_TEXT``."""
        return self.length_weight * math.log(max(1, n_words / SHORT_TEXT))

    def score(self, text: Column) -> Column:
        """Score a text column, as an expression that keeps the rows' other columns."""
        weights, bias, temper = self.weights, self.bias, self.temper

        @F.arrow_udf("double")
        def chance(texts: pa.Array) -> pa.Array:
            memo = _Memo(lambda w: sum(weights.get(t, 0.0) for t in word_terms(w)))
            found = (text_tokens(x.as_py()) for x in texts)
            logits = np.array([bias + sum(memo[w] for w in words) - temper(len(words)) for words in found])
            return pa.array(1 / (1 + np.exp(-np.clip(logits, -700, 700))), pa.float64())

        return chance(text)


def _surprise(k: float, n: float, share: float) -> float:
    """Twice the log-likelihood ratio of k hits among n against the share expected."""
    terms = ((k, n * share), (n - k, n * (1 - share)))
    return 2 * sum(seen * np.log(seen / due) for seen, due in terms if seen)


class LabelledWords:
    """The distinct words of labelled texts, kept in Arrow; Python sets are made one text at a time."""

    def __init__(self, labels: Iterable[bool], words: pa.ChunkedArray):
        self.labels = [bool(x) for x in labels]
        self._words = words

    def terms(self, of: bool | None = None) -> Iterator[set[str]]:
        """The terms of each text, or of those with one label."""
        for label, words in zip(self.labels, self._words, strict=True):
            if of is None or label == of:
                yield {t for w in words.as_py() for t in word_terms(w)}


def find_terms(sample: LabelledWords, odds: float, word_odds: float, evidence: float, spread: float) -> tuple[list[str], list[str]]:
    """(lexicon terms, all telling terms) of a labelled sample, the most telling first.

    A term is telling if three toxic texts and a share ``spread`` of them hold it, and its split
    between toxic and clean texts is more surprising than ``evidence``; both keep chance finds
    among very many terms out. Lexicon terms are besides at least ``odds`` times as frequent
    in toxic texts, or ``word_odds`` times for whole words, which are rarer than their beginnings.
    """
    n_toxic = sum(sample.labels)
    n_clean = len(sample.labels) - n_toxic
    if not n_toxic or not n_clean:
        return [], []
    toxic, clean = Counter(), Counter()
    for terms in sample.terms(True):
        toxic.update(terms)
    toxic = Counter({t: n for t, n in toxic.items() if n >= max(3, spread * n_toxic)})
    for terms in sample.terms(False):
        clean.update(terms & toxic.keys())
    share = n_toxic / len(sample.labels)
    score = {t: _surprise(toxic[t], toxic[t] + clean[t], share) for t in toxic}
    telling = sorted((t for t in score if score[t] >= evidence), key=lambda t: (-score[t], t))
    least = {t: word_odds if t.startswith("=") else odds for t in telling}
    return [t for t in telling if toxic[t] / n_toxic > least[t] * (clean[t] + 0.5) / n_clean], telling


def deal_lexicons(terms: list[str], n_lexicons: int) -> dict[str, int]:
    """Term to lexicon: terms with the same beginning share one, so that voters repeat each other less."""
    stems: dict[str, int] = {}
    return {t: stems.setdefault(t.lstrip("=")[:4], len(stems) % n_lexicons) for t in terms}


def vote_patterns(lexicon: dict[str, int], n_lexicons: int) -> Callable[[Column], Column]:
    """Text column to a bit mask of the voters that call it toxic."""

    @F.arrow_udf("int")
    def votes(texts: pa.Array) -> pa.Array:
        memo = _Memo(lambda w: sum({1 << lexicon[t] for t in word_terms(w) if t in lexicon}))
        out = []
        for item in texts:
            text, bits = item.as_py(), 0
            for w in text_tokens(text):
                bits |= memo[w]
            out.append(bits | pattern_votes(text) << n_lexicons)
        return pa.array(out, pa.int32())

    return votes


def _logistic_fit(rows: np.ndarray, terms: np.ndarray, n_terms: int, y: np.ndarray, ridge: float, steps: int = 15) -> np.ndarray:
    """A ridge logistic regression on soft labels by Newton steps; the last weight is the bias.

    ``rows`` and ``terms`` say which text holds which term. The equations of a step are solved by
    conjugate gradients, which only need such pairs, however many terms there are.
    """

    def forward(w: np.ndarray) -> np.ndarray:
        return np.bincount(rows, w[terms], len(y)) + w[-1]

    def back(r: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(terms, r[rows], n_terms), r.sum())

    penalty = np.append(np.full(n_terms, ridge), 1e-3)
    w = np.zeros(n_terms + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(forward(w), -30, 30)))
        curvature = p * (1 - p) + 1e-6
        scale = back(curvature) + penalty
        left = -(back(p - y) + penalty * w)
        step, way, size = np.zeros_like(w), left / scale, left @ (left / scale)
        goal = 1e-16 * size
        for _ in range(4 * len(w)):
            if size <= goal:
                break
            image = back(curvature * forward(way)) + penalty * way
            length = size / (way @ image)
            step, left = step + length * way, left - length * image
            size, last = left @ (left / scale), size
            way = left / scale + size / last * way
        w = w + step
    return w


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_toxic: int = 3000,
    max_clean: int = 6000,
    n_lexicons: int = 8,
    odds: float = 100.0,
    word_odds: float = 40.0,
    evidence: float = 12.0,
    spread: float = 0.01,
    ridge: float = 0.5,
) -> ToxicityModel:
    """Learn the classifier from the corpus and at most ``max_toxic`` and ``max_clean`` labelled rows.

    ``labels`` holds only rows that may be learnt from. The rows taken are those
    with the smallest hash of their id, so the choice is the same on every run.
    The vote statistics cover all of ``docs``.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("is_toxic")).dropna().distinct()
    chosen = [
        known.where(F.col("is_toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(most) for toxic, most in ((True, max_toxic), (False, max_clean))
    ]

    @F.arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(text_tokens(x)) for x in texts.to_pylist()], pa.list_(pa.string()))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # At most max_toxic + max_clean ids: small enough for every executor.
    picked = texts.join(F.broadcast(chosen[0].unionAll(chosen[1])), "id")
    shape = vote_patterns({}, 0)
    marked = picked.select("is_toxic", distinct_words("text").alias("words"), shape(F.col("text")).alias("shape"))
    table = marked.distinct().toArrow()  # copies of a text would make all its words telling
    sample = LabelledWords(table["is_toxic"].to_pylist(), table["words"])
    shapes = table["shape"].to_numpy()
    lexicon_terms, telling = find_terms(sample, odds, word_odds, evidence, spread)
    if not lexicon_terms:
        return ToxicityModel(bias=-700.0)

    lexicon = deal_lexicons(lexicon_terms, n_lexicons)
    voted = vote_patterns(lexicon, n_lexicons)
    patterns = docs.select(voted(F.col(text_col)).alias("votes")).groupBy("votes").count().collect()
    n_voters = n_lexicons + N_PATTERNS
    model = fit_label_model([r["votes"] for r in patterns], [r["count"] for r in patterns], n_voters)

    column = {t: i for i, t in enumerate(telling)}
    held: list[np.ndarray] = []
    votes = np.zeros((len(shapes), n_voters))
    votes[:, n_lexicons:] = shapes[:, None] >> np.arange(N_PATTERNS) & 1
    for row, found in enumerate(sample.terms()):
        held.append(np.array([column[t] for t in found & column.keys()], np.int64))
        votes[row, [lexicon[t] for t in found & lexicon.keys()]] = 1
    rows = np.repeat(np.arange(len(held)), [len(x) for x in held])
    weights = _logistic_fit(rows, np.concatenate(held), len(telling), model.posterior(votes), ridge)
    return ToxicityModel(float(weights[-1]), {t: float(w) for t, w in zip(telling, weights, strict=False)})


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """Per row of ``docs``: its id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on)."""
    scored = docs.select(F.col(id_col), model.score(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
