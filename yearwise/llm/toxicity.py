"""Toxicity scores from weak supervision.

Many weak voters look at each text: a lexicon of insults, patterns such as
masked swear words, and word beginnings that labelled documents tie to toxic
text, which also cover inflected and compound forms in any language.  A
generative label model estimates how often each voter fires on toxic and on
clean text and how far voters repeat one another, and turns their votes into
posterior labels.  A linear classifier learns from those and scores every text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearwise.llm.labelled import held_out, labelled_sample

SAMPLE_ROWS = 20_000
CUES = 600
#: Cues that a task counts before it passes the counts on and starts anew.
HELD_CUES = 1 << 15
VOTER_ODDS = 3.0
THRESHOLD = 0.3
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "pathetic",
           "worthless", "disgusting", "dumb", "filthy", "vermin", "coward")
PATTERNS = (r"\b[a-z]{1,2}\*{2,}[a-z]*", r"\b(?:kill|hurt|hate) (?:you|them)\b", r"\bshut up\b",
            r"\byou (?:are|r) (?:an? )?(?:idiot|loser|moron)\b", r"!{3,}")
_PATTERN = re.compile("|".join(f"(?P<p{i}>{p})" for i, p in enumerate(PATTERNS)))
#: Every match of a pattern holds one of these.
_HINTS = ("**", "!!!", "shut up", "kill ", "hurt ", "hate ", "idiot", "loser", "moron")
_WORD = re.compile(r"\w+")
_LENGTHS = (4, 5, 6)


def word_cues(word: str) -> list[str]:
    """Beginnings of a lower-case word, and the word itself if it is an insult."""
    cues = [word[:n] for n in _LENGTHS if len(word) >= n]
    return [*cues, f"={word}"] if word in INSULTS else cues


def pattern_cues(text: str) -> set[str]:
    """Names of the patterns that a lower-case text matches."""
    if not any(hint in text for hint in _HINTS):
        return set()
    return {f"#{m.lastgroup}" for m in _PATTERN.finditer(text)}


def text_cues(text: str | None) -> set[str]:
    """Beginnings of the words of a text, whole insults and the patterns it matches."""
    text = (text or "").lower()
    return pattern_cues(text).union(*map(word_cues, set(_WORD.findall(text))))


def _count_cues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Numbers of clean and toxic texts with each cue, to be summed: some cues have several rows."""
    counts = (Counter(), Counter())

    def counted() -> pd.DataFrame:
        cues = list(counts[0] | counts[1])
        return pd.DataFrame({"cue": cues, "clean": [counts[0][c] for c in cues],
                             "toxic": [counts[1][c] for c in cues]})

    for batch in batches:
        for text, target in zip(batch["text"], batch["target"], strict=True):
            counts[int(target > 0)].update(text_cues(text))
            if len(counts[0]) + len(counts[1]) >= HELD_CUES:
                yield counted()
                counts = (Counter(), Counter())
    if counts[0] or counts[1]:
        yield counted()


def _look_up(names: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A task that gives the places in ``names`` of each text's cues."""
    def places(text: str | None) -> list[int]:
        cues = text_cues(text)
        return [i for i, name in enumerate(names) if name in cues]

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                # One text at a time: the cues of a whole batch take many times its size.
                yield pd.DataFrame({"found": [places(text) for text in batch["text"]]})
    return look_up


@dataclass(frozen=True)
class ToxicityModel:
    """Cue weights of the linear classifier."""

    weights: dict[str, float]
    bias: float

    def scorer(self) -> Callable[[str | None], float]:
        """The score of a text as a function that remembers what frequent words weigh."""
        @lru_cache(maxsize=1 << 14)
        def known(word: str) -> tuple[str, ...]:
            return tuple(cue for cue in word_cues(word) if cue in self.weights)

        def score(text: str | None) -> float:
            text = (text or "").lower()
            cues = pattern_cues(text) & self.weights.keys()
            cues.update(chain.from_iterable(map(known, set(_WORD.findall(text)))))
            total = self.bias + math.fsum(self.weights[cue] for cue in cues)
            return 1 / (1 + math.exp(-min(max(total, -30.0), 30.0)))

        return score


def posterior_labels(votes: np.ndarray, clean: np.ndarray, toxic: np.ndarray, prior: float,
                     steps: int = 10) -> np.ndarray:
    """Probability of toxic text for each row of votes (fires or abstains).

    Expectation maximisation over the firing rates of each voter in both
    classes, half of which stays with the labelled rates ``clean`` and ``toxic``.  Voters that fire
    together beyond what the class explains share their say: a voter counts by
    one over its summed strong correlations.  A voter that does not fire
    abstains, since few insults of one language occur in another; only the
    silence of all of them speaks for clean text.
    """
    silent = ~votes.any(axis=1)
    post = 1 / (1 + np.exp(-np.clip(votes @ np.log(toxic / clean) - 1, -30, 30)))
    for _ in range(steps):
        rates = [(w @ votes / (w.sum() + 1) + g) / 2 for w, g in ((1 - post, clean), (post, toxic))]
        rates = [np.clip(r, 1e-5, 1 - 1e-5) for r in rates]
        rest = votes - np.outer(1 - post, rates[0]) - np.outer(post, rates[1])
        spread = rest.T @ rest
        size = np.sqrt(np.diag(spread)) + 1e-6
        alike = spread / np.outer(size, size)
        share = 1 / np.where(alike > 0.5, alike, 0).sum(axis=0).clip(1)
        silence = [(w[silent].sum() + 0.1) / (w.sum() + 1) for w in (1 - post, post)]
        logit = np.log(prior / (1 - prior)) + np.where(
            silent, np.log(silence[1] / silence[0]), votes @ (np.log(rates[1] / rates[0]) * share))
        post = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return post


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 0.1,
               steps: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + ridge * w
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS, cues: int = CUES) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents outside the held-out quarter.

    Without labelled toxic documents only the insult lexicon votes.
    """
    sample = labelled_sample(docs, labels, label, sample_rows)
    counts = sample.mapInPandas(_count_cues, "cue string, clean long, toxic long").groupBy("cue").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = sample.groupBy().agg(F.count("*"), F.coalesce(F.sum((F.col("target") > 0).cast("int")), F.lit(0))).first()
    rows, toxic = int(totals[0]), int(totals[1])
    if not toxic or toxic == rows:
        return ToxicityModel({f"={w}": 4.0 for w in INSULTS}, -3.0)
    odds = F.log((F.col("toxic") + 0.1) / (toxic + 1)) - F.log((F.col("clean") + 0.1) / (rows - toxic + 1))
    evidence = F.abs(odds) * F.sqrt(F.col("toxic") + F.col("clean"))
    known = counts.where(F.col("toxic") + F.col("clean") >= 2).withColumn("odds", odds).orderBy(
        F.desc(evidence), "cue").limit(cues).collect()
    # A longer beginning adds nothing where a shorter one says the same.
    strong = {r["cue"] for r in known if r["odds"] > VOTER_ODDS}
    known = [r for r in known if not any(r["cue"][:n] in strong for n in _LENGTHS if n < len(r["cue"]))]
    names = [r["cue"] for r in known]

    found = sample.mapInPandas(_look_up(names), "found array<int>").collect()
    features = np.zeros((len(found), len(names)), dtype=np.float32)
    for i, row in enumerate(found):
        features[i, row["found"]] = 1
    voters = [i for i, r in enumerate(known) if r["odds"] > VOTER_ODDS or r["cue"][0] in "=#"]
    if not voters:
        return ToxicityModel({f"={w}": 4.0 for w in INSULTS}, -3.0)
    post = posterior_labels(
        features[:, voters], np.array([(known[i]["clean"] + 0.1) / (rows - toxic + 1) for i in voters]),
        np.array([(known[i]["toxic"] + 0.1) / (toxic + 1) for i in voters]), toxic / rows)
    weights, bias = fit_linear(features, post)
    return ToxicityModel(dict(zip(names, weights.tolist(), strict=True)), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, held_out, score, predicted`` and the columns in ``keep`` for every row.

    Scores read whole texts and nothing else.  A null or empty text gets the
    score of a text without cues; repeated rows and null ids are scored alike.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score_text = model.scorer()
        for texts in batches:
            yield pd.Series([score_text(t) for t in texts], dtype="float64")

    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"), *keep)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
