"""Toxicity by compression distance.

A dictionary lets zstandard write strings that it holds in a few bytes.  Two
dictionaries are trained, one on ordinary and one on toxic texts.  A window of
text that the toxic dictionary shortens more holds toxic wording.  How many
windows reach which difference is calibrated to a probability on texts that the
dictionaries have not seen.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

WINDOW = 120     # bytes compressed at once
OVERLAP = 12     # bytes that the next window repeats, so that no word is only seen cut
GRAM = 5         # bytes of the strings that tell the classes apart
LEVELS = (1, 2, 3, 4, 6, 8, 12)  # differences in bytes whose frequency is measured


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def normal_form(text: str | None) -> bytes:
    return " ".join((text or "").lower().split()).encode()


def grams(text: bytes) -> set[bytes]:
    """Strings of ``GRAM`` bytes that lie in one word, its neighbouring blanks included."""
    padded = b" " + text + b" "
    found = {padded[i:i + GRAM] for i in range(len(padded) - GRAM + 1)}
    return {gram for gram in found if b" " not in gram[1:-1]}


def train_dictionaries(ordinary: list[bytes], toxic: list[bytes], n_words: int = 4000,
                       least_share: float = 0.005, ratio: float = 60) -> tuple[bytes, bytes]:
    """Contents of the two dictionaries.

    Both end with the words of most ordinary texts, most frequent last, where
    matches are cheapest.  So ordinary wording costs the same under either.  The
    toxic one also holds the strings that at least ``least_share`` of the toxic
    texts have, and ``ratio`` times more often than ordinary ones.
    """
    words: Counter[bytes] = Counter()
    common: Counter[bytes] = Counter()
    typical: Counter[bytes] = Counter()
    for text in ordinary:
        words.update(set(text.split()))
        common.update(grams(text))
    for text in toxic:
        typical.update(grams(text))
    least = max(2.0, least_share * len(toxic))
    share = len(toxic) / max(1, len(ordinary)) * ratio
    chosen = sorted((n, gram) for gram, n in typical.items()
                    if n >= least and n > share * common[gram])
    base = b" ".join(word for word, _ in reversed(sorted(
        words.items(), key=lambda item: (-item[1], item[0]))[:n_words]))
    return b"\n" + base, b"\n".join(gram for _, gram in chosen) + b"\n" + base


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Matches start at ``GRAM`` bytes, so shorter chance matches do not count."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=17, search_log=4, min_match=GRAM, target_length=16,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False)
    trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=parameters)


class Comparer:
    """Measures texts with a pair of dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = compressor(ordinary), compressor(toxic)

    def features(self, text: bytes) -> list[float]:
        """For each level, the logarithm of how many windows reach it, and of their share."""
        gains = [len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
                 for window in (text[i:i + WINDOW + OVERLAP] for i in range(0, max(1, len(text)), WINDOW))]
        reached = [sum(gain >= level for gain in gains) for level in LEVELS]
        return ([1.0] + [math.log1p(n) for n in reached]
                + [math.log1p(20 * n / len(gains)) for n in reached])


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.5) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = np.full(features.shape[1], penalty)
    ridge[0] = 1e-3
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (chance - labels) + ridge * weights
        curve = (features.T * (chance * (1 - chance))) @ features + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(examples: Iterable[tuple[str | None, int]]) -> ToxicityModel:
    """Fit on ``(text, toxic)`` pairs: dictionaries on two thirds of them, weights on the rest."""
    texts: dict[tuple[bool, bool], list[bytes]] = {(a, b): [] for a in (True, False) for b in (True, False)}
    seen = Counter()
    for text, toxic in examples:
        seen[bool(toxic)] += 1
        texts[bool(toxic), seen[bool(toxic)] % 3 == 0].append(normal_form(text))
    ordinary, toxic_part = train_dictionaries(texts[False, False], texts[True, False])
    comparer = Comparer(ordinary, toxic_part)
    rest = [(comparer.features(text), label) for label in (True, False) for text in texts[label, True]]
    if not rest:
        return ToxicityModel(ordinary, toxic_part, (-1.0,) + (0.0,) * (2 * len(LEVELS)))
    weights = fit_logistic(np.array([f for f, _ in rest]), np.array([float(y) for _, y in rest]))
    return ToxicityModel(ordinary, toxic_part, tuple(float(w) for w in weights))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, max_chars: int) -> list[tuple[str, int]]:
    """At most ``per_class`` labelled texts of each class, chosen by the hash of their id.

    Texts over ``max_chars`` characters are not used for fitting, which bounds
    what reaches the driver.
    """
    chosen = [labels.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
              for label, size in ((1, per_class), (0, 2 * per_class))]
    rows = (docs.filter(F.length("text") <= max_chars)
            .join(chosen[0].unionByName(chosen[1]), "doc_id")
            .select("doc_id", "text", "toxic").collect())
    return [(row.text, row.toxic) for row in sorted(rows, key=lambda row: (row.doc_id, row.text))]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; only the text decides.

    Null and empty texts have one empty window, which gives the lowest scores.
    Repeated rows are scored each for itself.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comparer, weights = Comparer(model.ordinary, model.toxic), np.array(model.weights)
        for batch in batches:
            features = [comparer.features(normal_form(text.as_py())) for text in batch.column(1)]
            scores = 1 / (1 + np.exp(-np.clip(np.array(features).reshape(-1, len(weights)) @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        score, f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double, predicted int")
