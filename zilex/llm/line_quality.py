"""Document quality from a linear-chain conditional random field over lines.

Each line is labelled good or bad from features of its own and of the lines beside it;
the chain lets neighbouring lines support each other. A document's score is the
probability of "good", taken from the forward-backward marginals of its lines and
averaged by their length. Labels exist for documents only, so training gives every
line the label of its document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zilex.llm.hashing import Words, hash_words
from zilex.llm.sizes import limit_batches

# Labelled documents that training reads at most, chosen by a hash of their id.
FIT_DOCUMENTS = 4000
# Scores from here on count as good.
GOOD = 0.3

_B = np.arange(256)
_UPPER = (_B >= 65) & (_B <= 90)
_LETTER = _UPPER | ((_B >= 97) & (_B <= 122)) | (_B >= 0xC0)
_DIGIT = (_B >= 48) & (_B <= 57)
_STOP = np.isin(_B, list(b".,;:?!'\"()-"))
_CONTINUED = (_B >= 0x80) & (_B < 0xC0)
_SYMBOL = (_B > 32) & ~_LETTER & ~_DIGIT & ~_STOP & ~_CONTINUED
_CLASSES = np.stack([_LETTER, _UPPER, _DIGIT, _STOP, _SYMBOL, _B == ord("!"), ~_CONTINUED]).astype(np.int32)
FEATURES = 12


def line_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of the block that has a word, its length in characters,
    and the number of such lines up to the end of each text."""
    if not len(words.hashes):
        return np.zeros((0, 3 * FEATURES)), np.zeros(0), np.zeros(len(words.ends), np.int64)
    text_of = np.repeat(np.arange(len(words.ends)), np.diff(words.ends, prepend=0))
    breaks = np.searchsorted(np.flatnonzero(words.data == 10), words.starts)
    new_line = np.ones(len(text_of), bool)
    new_line[1:] = (text_of[1:] != text_of[:-1]) | (breaks[1:] != breaks[:-1])
    first = np.flatnonzero(new_line)
    line_of = np.cumsum(new_line) - 1
    lines_to = np.searchsorted(first, words.ends)

    # Every line reaches from its first word to the first word of the next.
    begin = words.starts[first]
    counts = np.stack([np.add.reduceat(c[words.data[begin[0] :]], begin - begin[0]) for c in _CLASSES])
    letters, upper, digits, stops, symbols, shouts, chars = counts.astype(float)
    n = np.diff(np.append(first, len(text_of))).astype(float)
    again = np.zeros(len(text_of))
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & ~new_line[1:]
    order = np.lexsort((words.hashes, line_of))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (line_of[order][1:] != line_of[order][:-1])
    distinct = np.bincount(line_of[order], fresh, len(first))
    own = np.stack(
        [
            np.log1p(chars) / 5,
            letters / chars,
            upper / np.maximum(letters, 1),
            digits / chars,
            stops / n,
            np.minimum(symbols / n, 3),
            shouts / n,
            np.add.reduceat(again, first) / n,
            distinct / n,
            np.minimum(chars / n, 30) / 10,
            n < 4,
            np.ones(len(n)),
        ],
        axis=1,
    )
    line_text = text_of[first]
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = (line_text[1:] == line_text[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * joined, own[1:] * joined
    return np.hstack([own, before, after]), chars, lines_to


@dataclass
class LineCrf:
    """Weights for the difference "good minus bad": ``weights`` of the line features,
    ``stay`` for two neighbouring lines with the same label. ``wordless`` is the score of
    texts without any line."""

    weights: np.ndarray
    stay: float
    wordless: float = 0.5

    def marginals(self, features: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(good) of each line, and P(same label as the line before), 0 for first lines.

        Works on log odds, all texts of the block at once, one line position a step.
        """
        emit = features @ self.weights
        starts = np.concatenate([[0], ends[:-1]])
        sizes = ends - starts
        order = np.argsort(-sizes, kind="stable")
        begin, size = starts[order], sizes[order]
        steps = int(size.max(initial=0))
        running = np.searchsorted(-size, -np.arange(steps), side="left")  # texts longer than each position

        def pass_on(x: np.ndarray) -> np.ndarray:
            return np.logaddexp(x + self.stay, 0) - np.logaddexp(x, self.stay)

        ahead = np.zeros(len(emit))  # log odds from the lines before
        behind = np.zeros(len(emit))  # and from those after
        for i in range(1, steps):
            at = begin[: running[i]] + i
            ahead[at] = pass_on(ahead[at - 1] + emit[at - 1])
        for i in range(steps - 1, 0, -1):
            at = begin[: running[i]] + i
            behind[at - 1] = pass_on(behind[at] + emit[at])
        good = _sigmoid(emit + ahead + behind)
        same = np.zeros(len(emit))
        later = np.setdiff1d(np.arange(len(emit)), starts[sizes > 0], assume_unique=True)
        left, right = ahead[later - 1] + emit[later - 1], emit[later] + behind[later]
        both = np.logaddexp(left + right, 0) + self.stay
        same[later] = _sigmoid(both - np.logaddexp(left, right))
        return good, same


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_crf(features: np.ndarray, ends: np.ndarray, good: np.ndarray, rounds: int = 120) -> LineCrf:
    """Maximises the likelihood of the line labels by Adam steps over all texts.

    ``good`` has one label (0 or 1) per text. Every text weighs the same, however many
    lines it has."""
    crf = LineCrf(np.zeros(features.shape[1]), 0.0)
    sizes = np.diff(ends, prepend=0)
    share = np.repeat(1 / np.maximum(sizes, 1), sizes) / max(len(ends), 1)
    labels = np.repeat(good.astype(float), sizes)
    chained = np.ones(len(labels))
    chained[(ends - sizes)[sizes > 0]] = 0
    mean, spread = np.zeros(len(crf.weights) + 1), np.zeros(len(crf.weights) + 1)
    for step in range(1, rounds + 1):
        p, same = crf.marginals(features, ends)
        slope = np.append(features.T @ ((labels - p) * share), np.sum((chained - same) * share))
        slope -= 1e-4 * np.append(crf.weights, crf.stay)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        crf.weights += move[:-1]
        crf.stay = float(np.clip(crf.stay + move[-1], 0, 4))
    return crf


def _scores(crf: LineCrf, texts: pa.Array) -> Iterator[np.ndarray]:
    for words in hash_words(texts, lower=False):
        features, chars, ends = line_features(words)
        good, _ = crf.marginals(features, ends)
        total = np.concatenate([[0], np.cumsum(good * chars)])[np.concatenate([[0], ends])]
        length = np.concatenate([[0], np.cumsum(chars)])[np.concatenate([[0], ends])]
        yield np.where(np.diff(length) > 0, np.diff(total) / np.maximum(np.diff(length), 1), crf.wordless)


def train(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    id_col: str = "doc_id",
    most: int = FIT_DOCUMENTS,
) -> LineCrf:
    """A model of the ``docs`` that ``labels`` calls good (1) or bad (0).

    Uses at most ``most`` labels, those with the smallest hash of their id, so that only
    their documents are read further. Null labels are left out, and null texts count as
    empty. Without usable rows the model scores every text 0.5.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64(F.col("id").cast("string")), "id", "label")
        .limit(most)
    )
    rows = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "id")
        .toArrow()
        .sort_by("id")
    )
    labels = rows["label"].to_numpy()
    features, ends, lines = [np.zeros((0, 3 * FEATURES))], [np.zeros(0, np.int64)], 0
    for words in hash_words(rows["text"].combine_chunks(), lower=False):
        block, _, block_ends = line_features(words)
        features.append(block)
        ends.append(block_ends + lines)
        lines += len(block)
    crf = fit_crf(np.vstack(features), np.concatenate(ends), labels)
    if len(labels):
        # The share of good ones among them, with one more that is as good as all texts.
        wordless = labels[np.diff(np.concatenate(ends), prepend=0) == 0]
        crf.wordless = float((wordless.sum() + labels.mean()) / (len(wordless) + 1))
    return crf


def score_quality(docs: DataFrame, crf: LineCrf, text_col: str = "text", good: float = GOOD) -> DataFrame:
    """Adds ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``good`` on).

    Whole texts are read. Texts without any word, null ones among them, all have the score
    that was learnt for them. Columns of these names are replaced.
    """
    limit_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(crf)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([np.zeros(0), *_scores(model.value, batch)]), pa.float64())

    return docs.withColumn("score", F.arrow_udf(score, "double")(text_col)).withColumn(
        "predicted", (F.col("score") >= good).cast("int")
    )
