"""The language of a text, from averaged embeddings of its subwords.

Words are cut into overlapping runs of two to four bytes, word edges included. Each run is
hashed to an embedding, a text is the average of its runs' embeddings, and a linear softmax
over the average gives each language's probability. Part of the sample is kept from
training, to make the probabilities honest and to choose from which one on an answer counts
as reliable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zilex.llm.hashing import hash_runs, odd_numbers
from zilex.llm.sizes import limit_batches

# Embeddings, their size, and the lengths of subwords in bytes.
BUCKETS = 2**16
DIMS = 16
SUBWORDS = (2, 3, 4)
# Texts of each language that training reads at most.
FIT_TEXTS = 600
# Share of the reliable answers that should be right.
PRECISION = 0.99
# The answer for texts without letters.
UNDETERMINED = "und"
# Bytes of text hashed together; a longer text is hashed alone.
BLOCK_BYTES = 200_000

_VALUES = odd_numbers(256, seed=7)
_EDGE = ord(" ")


def subwords(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the positions of the first text and of the one after the last,
    the bucket of every subword, and which text of the block it is from.

    Letters are compared in lower case; whatever lies between them is one edge."""
    words = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), r"\PL+", " ")
    none, edge = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    words = pc.binary_join_element_wise(none, pc.utf8_trim(words, " "), none, edge)
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(words):
        last = max(int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1, first + 1)
        block = data[offsets[first] : offsets[last]]
        text_of = np.repeat(np.arange(last - first), np.diff(offsets[first : last + 1]))
        edges = np.concatenate([[0], np.cumsum(block == _EDGE)])
        buckets, texts_of = [], []
        for size in SUBWORDS:
            begins = np.arange(max(len(block) - size + 1, 0))
            inside = edges[begins + size - 1] - edges[begins + 1]
            letters = size - (edges[begins + size] - edges[begins])
            begins = begins[(inside == 0) & (letters > 0)]
            buckets.append((hash_runs(_VALUES[block], size)[begins] % np.uint64(BUCKETS)).astype(np.int64))
            texts_of.append(text_of[begins])
        yield first, last, np.concatenate(buckets), np.concatenate(texts_of)
        first = last


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """``table`` has each subword's score per language, embeddings times output layer.
    Scores are multiplied by ``sharpness`` before they become probabilities; answers from
    ``reliable`` on are right as often as asked for."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    reliable: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        found = [np.zeros((0, len(self.languages)))]
        for first, last, buckets, text_of in subwords(texts):
            scores = self.table[buckets]
            sums = np.stack([np.bincount(text_of, own, last - first) for own in scores.T], axis=1)
            counts = np.maximum(np.bincount(text_of, minlength=last - first), 1)
            found.append(_softmax(self.sharpness * (sums / counts[:, None] + self.bias)))
        return np.concatenate(found)


def fit_model(samples: list[tuple[str, np.ndarray, np.ndarray]], rounds: int = 8, precision: float = PRECISION) -> LanguageModel:
    """Trains by stochastic gradient descent on ``samples`` of (language, distinct
    buckets, their shares of the text), in a fixed order. Every fifth sample is kept for
    the calibration."""
    languages = sorted({language for language, _, _ in samples})
    answers = np.array([languages.index(language) for language, _, _ in samples])
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMS))
    output, bias = rng.normal(0, 0.1, (DIMS, len(languages))), np.zeros(len(languages))
    kept = np.arange(len(samples)) % 5 == 4
    for step in range(rounds):
        rate = 0.5 * (1 - step / rounds)
        for i in rng.permutation(np.flatnonzero(~kept)):
            _, buckets, shares = samples[i]
            mean = shares @ embeddings[buckets]
            slope = _softmax(mean @ output + bias)
            slope[answers[i]] -= 1
            # A step along the shares moves the mean by their squared length only.
            move = rate * (output @ slope) / (shares @ shares)
            output -= rate * np.outer(mean, slope)
            bias -= 0.1 * rate * slope
            embeddings[buckets] -= np.outer(shares, move)
    model = LanguageModel(languages, (embeddings @ output).astype(np.float32), bias)
    scores = np.array([shares @ model.table[buckets] + bias for (_, buckets, shares), k in zip(samples, kept, strict=True) if k])
    if len(scores):
        calibrate(model, scores, answers[kept], precision)
    return model


def calibrate(model: LanguageModel, scores: np.ndarray, answers: np.ndarray, precision: float) -> None:
    """Chooses the sharpness under which the answers are likeliest, and the lowest
    probability from which on ``precision`` of them are right. One more wrong answer is
    assumed than was seen, so that few texts never lead to certainty."""
    right = (len(answers) + 1) / (len(answers) + 2)

    def loss(sharpness: float) -> float:
        chance = _softmax(sharpness * scores)[np.arange(len(answers)), answers]
        return -np.mean(right * np.log(chance + 1e-12) + (1 - right) * np.log(1 - chance + 1e-12))

    model.sharpness = float(min(np.geomspace(0.05, 20, 60), key=loss))
    chances = _softmax(model.sharpness * scores)
    best = chances.max(axis=1)
    order = np.argsort(-best, kind="stable")
    shares = np.cumsum((chances.argmax(axis=1) == answers)[order]) / np.arange(1, len(order) + 1)
    lower_next = np.diff(best[order], append=-1) < 0  # equal scores are accepted together
    enough = np.flatnonzero((shares >= precision) & lower_next)
    model.reliable = float(best[order][enough[-1]]) if len(enough) else 1.0


def train_language(
    docs: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id", most: int = FIT_TEXTS
) -> LanguageModel | None:
    """A model of the languages that ``label_col`` names; None if it names none.

    Reads at most ``most`` whole texts of each language, those with the smallest hash of
    their id. Rows without text or language are left out.
    """
    limit_batches(docs.sparkSession)
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("language"), F.xxhash64(F.col(id_col).cast("string")).alias("place")
    )
    # The hash is cut where about twice as many texts lie below as are needed, so that a
    # language's texts don't all meet in one task.
    share = F.least(F.lit(1.0), (2 * most + 50) / F.col("count"))
    sizes = labelled.groupBy("language").count().withColumn("below", (share * 2 - 1) * 2.0**63)
    near = labelled.join(F.broadcast(sizes), "language").where("place <= below")
    ranked = near.selectExpr("id", "language", "place", "row_number() OVER (PARTITION BY language ORDER BY place, id) AS nth")
    chosen = ranked.where(F.col("nth") <= most).select("id", "language", "place").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, buckets, text_of in subwords(batch.column("text")):
                keys, times = np.unique(text_of * BUCKETS + buckets, return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(last - first + 1) * BUCKETS), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (keys % BUCKETS, times)]
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("language"), rows.column("place"), *lists], ["language", "place", "buckets", "times"]
                )

    found = texts.select("text", "language", "place").mapInArrow(
        count, "language string, place long, buckets array<int>, times array<int>"
    )
    samples = []
    for row in found.toArrow().sort_by([("place", "ascending"), ("language", "ascending")]).to_batches():
        for language, buckets, times in zip(row["language"], row["buckets"], row["times"], strict=True):
            if len(times.values):
                counts = times.values.to_numpy().astype(float)
                samples.append((language.as_py(), buckets.values.to_numpy(), counts / counts.sum()))
    return fit_model(samples) if samples else None


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Adds ``language``, its probability ``language_score``, and ``language_reliable``,
    false where the calibration rejects the answer.

    Texts that are null or have no letter, and all texts if there is no model, are
    ``und`` with score 0. Whole texts are read. Columns of these names are replaced.
    """
    limit_batches(docs.sparkSession)
    learnt = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = learnt.value
        languages = np.array([*(model.languages if model else []), UNDETERMINED], object)
        for batch in batches:
            lettered = pc.match_substring_regex(batch, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            if model:
                chances = model.probabilities(batch)
                best, score = np.where(lettered, chances.argmax(axis=1), -1), np.where(lettered, chances.max(axis=1), 0)
            reliable = (best >= 0) & (score >= (model.reliable if model else 0))
            yield pa.StructArray.from_arrays(
                [pa.array(languages[best], pa.string()), pa.array(score), pa.array(reliable)], ["language", "score", "reliable"]
            )

    answer = F.arrow_udf(identify, "language string, score double, reliable boolean")
    return docs.withColumn("language", answer(text_col)).withColumns(
        {
            "language_score": F.col("language.score"),
            "language_reliable": F.col("language.reliable"),
            "language": F.col("language.language"),
        }
    )
