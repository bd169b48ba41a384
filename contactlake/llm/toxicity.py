"""Toxicity scores from a weighted lexicon, found in one pass over each text.

The lexicon is learned from labelled documents: word beginnings that toxic texts hold far more often
than others, weighted by the logarithm of that ratio. Texts are folded first, so that look-alike
letters and digits standing for letters match. An Aho-Corasick automaton finds all entries at once;
an entry inside an exception phrase does not count. The summed weight, eased by the length of the
text, becomes a probability through a logistic curve fitted to the same labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.llm.words import spare_prefix
from contactlake.session import read_table

#: Labelled documents of each class that the lexicon is learned from, at most.
SAMPLE_ROWS = 4_000
PREFIX_LENGTHS = (4, 5, 6, 7, 8)
#: Toxic documents of the sample that have to hold an entry: so many and this share of them.
LEAST_DOCUMENTS, LEAST_SHARE = 4, 0.01
LEAST_WEIGHT = 2.5
CUT = 0.3

#: Characters read as the Latin letter they resemble: Cyrillic, Greek, digits and signs.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "ғ": "f", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m",
    "п": "n", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i",
}

#: Harmless phrases that contain insulting words, as folded text. Others are learned from the labels.
EXCEPTIONS = (
    "trash can", "trash bin", "trash bag", "take out the trash", "clown fish", "circus clown", "rodeo clown", "pond scum",
    "sore loser", "stupid question", "sympathetic", "pathetic fallacy",
)

_SEPARATORS = "\t\n\x0b\x0c\r.,;:?\"'()[]{}<>|/\\*#%&_=+~^`-"


def fold(text: Column) -> Column:
    """Lower-case text with look-alikes replaced and most punctuation as spaces."""
    return F.translate(F.lower(text), "".join(LOOKALIKES) + _SEPARATORS, "".join(LOOKALIKES.values()) + " " * len(_SEPARATORS))


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with their weights, and the logistic curve from weight to probability."""

    weights: dict[str, float]
    slope: float
    offset: float
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self):
        """An automaton over folded text in which a space stands before every word."""
        import ahocorasick

        found = ahocorasick.Automaton()
        for start, weight in self.weights.items():
            found.add_word(" " + start, (len(start) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found

    def probability(self, weight):
        return 1 / (1 + np.exp(-(self.slope * np.asarray(weight, float) + self.offset)))


def eased_weight(folded: str, automaton) -> float:
    """The summed weight of the entries in a folded text over the logarithm of its length.

    Of entries that begin at one word the heaviest counts; one inside an exception phrase does not.
    """
    words: dict[int, float] = {}
    harmless = []
    for end, (length, weight) in automaton.iter(f" {folded} "):
        start = end - length + 1
        if weight is None:
            harmless.append((start, end))
        else:
            words[start] = max(weight, words.get(start, 0.0))
    total = sum(w for at, w in words.items() if not any(a <= at < b for a, b in harmless))
    return total / math.log10(10 + len(folded))


def _weights(df: DataFrame, lexicon: Lexicon, folded: str, out: str) -> DataFrame:
    """Replace the column ``folded`` by the eased weight of its entries; only this column is sent to Python."""

    @F.arrow_udf("double")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = lexicon.automaton() if lexicon.weights else None
        for texts in batches:
            yield pa.array([eased_weight(t.as_py() or "", automaton) if automaton else 0.0 for t in texts], pa.float64())

    return df.withColumn(out, search(folded)).drop(folded)


def _fit_curve(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton steps, with a little regularisation."""
    x = np.stack([weights, np.ones_like(weights)], 1)
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        theta = theta - np.linalg.solve(curve, x.T @ (p - toxic) + 1e-2 * theta)
    return float(theta[0]), float(theta[1])


def _without_copies(sample: DataFrame) -> DataFrame:
    """Keep one of the sampled texts that agree in the lowest and highest hash of their words.

    Near copies mostly do. Words that only copies of one toxic text repeat would look like insults.
    """
    hashes = F.transform(F.split("folded", " +"), lambda w: F.xxhash64(w))
    keys = [F.array_min(hashes).alias("low"), F.array_max(hashes).alias("high")]
    return sample.select("*", *keys).groupBy("toxic", "low", "high").agg(F.min(F.struct("doc_id", "folded"))["folded"].alias("folded")).select("toxic", "folded")


def harmless_phrases(sample: DataFrame, entries: dict[str, float]) -> tuple[str, ...]:
    """Two neighbouring words, one of them an entry, that several harmless texts hold and no toxic one.

    They come in whatever languages the sample has.
    """
    if not entries:
        return ()
    insulting = lambda word: [F.substr(word, F.lit(1), F.lit(n)).isin([e for e in entries if len(e) == n]) for n in PREFIX_LENGTHS]
    words = F.filter(F.split("folded", " +"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    either = reduce(or_, insulting(F.col("pair.a")) + insulting(F.col("pair.b")))
    found = sample.select("toxic", F.explode(F.array_distinct(pairs)).alias("pair")).where(F.col("pair.b").isNotNull() & either)
    counted = found.groupBy("pair").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    return tuple(sorted(f"{r['pair']['a']} {r['pair']['b']}" for r in counted.where((F.col("bad") == 0) & (F.col("good") >= LEAST_DOCUMENTS)).collect()))


def learn_lexicon(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn from ``documents`` (doc_id, text) and their ``labels`` (doc_id, toxic).

    Of each class up to ``sample_rows`` documents are used, chosen by a hash of the id; only they are
    counted, so the lexicon does not grow with the corpus. Rows with a null label are left out.
    Without toxic rows the lexicon is empty and every score is low.
    """
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    chosen = None
    for label in (0, 1):
        some = labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
        chosen = some if chosen is None else chosen.unionByName(some)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
    sample = _without_copies(sample.select("doc_id", "toxic", fold(F.coalesce("text", F.lit(""))).alias("folded"))).persist()
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    words = sample.select("toxic", F.explode(F.array_distinct(F.split("folded", " +"))).alias("word"))
    starts = F.array_distinct(F.transform(F.array(*[F.lit(n) for n in PREFIX_LENGTHS]), lambda n: F.substr("word", F.lit(1), n)))
    # A document counts once per word; several words with one beginning are rare enough to leave.
    counted = (
        words.where(F.length("word") >= min(PREFIX_LENGTHS))
        .select("toxic", F.explode(starts).alias("start"))
        .groupBy("start")
        .agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
        .withColumn("weight", F.log((F.col("bad") + 0.5) / (bad + 1) / ((F.col("good") + 0.5) / (good + 1))))
        .where((F.col("bad") >= max(LEAST_DOCUMENTS, LEAST_SHARE * bad)) & (F.col("weight") >= LEAST_WEIGHT))
    )
    weights: dict[str, float] = {}
    # An entry takes several of the sampled documents, so the sample bounds their number.
    for row in sorted(counted.collect(), key=lambda r: (len(r["start"]), r["start"])):
        if not any(row["start"][:n] in weights for n in PREFIX_LENGTHS):
            weights[row["start"]] = row["weight"]
    phrases = EXCEPTIONS + harmless_phrases(sample, weights)
    lexicon = Lexicon(weights, 1.0, -3.0, phrases)
    if bad and good:
        seen = _weights(sample, lexicon, "folded", "weight").toPandas()
        lexicon = Lexicon(weights, *_fit_curve(seen["weight"].to_numpy(float), seen["toxic"].to_numpy(float)), phrases)
    sample.unpersist()
    return lexicon


def score_texts(df: DataFrame, lexicon: Lexicon, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add the probability ``out`` (0 to 1) that each whole text is toxic; null counts as empty.

    A column already named ``out`` is replaced; all others are kept.
    """
    spare = spare_prefix(df)
    folded = df.withColumn(f"{spare}folded", fold(F.coalesce(F.col(text), F.lit(""))))
    curve = 1 / (1 + F.exp(-(F.col(f"{spare}weight") * lexicon.slope + lexicon.offset)))
    return _weights(folded, lexicon, f"{spare}folded", f"{spare}weight").withColumn(out, curve).drop(f"{spare}weight")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _lexicon_of(spark: SparkSession, data_dir: str) -> Lexicon:
    """The lexicon learned from the labels in ``data_dir`` that are not held out."""
    return learn_lexicon(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, with whether its label was held out of the training."""
    lexicon = _lexicon_of(spark, data_dir)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(documents, lexicon, out="score").drop("text")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def drop_toxic_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``documents`` that score under the cut, with their columns unchanged.

    A text scores the same wherever it stands, so repeated rows stay or go together; rows without a text
    stay.
    """
    lexicon = _lexicon_of(spark, data_dir)
    names = documents.columns
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), F.col("text").alias("_text"))
    scored = score_texts(rows, lexicon, "_text", "_toxicity")
    return scored.where(F.col("_toxicity") < CUT).select(*[F.col("_row")[c].alias(c) for c in names])
