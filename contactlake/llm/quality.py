"""Quality rules: a threshold table over text measures, compiled into one projection.

The measures are word, symbol, line and repetition counts of the whole text. Every rule is a
ratio of measures with an allowed range; :func:`compile_rules` turns the table into a single
Spark expression, so scoring a corpus is one pass without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.session import read_table

SPACES = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
CAPITALS = r"\p{Lu}"
WINDOW = 8

#: Columns that :func:`measure` adds.
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_stop_words", "n_doubled_words", "n_capitals",
)

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "was", "for", "it", "with", "as", "on", "be", "at", "by", "this",
    "a", "an", "or", "are", "from", "he", "she", "they", "we", "you", "not", "have", "has",
    "der", "die", "das", "und", "in", "zu", "den", "von", "mit", "sich", "des", "auf", "für", "ist", "im", "dem",
    "nicht", "ein", "eine", "als", "auch", "es", "an", "er", "hat", "aus", "wir", "sie",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "dans", "est", "que", "pour", "qui", "sur", "au",
    "ce", "il", "elle", "ne", "pas", "par", "ou", "avec",
    "el", "los", "las", "y", "por", "con", "para", "una", "su", "al", "lo", "como", "más", "pero", "sus", "se", "no", "o",
)


@dataclass(frozen=True)
class Rule:
    """Keep a text while ``part / whole`` lies between ``least`` and ``most`` (both allowed)."""

    name: str
    part: str
    whole: str
    least: float | None = None
    most: float | None = None


#: Limits on a text's ratios. Ordinary prose in the four languages lies well inside them.
RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("doubled_words", "n_doubled_words", "n_words", most=0.3),
    Rule("capitals", "n_capitals", "word_chars", most=0.4),
)


def compile_rules(rules=RULES) -> Column:
    """One boolean expression over the measure columns; true where every rule holds."""
    checks = []
    for rule in rules:
        part, whole = F.col(rule.part).cast("double"), F.col(rule.whole)
        if rule.least is not None:
            checks.append(part >= rule.least * whole)
        if rule.most is not None:
            checks.append(part <= rule.most * whole)
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def _named(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _window_hashes(words: Column) -> Column:
    """A hash for every run of ``WINDOW`` (eight) words; each step doubles the words that one hash covers."""

    def doubled(hashes: Column, step: int) -> Column:
        return F.zip_with(hashes, F.slice(hashes, F.lit(step + 1), F.size(hashes)), lambda a, b: F.xxhash64(a, b))

    one = F.transform(words, lambda w: F.xxhash64(w))
    eight = _named(one, lambda h: _named(doubled(h, 1), lambda h: _named(doubled(h, 2), lambda h: doubled(h, 4))))
    return F.slice(eight, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs again in the array of all window hashes.

    Positions are sorted by hash; neighbours with one hash are repeats. Their positions, in
    order, each add the words up to the next one, a whole window at most.
    """
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeats(pairs: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(pairs, i)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.array_compact(F.transform(pairs, lambda x, i: F.when(same(x, i + 1) | same(x, i - 1), x["i"]))))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, s: total + s)

    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_named(ordered, lambda p: _named(repeats(p), covered)))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of ``text`` to every row: one long column for each count.

    A null or empty text has no words and zero for every count. Columns of ``df`` with the
    name of a measure are replaced.
    """
    stop = list(dict.fromkeys(STOP_WORDS))
    value = F.coalesce(F.col(text), F.lit(""))
    kept = [F.col(f"`{c}`") for c in df.columns if c not in MEASURES]
    of_words = _named(
        F.filter(F.split(value, SPACES), lambda w: w != ""),
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            _named(_window_hashes(words), _repeated_words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*stop))).alias("n_stop_words"),
            F.size(F.filter(F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: a == b), lambda same: same)).alias("n_doubled_words"),
        ),
    )
    of_lines = _named(
        F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD_CHARACTER)),
        lambda lines: F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines")),
    )
    counted = df.select(
        *kept,
        of_words.alias("_of_words"),
        of_lines.alias("_of_lines"),
        F.regexp_count(value, F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count(value, F.lit(CAPITALS)).alias("n_capitals"),
    )
    places = {"n_lines": "_of_lines.n_lines", "n_dup_lines": "_of_lines.n_dup_lines", "n_symbols": "n_symbols", "n_capitals": "n_capitals"}
    return counted.select(*kept, *[F.col(places.get(m, f"_of_words.{m}")).cast("long").alias(m) for m in MEASURES])


def judge(df: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 20 words, or with over 30% of their words in repeated
    eight-word runs. ``kept`` is true where that does not hold and every rule does.
    """
    n = F.col("n_words")
    base = (n < 20) | (100 * F.col("n_repeat_words") > 30 * n)
    measured = measure(df.drop("base_failed", "kept"), text)
    return measured.withColumns({"base_failed": base, "kept": ~base & compile_rules(rules)})


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of every document, one row each."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text passes every rule, with their columns unchanged.

    Rows without a text or a word go, and repeated rows stay or go together.
    """
    names = documents.columns
    judged = judge(documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), F.col("text").alias("_text")), "_text")
    return judged.where("kept").select(*[F.col("_row")[c].alias(c) for c in names])
