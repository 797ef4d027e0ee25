"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

Every measure is a built-in expression over the whole text, so a rule costs no Python and no
shuffle. A rule names a ratio of measures and the range in which it is acceptable.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!=_~^{}[]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Common short words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as be by for from have in is it not of on or that the this to was with "
    "das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au avec dans du elle est et le les par pas pour que qui sur un une "
    "como con de del el en es la las lo los no para por se su y"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure`` divided by ``per`` must lie between ``least`` and ``most``."""

    measure: str
    per: str
    least: float
    most: float


RULES = (
    Rule("word_chars", "n_words", 1.5, 25),
    Rule("n_symbols", "n_words", 0, 0.3),
    Rule("n_marks", "n_words", 0, 0.5),
    Rule("n_stop_words", "n_words", 0.02, 0.95),
    Rule("n_dup_lines", "n_lines", 0, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, ""))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three which occurs at least twice.

    Windows are sorted by a 64-bit hash, so equal ones are neighbours.
    """
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    ))
    repeated = lambda s: F.filter(
        s, lambda w, i: (w["hash"] == F.get(s, i - 1)["hash"]) | (w["hash"] == F.get(s, i + 1)["hash"]))
    places = _let(F.sort_array(windows), repeated)
    covered = F.flatten(F.transform(places, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    return F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))


def measures(text: Column) -> Column:
    """Counts of a whole text that rules refer to; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) > 0)

    def of_words(words: Column) -> list[Column]:
        return [
            F.size(words).cast("long").alias("n_words"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        ]

    of_text = [
        _without(text, SPACES).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length(text) - _without(text, MARKS)).cast("long").alias("n_marks"),
    ]
    return _let(_words(text), lambda words: _let(lines, lambda rows: F.struct(
        *of_words(words), *of_text, F.size(rows).cast("long").alias("n_lines"),
        (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"))))


def compile_rules(found: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule holds; a ratio to zero holds."""
    verdict = F.lit(True)
    for rule in rules:
        share = F.try_divide(found[rule.measure], found[rule.per])
        verdict = verdict & F.coalesce(share.between(rule.least, rule.most), F.lit(True))
    return verdict


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a struct column ``quality``: measures, base_failed and kept.

    base_failed marks texts under 50 words, or of which more than half are repeated phrases;
    they are not kept whatever the rules say.
    """
    failed = lambda m: (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
    return docs.withColumn("quality", _let(measures(F.col("text")), lambda m: F.struct(
        m.alias("measures"), failed(m).alias("base_failed"), (~failed(m) & compile_rules(m, rules)).alias("kept"))))
