"""Judge texts by a table of thresholds that becomes one projection.

Measures are counts of words, characters and lines in a text; rules bound a measure
or the ratio of two. All of them are built-in expressions evaluated in one pass over
the rows, so nothing is shuffled and no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

#: White space between words.
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
#: Words of a window that is looked for elsewhere in the same text.
WINDOW = 8
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """a an and are as at be by for from in is it of on or that the this to was were with
aber als auch auf aus bei das dem den der des die ein eine er es für ist mit nicht sich sie und von zu
au ce cette dans de du elle en est et il la le les mais ou par pas pour que qui sur un une
al como con del el las lo los más no o para pero por se su sus una y""".split()
#: The same as they stand in sentences, so that a word of a text is looked up as it is.
STOP_FORMS = [form + mark for word in STOP_WORDS for form in (word, word.capitalize()) for mark in ("", ",", ".")]

#: What makes a text unfit whatever else it holds: measure, divisor, least, most.
BASE_RULES = {
    "short": ("n_words", None, 20, None),
    "repeated_passages": ("n_repeat_words", "n_words", None, 0.3),
}
#: Rules of good prose, in the same form.
RULES = {
    "word_length": ("word_chars", "n_words", 2.5, 14),
    "symbols": ("n_symbols", "n_words", None, 0.1),
    "stop_words": ("n_stop_words", "n_words", 0.04, None),
    "one_word": ("n_distinct_words", "n_words", 0.05, None),
    "repeated_lines": ("n_dup_lines", "n_lines", None, 0.3),
    "list_lines": ("n_list_lines", "n_lines", None, 0.9),
    "cut_lines": ("n_cut_lines", "n_lines", None, 0.3),
}


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated(hashes: Column) -> Column:
    """Words in windows that occur twice or more, from the words' hashes."""
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda a, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - a, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def places(ordered: Column) -> Column:
        same = lambda w, k: F.coalesce(F.get(ordered, k)["hash"] == w["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda w, k: same(w, k - 1) | same(w, k + 1)), lambda w: w["at"]))

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_with(_with(ordered, places), covered))
    return F.when(F.size(hashes) < WINDOW, 0).otherwise(_with(windows, count))


def _word_measures(words: Column) -> Column:
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.struct(
        F.size(words).alias("n_words"), F.size(F.filter(words, lambda w: w.isin(STOP_FORMS))).alias("n_stop_words"),
        _with(hashes, lambda h: F.struct(_repeated(h).alias("repeat"), F.size(F.array_distinct(h)).alias("distinct"))).alias("of_hashes"))


def _line_measures(lines: Column) -> Column:
    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    return F.struct(
        F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(hashes))).alias("n_dup_lines"),
        F.size(F.filter(lines, lambda line: F.ltrim(line).rlike("^[-*•·–>]"))).alias("n_list_lines"),
        F.size(F.filter(lines, lambda line: F.rtrim(line).rlike("(\\.\\.\\.|…)$"))).alias("n_cut_lines"))


def measures(text: Column) -> dict[str, Column]:
    """Counts for one text, null counting as empty."""
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACE}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return {"of_words": _with(words, _word_measures), "of_lines": _with(lines, _line_measures),
            "word_chars": F.length(text) - F.regexp_count(text, F.lit(f"[{SPACE}]")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS))}


def broken(rules: dict[str, tuple]) -> Column:
    """Names of the rules that a row of measures breaks. A ratio without a divisor breaks none."""
    def breaks(measure: str, divisor: str | None, least: float | None, most: float | None) -> Column:
        value = F.col(measure).cast("double")
        unit = F.col(divisor).cast("double") if divisor else F.lit(1.0)
        tests = [value < F.lit(least) * unit] * (least is not None) + [value > F.lit(most) * unit] * (most is not None)
        return tests[0] if len(tests) == 1 else tests[0] | tests[1]
    return F.array_compact(F.array(*(F.when(breaks(*rule), name) for name, rule in rules.items())))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", base: dict[str, tuple] = BASE_RULES,
          rules: dict[str, tuple] = RULES) -> DataFrame:
    """``id_col``, the measures, ``base_broken`` and ``rules_broken`` for every row.

    A null or empty text has no words and breaks the rule on length. Equal rows get equal results.
    """
    counted = docs.select(F.col(id_col).alias("id"), *(c.alias(name) for name, c in measures(F.col(text_col)).items()))
    counted = counted.select(
        "id", "word_chars", "n_symbols", "of_words.n_words", "of_words.n_stop_words", F.col("of_words.of_hashes.repeat").alias("n_repeat_words"),
        F.col("of_words.of_hashes.distinct").alias("n_distinct_words"), "of_lines.*")
    return counted.select(F.col("id").alias(id_col), *(F.col(c).cast("long").alias(c) for c in counted.columns[1:]),
                          broken(base).alias("base_broken"), broken(rules).alias("rules_broken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for all documents."""
    failed = F.size("base_broken") > 0
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.size("rules_broken") == 0)).alias("kept"), "rules_broken")
