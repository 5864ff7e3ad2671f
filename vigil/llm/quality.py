"""Quality rules with thresholds that adapt to each language and source.

Each text is measured once. Mergeable quantile sketches (KLL) of the rates then give the
usual range for every language and source, and a text is kept if no rate lies far outside
that range: more than three quartile distances beyond the quartile. The fewer texts a
language and source have, the more the range of all texts of the language counts beside
their own, and likewise for small languages and all texts. Two fixed base rules come first: too few words, or mostly repeated passages.

Everything is built-in SQL functions. The text stays in its row, and only the narrow
measures are shuffled. Null, empty and blank texts have no words and fail the base rules.
A null language or source counts as empty and has its own thresholds. Repeated rows are
measured alike, an empty table gives an empty result, other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import settled

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
QUARTILE_DISTANCES = 3.0
PRIOR_TEXTS = 30  # how many texts the wider group's range counts as

# Rates that have a usual range, with the least quartile distance to assume: where nearly
# all texts agree, a text that differs a little isn't an outlier.
RATES = {
    "symbol_rate": ("n_symbols / word_chars", 0.02),
    "line_rate": ("n_dup_lines / n_words", 0.02),
    "repeat_rate": ("n_repeat_words / n_words", 0.05),
    "word_length": ("word_chars / n_words", 1.0),
}


def bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three found twice or more."""
    windows = F.transform(words, lambda w, i: F.when(i < F.size(words) - 2, F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at"))))

    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: (F.get(ordered, i + 1)["h"] == x["h"]).eqNullSafe(True)
                         | F.when(i > 0, F.get(ordered, i - 1)["h"] == x["h"]).eqNullSafe(True))
        # starts in order; each adds the words that the one before doesn't reach
        return F.aggregate(F.sort_array(F.transform(again, lambda x: x["at"])),
                           F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                           lambda a, at: F.struct((a["n"] + at + 3 - F.greatest(a["end"], at)).alias("n"),
                                                  (at + 3).alias("end")))["n"]

    def counted(all_windows: Column) -> Column:
        hashes = F.transform(all_windows, lambda x: x["h"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(all_windows), F.lit(0)).otherwise(
            bound(F.sort_array(all_windows), covered))

    return bound(F.filter(windows, lambda x: x.isNotNull()), counted)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.translate(line, SPACE_CHARACTERS, "")) > 0)
    counts = bound(F.filter(F.split(whole, SPACE), lambda w: w != ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), repeated_words(words).cast("long").alias("n_repeat_words")))
    return docs.withColumns({
        "counts": counts,
        "word_chars": F.length(F.translate(whole, SPACE_CHARACTERS, "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }).withColumns({"n_words": F.col("counts.n_words"), "n_repeat_words": F.col("counts.n_repeat_words")})


def quality_verdicts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                     source: str = "source") -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)."""
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        F.coalesce(F.col(lang), F.lit("")).alias("lang"),
                        F.coalesce(F.col(source), F.lit("")).alias("source"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words")
                                                 > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = settled(
        text_measures(named).withColumn("base_failed", failed)
        .select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed"), "text-measures")
    sketches = settled(measured.where("NOT base_failed").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.expr(rate)).alias(name)
                                        for name, (rate, _) in RATES.items()]), "rate-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in RATES]]
    quartiles = lambda level: F.struct("n", *[F.kll_sketch_get_quantile_double(name, F.lit(q / 100)).alias(f"{name}_{q}")
                                              for name in RATES for q in (25, 75)]).alias(level)
    by_lang = sketches.groupBy("lang").agg(*merged).select("lang", quartiles("of_lang"))
    overall = sketches.agg(*merged).select(quartiles("of_all"))
    limits = sketches.select("lang", "source", quartiles("own")).join(by_lang, "lang").crossJoin(F.broadcast(overall))

    def pooled(level: str, name: str, wider: Column) -> Column:
        n = F.col(level)["n"]
        return (n * F.col(level)[name] + PRIOR_TEXTS * wider) / (n + PRIOR_TEXTS)

    quartile = lambda name, q: pooled("own", f"{name}_{q}", pooled("of_lang", f"{name}_{q}", F.col("of_all")[f"{name}_{q}"]))
    for name, (_, least) in RATES.items():
        reach = QUARTILE_DISTANCES * F.greatest(quartile(name, 75) - quartile(name, 25), F.lit(least))
        limits = limits.withColumn(name, F.struct((quartile(name, 25) - reach).alias("low"),
                                                  (quartile(name, 75) + reach).alias("high")))
    limits = limits.drop("own", "of_lang", "of_all")
    usual = F.lit(True)
    for name, (rate, _) in RATES.items():
        usual = usual & F.expr(rate).between(F.col(f"{name}.low"), F.col(f"{name}.high"))
    return measured.join(limits, ["lang", "source"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), F.lit(False)).otherwise(usual).alias("kept"))
