"""URL filter: rules first, then a character language model for URLs without a rule.

Rules name a host, with all its subdomains, and a path prefix; the longest that fits
decides. Of the URLs that rules allow and block, most train two smoothed Markov models
over characters, in which each context falls back on the next shorter one as far as its
own counts are few. The rest calibrate them: a URL without a rule is allowed if its
log-likelihood difference per character lies on the allowed side of the midpoint between
the two classes, as measured on URLs that the models haven't seen.

Everything is built-in SQL functions. Null URLs and URLs without ``://`` have an empty
host and path and no rule; they score 0 characters and are allowed. If rules allow or
block nothing in the table, URLs without a rule are allowed. A class of which no URL was
kept for calibration is measured on those it was trained on. Repeated rows are judged
alike, an empty table gives an empty result, other columns are ignored.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import settled

ALLOW, BLOCK = "allow", "block"
CONTEXT = 4  # characters of the longest context, and the padding before a URL
BACKOFF = 4.0  # how many observations the shorter context counts as
CALIBRATION = 5  # one URL in so many is kept for calibration
SALTS = 16  # shares into which the places of a very common character sequence are split


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def sequence_scores(sequences: DataFrame) -> DataFrame:
    """(gram, score): log-likelihood difference of a character after its context.

    ``sequences`` has (gram, allowed, blocked), the counts of each context with its next
    character in both classes. Shorter contexts are sums over longer ones."""
    scores = None
    for size in range(1, CONTEXT + 2):
        grams = sequences.groupBy(F.right("gram", F.lit(size)).alias("gram")).agg(
            F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
        grams = grams.withColumn("context", F.left("gram", F.lit(size - 1)))
        contexts = grams.groupBy("context").agg(F.sum(ALLOW).alias("all_allow"), F.sum(BLOCK).alias("all_block"))
        grams = grams.join(contexts, "context")
        if scores is None:
            shorter = grams.withColumns({"p_allow": F.lit(1 / 256), "p_block": F.lit(1 / 256)})
        else:
            shorter = grams.withColumn("shorter", F.right("gram", F.lit(size - 1))).join(scores, "shorter")
        smoothed = lambda c: (F.col(c) + BACKOFF * F.col(f"p_{c}")) / (F.col(f"all_{c}") + BACKOFF)
        scores = settled(shorter.select(F.col("gram").alias("shorter"), smoothed(ALLOW).alias("p_allow"),
                                        smoothed(BLOCK).alias("p_block")), "url-model")
    return scores.select(F.col("shorter").alias("gram"), F.log(F.col("p_allow") / F.col("p_block")).alias("score"))


def judge_urls(pages: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row."""
    host, path = url_parts(F.col(url))
    judged = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path")).withColumn(
        "found", rule_for(F.col("host"), F.col("path"), rules))
    # equal URLs lie on the same side
    judged = settled(judged.select("page_id", "host", "path", "found.rule", "found.verdict", (
        F.pmod(F.xxhash64("host", "path"), F.lit(CALIBRATION)) == 0).alias("unseen")), "ruled-urls")

    padded = F.concat(F.lit(" " * CONTEXT), F.col("host"), F.col("path"))
    size = F.length("host") + F.length("path")
    grams = F.when(size > 0, F.transform(F.sequence(F.lit(1), size), lambda i: F.substr(padded, i, F.lit(CONTEXT + 1))))
    places = judged.select("page_id", F.when(~F.col("unseen"), F.col("verdict")).alias("verdict"),
                           F.explode(grams).alias("gram"))
    sequences = settled(places.groupBy("gram").agg(
        F.count_if(F.col("verdict") == ALLOW).alias(ALLOW), F.count_if(F.col("verdict") == BLOCK).alias(BLOCK)),
        "url-sequences")
    # every URL may hold the same sequence, so its places are split into shares
    salted = sequence_scores(sequences).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    scored = settled(
        places.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int")).join(salted, ["gram", "salt"])
        .groupBy("page_id").agg(F.avg("score").alias("score")), "url-scores")
    classes = {r["verdict"]: r["score"] for r in judged.where("verdict IS NOT NULL").join(scored, "page_id")
               .groupBy("verdict").agg(F.coalesce(F.avg(F.when(F.col("unseen"), F.col("score"))), F.avg("score")).alias("score"))
               .collect()}
    middle = (classes[ALLOW] + classes[BLOCK]) / 2 if len(classes) == 2 else float("-inf")
    likely = F.when(F.coalesce("score", F.lit(float("inf"))) >= middle, ALLOW).otherwise(BLOCK)
    return judged.join(scored, "page_id", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", likely).alias("verdict"), "score")
