"""Secret scan: finds credentials in texts and tells live ones from copied examples.

Three kinds are found by their form alone: values assigned to a name such as ``password``,
access keys, and long hexadecimal strings. Long strings of mixed letters and digits are only
suspects. Who has a candidate decides the rest: its hash is counted over all texts by distinct
repositories and owners. An example from a manual is copied far and wide, while a live
credential stays with its owner. A suspect counts as a secret only if it stays with few owners
and doesn't overlap a secret known by its form.

Everything is built-in SQL functions. Candidates travel as hashes, never as text. Hashes that
make up a thousandth of all candidates or more, a thousand at most, are joined by broadcast,
so that one secret in every text doesn't end up in one task.

Null, empty and blank texts have no secrets. A null owner counts as an owner of its own. Rows
that repeat an id have results of their own, an empty table an empty result, other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import settled

# Kinds in the order of equal starts: pattern, group with the secret itself, its least length.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNED, 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    "mixed": (r"(?<![\w-])(?=[\w-]*[0-9])(?=[\w-]*[a-z])(?=[\w-]*[A-Z])[\w-]{24,}", 0, 24),
}
SUSPECT = "mixed"
MOST_OWNERS = 2
HOT_SHARE = 1000  # a hash is hot if it is more than one in so many candidates


def candidates(text: Column, kind: str) -> Column:
    """(start, nth, end, kind, hash) of each match, in characters from 0."""
    pattern, group, least = KINDS[kind]
    nth = list(KINDS).index(kind)
    found = F.struct(F.split(text, pattern, -1).alias("between"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"))

    def placed(f: Column) -> Column:
        steps = F.zip_with(f["between"], f["whole"], lambda a, b: F.struct(F.length(a).alias("gap"), F.length(b).alias("size")))
        starts = F.aggregate(
            F.slice(steps, 1, F.size(f["whole"])), F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
            lambda a, s: F.struct((a["at"] + s["gap"] + s["size"]).alias("at"),
                                  F.concat(a["starts"], F.array(a["at"] + s["gap"])).alias("starts")), lambda a: a["starts"])
        spans = F.zip_with(F.arrays_zip(starts.alias("start"), f["whole"].alias("whole")), f["secret"], lambda s, secret: F.struct(
            s["start"].alias("start"), F.lit(nth).alias("nth"), (s["start"] + F.length(s["whole"])).alias("end"),
            F.lit(kind).alias("kind"), F.when(F.length(secret) >= least, F.sha2(secret, 256)).alias("hash")))
        return F.filter(spans, lambda s: s["hash"].isNotNull())

    spans = F.element_at(F.transform(F.array(found), placed), 1)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(
        "array<struct<start:int,nth:int,end:int,kind:string,hash:string>>"))


def ownership(found: DataFrame) -> DataFrame:
    """(hash, owners, repositories, n) of candidates (hash, owner, repository)."""
    repositories = found.groupBy("hash", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
    owners = repositories.groupBy("hash", "owner").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("repositories"))
    return owners.groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"),
                                      F.sum("n").alias("n"))


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id", most_owners: int = MOST_OWNERS) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs``.

    ``secrets`` is an array of (start, nth, end, kind, live, owners, repositories) in order of
    place. ``live`` is true if no more than ``most_owners`` owners have the secret."""
    whole = F.coalesce(F.col(text), F.lit(""))
    spotted = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                          F.col(repository).cast("string").alias("repository"),
                          F.concat(*[candidates(whole, kind) for kind in KINDS]).alias("found"))
    # the number of a row is fixed once it is written
    spotted = settled(spotted.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    known = F.filter("found", lambda s: s["kind"] != SUSPECT)
    apart = F.filter("found", lambda s: (s["kind"] != SUSPECT) | ~F.exists(
        known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    each = spotted.where(F.size("found") > 0).select(
        "row", "doc_id", "owner", "repository", F.explode(apart).alias("s")).select("*", "s.*").drop("s")
    counted = settled(ownership(each), "secret-owners")
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hot = F.col("n") * HOT_SHARE > total
    widely = each.join(F.broadcast(counted.where(hot)), "hash")
    others = each.join(F.broadcast(counted.where(hot).select("hash")), "hash", "left_anti").join(counted.where(~hot), "hash")
    judged = widely.unionByName(others).withColumn("live", F.col("owners") <= most_owners).where(
        F.col("live") | (F.col("kind") != SUSPECT))
    secret = F.struct("start", "nth", "end", "kind", "live", "owners", "repositories")
    with_secrets = judged.groupBy("row").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    none = F.array().cast(with_secrets.schema["secrets"].dataType)
    return (spotted.where(F.size("found") > 0).select("row", "doc_id").join(with_secrets, "row", "left")
            .select("doc_id", F.coalesce("secrets", none).alias("secrets"))
            .union(spotted.where(F.size("found") == 0).select("doc_id", none.alias("secrets"))))
