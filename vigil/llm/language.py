"""Language identification by compression.

For each language, passages from a bounded sample of labelled texts become a raw-content
zstandard dictionary. A passage may lie anywhere in its text, so neither what many texts
begin with nor a very long text fills the dictionary. A text is compressed in blocks with every language's dictionary, and the
language that gives the fewest bytes wins. If the runner-up is nearly as small, the
prediction is marked as rejected.

Null texts and texts without a letter get ``und``, score 0 and are rejected, as is every
text if no labelled text was given. Rows without a language aren't learnt from. Repeated
rows give repeated results, an empty table an empty one. Columns other than the id, the
text and the language are ignored.
"""

from __future__ import annotations

import re

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
NO_LETTERS = re.compile(r"[\W\d_]+")
SAME_WORD = re.compile(rb"(?<![^ ])([^ ]+ )\1+")
SAMPLED_TEXTS, SAMPLED_CHARACTERS = 120, 1500
BLOCK_BYTES = 8192
LEVEL = 3


def letters(text: str) -> bytes:
    """The words of a text: tables, lists and symbols look alike in all languages.

    A word said many times in a row counts once, or its repeats would fill the samples."""
    return SAME_WORD.sub(rb"\1", NO_LETTERS.sub(" ", text.lower()).encode() + b" ")


def language_samples(labelled: DataFrame, texts: int = SAMPLED_TEXTS,
                     characters: int = SAMPLED_CHARACTERS) -> dict[str, bytes]:
    """Passages of ``characters`` characters from at most ``texts`` texts for each language.

    The id draws the place of a passage. A shorter text is taken whole.
    Spark keeps the first rows of each language per task before it shuffles them."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    start = 1 + F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.greatest(F.length("text") - characters, F.lit(0)) + 1)
    rows = (labelled.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
            .select("lang", "doc_id", F.substr("text", start.cast("int"), F.lit(characters)).alias("text"))
            .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= texts))
    samples: dict[str, bytes] = {}
    for row in rows.orderBy("lang", "nth").collect():
        samples[row["lang"]] = samples.get(row["lang"], b"") + letters(row["text"])
    return samples


class Compressors:
    """One compressor for each language."""

    def __init__(self, samples: dict[str, bytes]):
        self.by_language = {}
        for lang, sample in samples.items():
            content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.by_language[lang] = zstandard.ZstdCompressor(
                dict_data=content, write_checksum=False, write_content_size=False, write_dict_id=False)

    def best(self, text: str | None) -> tuple[str, float]:
        """The language that compresses ``text`` best, and by which share it beats the next."""
        if not text or not self.by_language or not LETTER.search(text):
            return UNDETERMINED, 0.0
        data = letters(text)
        blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self.by_language.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def identify_languages(docs: DataFrame, labelled: DataFrame, narrow: float = 0.003, doc_id: str = "doc_id",
                       text: str = "text", sampled_texts: int = SAMPLED_TEXTS,
                       sampled_characters: int = SAMPLED_CHARACTERS) -> DataFrame:
    """(doc_id, lang_pred, score, rejected); ``labelled`` has doc_id, text and lang.

    ``score`` is the share by which the best language beats the next one, and margins
    under ``narrow`` are rejected. The dictionaries learn from ``sampled_texts`` texts of a
    language at most, and from a passage of ``sampled_characters`` in each."""
    samples = language_samples(labelled, sampled_texts, sampled_characters)
    made: list[Compressors] = []

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(Compressors(samples))
        return pd.DataFrame([made[0].best(t) for t in texts], columns=["lang_pred", "score"])

    # Spark would compress every text again for a filter on the result, unless told that results may differ
    predict = predict.asNondeterministic()
    return (docs.select(F.col(doc_id).alias("doc_id"), predict(text).alias("p")).select("doc_id", "p.*")
            .withColumn("rejected", (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < narrow)))
