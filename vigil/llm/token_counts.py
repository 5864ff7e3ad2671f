"""Token counts under a unigram model, computed once per shared word beginning.

Texts are split at white space. The distinct words of a batch are walked in order, which
visits their trie depth first: the best score and token count up to every depth of the
current path are kept, and a word only adds what lies below its common beginning with
the word before. The counts at the words' ends are remembered for later batches.

The pieces come from a sentencepiece model file, their probabilities from the texts
themselves. All pieces start out alike; each round then splits every distinct word of all
texts as is likeliest so far and takes the shares of the pieces, weighed by how often the
word occurs, as the next probabilities. Characters that no piece covers count as their
UTF-8 bytes, which are alike.

Null, empty and blank texts have no words and no tokens. Repeated rows give repeated
results, an empty table an empty one. Columns other than the id and text are ignored.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import settled
from vigil.llm.words import REMEMBERED_WORDS, WordMemory, text_runs

WORD_START = "▁"
BYTES = ""  # stands for all byte tokens among the pieces


@dataclass(frozen=True)
class Unigrams:
    """Log-probabilities of pieces, and of a single byte."""

    pieces: dict[str, float]
    byte: float


class WordCounts(WordMemory):
    """Words -> number of tokens."""

    def __init__(self, model: Unigrams):
        super().__init__()
        # endings of pieces that are no pieces themselves can't score, but a longer one may
        self.endings = {piece[at:]: -math.inf for piece in model.pieces for at in range(1, len(piece))} | model.pieces
        self.byte_score = model.byte

    def walk(self, words: list[str]) -> Iterator[tuple[str, list[float], list[int], list[int]]]:
        """Each word with the scores, token counts and last tokens' starts up to every depth.

        Inserts ``words`` in order: one forward step for each node of their trie. The start of
        a character that counts as bytes is given as -1."""
        path, scores, counts, starts, endings, byte_score = "", [0.0], [0], [0], self.endings, self.byte_score
        for word in sorted([WORD_START + w for w in words]):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1:], counts[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                character = word[end - 1]
                size = 1 if character < "\x80" else len(character.encode())
                best, tokens, last = scores[end - 1] + size * byte_score, counts[end - 1] + size, -1
                for start in range(end - 1, -1, -1):
                    score = endings.get(word[start:end])
                    if score is None:
                        break
                    if scores[start] + score > best:
                        best, tokens, last = scores[start] + score, counts[start] + 1, start
                scores.append(best)
                counts.append(tokens)
                starts.append(last)
            yield word, scores, counts, starts
            path = word

    def compute(self, words: list[str]) -> Iterator[tuple[str, int]]:
        for word, _, counts, _ in self.walk(words):
            yield word[1:], counts[-1]


def equal_pieces(model_path: str) -> Unigrams:
    """The pieces of a model file, all of them and the bytes equally likely."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    size = model.get_piece_size()
    return Unigrams({model.id_to_piece(i): -math.log(size) for i in range(size)
                     if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}, -math.log(size))


def word_table(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each distinct word occurs in all texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        rows = lambda: pd.DataFrame({"word": list(found), "n": list(found.values())}, dtype=object)
        for batch in batches:
            for run in text_runs(batch["text"]):
                for whole in run:
                    found.update(whole.split())
                if len(found) > REMEMBERED_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select(F.col(text).alias("text")).mapInPandas(counted, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def relearnt(words: DataFrame, model: Unigrams) -> tuple[Unigrams, float]:
    """The model that fits the likeliest splits of ``words`` (word, n), and the log-likelihood
    of those splits under ``model``. The driver gets one row for each piece that is used."""

    def used(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, pieces, likelihood = WordCounts(model), Counter(), 0.0
        for batch in batches:
            times = dict(zip(batch["word"], batch["n"].tolist()))
            for word, scores, _, starts in known.walk(list(times)):
                n, end = times[word[1:]], len(word)
                likelihood += n * scores[-1]
                while end:
                    start = starts[end]
                    if start < 0:
                        start = end - 1
                        pieces[BYTES] += n * len(word[start].encode())
                    else:
                        pieces[word[start:end]] += n
                    end = start
        yield pd.DataFrame({"piece": [*pieces, None], "n": [*map(float, pieces.values()), likelihood]}, dtype=object)

    rows = words.mapInPandas(used, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    counts = {r["piece"]: r["n"] for r in rows}
    likelihood = counts.pop(None, 0.0)
    total = sum(counts.values())
    if not total:
        return model, likelihood
    # no word of these texts needs a piece without a share; a byte keeps one for other texts
    size = counts.pop(BYTES, 0.0) or 1.0
    return Unigrams({p: math.log(n / total) for p, n in counts.items()}, math.log(size / total / 256)), likelihood


def token_counts(docs: DataFrame, model_path: str | None = None, doc_id: str = "doc_id", text: str = "text",
                 rounds: int = 3) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every whole text, under a model learnt in ``rounds``."""
    model = equal_pieces(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = settled(word_table(docs, text), "word-table")
    for _ in range(rounds):
        model, _ = relearnt(words, model)
    made: list[WordCounts] = []

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(WordCounts(model))
        known, rows = made[0], []
        for run in text_runs(texts):
            split = [text.split() for text in run]
            known.learn(word for words in split for word in words)
            rows += [(len(words), sum(map(known.__getitem__, words))) for words in split]
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return docs.select(F.col(doc_id).alias("doc_id"), count(text).alias("c")).select("doc_id", "c.*")
