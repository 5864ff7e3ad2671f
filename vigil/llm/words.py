"""Results per distinct word, kept between batches by each Python worker."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

REMEMBERED_WORDS, REMEMBERED_CHARACTERS = 400_000, 1 << 25
RUN_CHARACTERS = 1 << 20


class WordMemory(dict):
    """word -> result. ``compute`` takes the distinct words that aren't known yet.

    A full memory starts anew, so its size grows neither with the texts nor with long words."""

    characters = 0

    def compute(self, words: list[str]) -> Iterable[tuple[str, object]]:
        raise NotImplementedError

    def learn(self, words: Iterable[str]) -> None:
        distinct = set(words)
        new = [w for w in distinct if w not in self]
        size = sum(map(len, new))
        if len(self) + len(new) > REMEMBERED_WORDS or self.characters + size > REMEMBERED_CHARACTERS:
            self.clear()
            new = list(distinct)
            self.characters, size = 0, sum(map(len, new))
        self.characters += size
        self.update(self.compute(new))


def text_runs(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Consecutive texts, about a million characters at a time; null becomes empty."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= RUN_CHARACTERS:
            yield run
            run, size = [], 0
    if run:
        yield run
