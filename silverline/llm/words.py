"""Numbers for the distinct words that a task meets."""

from __future__ import annotations


class WordNumbers(dict):
    """Numbers words in the order they are first looked up; ``new`` holds those not yet dealt with."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def keep_first(self, count: int) -> None:
        """Forget all words but the first ``count``; common words come early."""
        while len(self) > count:
            self.popitem()

    def take_new(self) -> list[str]:
        """The words numbered since the last call, in order."""
        new, self.new = self.new, []
        return new
