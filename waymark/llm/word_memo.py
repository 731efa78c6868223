"""Memoize per-word computations so that they run once per distinct word."""

from collections.abc import Callable

# A full cache uses about 75 MB of a Python worker's memory.
MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 48


class WordCache(dict):
    """A bounded cache of ``compute`` results for words delimited by ASCII whitespace.

    Frequent words tend to appear early, so a full cache stops growing instead of evicting entries. Its contents never
    affect results. When broadcast, one cache is shared by all the tasks on a worker.
    """

    def __init__(
        self, compute: Callable[[str], bytes], max_words: int = MAX_CACHED_WORDS
    ):
        super().__init__()
        self._compute = compute
        self._max_words = max_words

    def __missing__(self, word: bytes) -> bytes:
        result = self._compute(word.decode(errors="replace"))
        if len(self) < self._max_words and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = result
        return result

    def __call__(self, text: bytes) -> bytes:
        """Return the results for all words in a UTF-8 text, concatenated in order."""
        return b"".join(map(self.__getitem__, text.split()))
