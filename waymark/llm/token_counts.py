"""Count greedy WordPiece tokens in linear time, without materializing the tokens."""

import struct
from collections import deque

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.rows import wrap_rows, unwrap_rows
from waymark.llm.sharing import broadcast_with_code
from waymark.llm.tokenizer_files import Vocabulary
from waymark.llm.word_memo import WordCache

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# Each ASCII symbol or Unicode punctuation mark is a separate word; other words are delimited by whitespace.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION}]|[^{_PUNCTUATION}\p{{White_Space}}]+")

# Trie roots for word-initial and continuation pieces, and the sentinel for a missing failure link.
_INITIAL, _CONTINUING, _STUCK = 0, 1, -1


class LongestMatchAutomaton:
    """A vocabulary trie with failure links (LinMaxMatch; Song et al., 2021) that stores failure pops only as counts.

    When the next character has no transition, greedy matching would emit ``pops[node]`` pieces from the start of the
    node's string and resume at ``fail[node]``. Both are precomputed, so no character is read twice.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_INITIAL, piece) for piece in vocabulary.initial}
        terminal_nodes |= {
            self._insert(_CONTINUING, piece) for piece in vocabulary.continuing
        }
        self._fail, self._pops = [_STUCK] * len(self._edges), [0] * len(self._edges)
        queue = deque([_INITIAL, _CONTINUING])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._fail[node], self._pops[node] = _CONTINUING, 1
                else:
                    self._fail[node], self._pops[node] = self._read(
                        character, self._fail[parent], self._pops[parent]
                    )
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return a word's token count under greedy longest-match-first tokenization, or ``None`` if matching fails."""
        node, n_tokens = self._read(word, _INITIAL, 0)
        while node not in (_CONTINUING, _STUCK):
            node, n_tokens = self._fail[node], n_tokens + self._pops[node]
        return None if node == _STUCK else n_tokens

    def _read(self, characters: str, node: int, n_tokens: int) -> tuple[int, int]:
        edges = self._edges
        fail = self._fail
        pops = self._pops
        for character in characters:
            while node != _STUCK and character not in edges[node]:
                node, n_tokens = fail[node], n_tokens + pops[node]
            if node == _STUCK:
                break
            node = edges[node][character]
        return node, n_tokens

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, computed on each document's full text without normalization.

    A word that greedy matching cannot tokenize is unknown and counts as one token. Words may have any length. Null and
    empty texts have zero counts. Rows are processed independently, without a shuffle, and other columns pass through.
    """
    automaton = LongestMatchAutomaton(vocabulary)

    def compute_counts(span: str) -> bytes:
        token_counts = [automaton.count(word) for word in _WORD_PATTERN.findall(span)]
        return struct.pack(
            "3I",
            len(token_counts),
            sum(n or 1 for n in token_counts),
            token_counts.count(None),
        )

    broadcast_cache = broadcast_with_code(docs.sparkSession, WordCache(compute_counts))

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        totals = np.zeros((len(COUNT_COLUMNS), len(texts)), np.int64)
        for row_idx, raw_text in enumerate(texts):
            totals[:, row_idx] = (
                np.frombuffer(broadcast_cache.value(raw_text.as_py() or b""), np.uint32)
                .reshape(-1, 3)
                .sum(axis=0)
            )
        return pa.StructArray.from_arrays(list(totals), COUNT_COLUMNS)

    wrapped = wrap_rows(docs, counts=count_tokens_udf(F.col(text_col).cast("binary")))
    return unwrap_rows(
        wrapped, **{name: F.col("counts")[name] for name in COUNT_COLUMNS}
    )
