"""Load pretrained tokenizer files. Each file is read once, and the data that tasks need is broadcast."""

import os
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

_WORD_START_PREFIX = "\N{LOWER ONE EIGHTH BLOCK}"
_CONTINUATION_PREFIX = "##"


class Vocabulary(NamedTuple):
    """A subword vocabulary, split into word-initial and continuation pieces."""

    initial: frozenset[str]
    continuing: frozenset[str]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary from a SentencePiece ``.model``, or a file with one piece per line and ``##`` on continuations.

    SentencePiece can emit a standalone word-start marker before any character, so single characters also start words.
    """
    if not path.endswith(".model"):
        pieces = Path(path).read_text(encoding="utf-8").split()
        continuing = {
            piece for piece in pieces if piece.startswith(_CONTINUATION_PREFIX)
        }
        return Vocabulary(
            frozenset(pieces) - continuing,
            frozenset(p.removeprefix(_CONTINUATION_PREFIX) for p in continuing),
        )
    model = SentencePieceProcessor(model_file=path)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = [model.id_to_piece(i) for i in regular_ids]
    continuing = frozenset(
        piece for piece in pieces if not piece.startswith(_WORD_START_PREFIX)
    )
    initial = frozenset(
        p.removeprefix(_WORD_START_PREFIX)
        for p in pieces
        if p.startswith(_WORD_START_PREFIX) or len(p) == 1
    )
    return Vocabulary(initial, continuing)
