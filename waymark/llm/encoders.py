"""Encode text with a pretrained tokenizer, using a per-word cache to avoid the cost of tokenizing whole texts.

Many tokenizers split on whitespace, discard it, and encode each word independently. Their output can be cached per
word, and purely alphabetic words can go directly to the model. A probe text determines which optimizations apply.
"""

import re
import struct
from collections.abc import Callable, Iterator, Sequence

from tokenizers import Tokenizer

from waymark.llm.word_memo import WordCache

ID_BYTES = 4

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
# ASCII punctuation, excluding characters that start a contraction or a special token.
_TRAILING_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
_PROBE_TEXT = f" Two  words,\tit's 12\n\nlines. Déjà{_TRAILING_PUNCTUATION} {_LATIN_LETTERS[:100]} "


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def load_encoder(tokenizer_file: str) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text in :func:`pack_ids` format, without adding special tokens."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    for cached_encoder in _iter_cached_encoders(tokenizer, encode):
        if cached_encoder(_PROBE_TEXT.encode()) == encode(_PROBE_TEXT):
            return cached_encoder
    return lambda text: encode(text.decode(errors="replace"))


def _iter_cached_encoders(
    tokenizer: Tokenizer, encode: Callable[[str], bytes]
) -> Iterator[WordCache]:
    """Yield candidate encoders that cache per word, fastest first."""
    if tokenizer.normalizer and tokenizer.pre_tokenizer:
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        pre_tokenized = {
            letter: pre_tokenize(normalize(letter)) for letter in _LATIN_LETTERS
        }
        translation_table = {
            ord(letter): parts[0][0]
            for letter, parts in pre_tokenized.items()
            if len(parts) == 1
        }
        letters_pattern = re.compile(f"[{''.join(map(chr, translation_table))}]+")
        model = tokenizer.model
        punctuation_cache = WordCache(encode, max_words=1 << 12)

        def encode_word(word: str) -> bytes:
            letters = word.rstrip(_TRAILING_PUNCTUATION)
            if not letters_pattern.fullmatch(letters):
                return encode(word)
            ids = [
                token.id
                for token in model.tokenize(letters.translate(translation_table))
            ]
            return pack_ids(ids) + punctuation_cache[word[len(letters) :].encode()]

        yield WordCache(encode_word)
    yield WordCache(encode)
