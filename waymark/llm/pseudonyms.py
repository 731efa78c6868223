"""Replace PII with format-preserving pseudonyms.

A pseudonym depends only on the value and a secret key. Equal values therefore map consistently across documents and
runs, with no lookup table, no shuffle and no state to lose if an executor fails.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.feistel import FeistelCycle
from waymark.llm.personal_formats import PII_FORMATS
from waymark.llm.rows import wrap_rows, unwrap_rows

PII_KINDS = frozenset(fmt.kind for fmt in PII_FORMATS)

# Every PII format contains one of these characters, and none spans multiple lines.
_PREFILTER_PATTERN = "[0-9@]"
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]
)
_REWRITE_RESULT_TYPE = pa.struct(
    [("text", pa.binary()), ("spans", pa.list_(_SPAN_TYPE))]
)


class Pseudonymizer:
    """Pseudonymizes individual texts, or restores the original values if ``reverse`` is set."""

    def __init__(
        self, key: bytes, kinds: Collection[str] = PII_KINDS, reverse: bool = False
    ):
        if not key or not kinds or not PII_KINDS.issuperset(kinds):
            raise ValueError(f"give a key and some of the kinds {sorted(PII_KINDS)}")
        self._key, self._steps = key, -1 if reverse else 1
        self._formats = [
            (fmt, re.compile(fmt.pattern, re.ASCII))
            for fmt in PII_FORMATS
            if fmt.kind in kinds
        ]
        combined_pattern = re.sub(
            r"\?P<\w+>", "", "|".join(fmt.pattern for fmt, _ in self._formats)
        )
        self._any_format = re.compile(
            rf"(?<![A-Za-z\d])(?:{combined_pattern})", re.ASCII
        )
        self._clue = re.compile(_PREFILTER_PATTERN)

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the rewritten text and the ``(kind, start, length)`` of each pseudonym in it."""
        parts = []
        spans = []
        input_offset = 0
        output_offset = 0
        for kind, match, pseudonym in self._values(text):
            output_offset += match.start() - input_offset
            parts += [text[input_offset : match.start()], pseudonym]
            spans.append((kind, output_offset, len(pseudonym)))
            input_offset = match.end()
            output_offset = output_offset + len(pseudonym)
        return "".join(parts) + text[input_offset:], spans

    def _values(self, text: str) -> Iterator[tuple[str, re.Match, str]]:
        for position, end in self._lines_with_clues(text):
            while candidate := self._any_format.search(text, position, end):
                position = candidate.start() + 1
                for fmt, pattern in self._formats:
                    match = pattern.match(text, candidate.start(), end)
                    if match and (pseudonym := fmt.rewrite(match, self._permute)):
                        yield fmt.kind, match, pseudonym
                        position = match.end()
                        break

    def _lines_with_clues(self, text: str) -> Iterator[tuple[int, int]]:
        end = 0
        while prefilter_match := self._clue.search(text, end):
            end = text.find("\n", prefilter_match.start()) + 1 or len(text)
            yield text.rfind("\n", 0, prefilter_match.start()) + 1, end

    def _permute(
        self, tweak: str, components: Sequence, domains: Sequence[Sequence]
    ) -> list:
        """Encode the components as a mixed-radix integer, apply the keyed permutation and decode the result."""
        encoded = 0
        radices = [len(domain) for domain in domains]
        for component, domain in zip(components, domains):
            encoded = encoded * len(domain) + domain.index(component)
        encoded = FeistelCycle(self._key, f"{tweak} {radices}", prod(radices)).step(
            encoded, self._steps
        )
        permuted = []
        for domain in reversed(domains):
            encoded, index = divmod(encoded, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] = PII_KINDS,
    text_col: str = "text",
    reverse: bool = False,
) -> DataFrame:
    """Pseudonymize PII in the text and add ``pseudonyms``, the ``(kind, start, length)`` of each replacement.

    Card numbers (Luhn), IBANs (mod 97), Social Security numbers, phone numbers, IPv4 addresses, dates from 1900 to
    2099 and email local parts are each replaced with a different valid value in the same format. Matches that fail
    validation and all other text are unchanged. Slash-separated dates are parsed month first where possible.
    ``reverse`` undoes a run with the same key, except where a rewritten date is ambiguous.

    ``start`` is a zero-based character offset. Null and empty texts are unchanged and have no pseudonyms. Each row is
    processed independently, in time linear in its length, and other columns pass through.
    """
    pseudonymizer = Pseudonymizer(key, kinds, reverse)

    def rewrite_bytes(raw: bytes) -> tuple:
        text, spans = pseudonymizer.rewrite(raw.decode(errors="surrogateescape"))
        return text.encode(errors="surrogateescape") if spans else None, spans

    @F.arrow_udf("text binary, spans array<struct<kind string, start int, length int>>")
    def rewrite(texts: pa.Array) -> pa.Array:
        return pa.array(
            [rewrite_bytes(raw.as_py() or b"") for raw in texts], _REWRITE_RESULT_TYPE
        )

    text = F.col(text_col)
    rows = wrap_rows(
        docs,
        result=rewrite(F.when(text.rlike(_PREFILTER_PATTERN), text.cast("binary"))),
    )
    new_text = F.coalesce(F.col("result.text").cast("string"), F.col("row")[text_col])
    return unwrap_rows(rows, **{text_col: new_text}, pseudonyms=F.col("result.spans"))
