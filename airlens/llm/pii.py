"""Format-preserving pseudonymisation of personally identifiable information (PII).

Card numbers, IBANs, social security numbers, phone numbers, IP addresses and dates are validated first to avoid false
positives such as order numbers. A keyed permutation then maps each to another valid value. The same applies to email
addresses, passwords in URLs, and secrets of any length with a label or a well-known prefix. The mapping is one-to-one
and deterministic across documents, needs no lookup table or shuffle, and is reversible by anyone with the secret.
Names and street addresses have no fixed format and are not detected.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airlens.llm.feistel import FeistelCipher
from airlens.llm.pii_formats import PII_FORMATS, PII_PREFILTER_PATTERN
from airlens.llm.workers import SMALL_SLICE_SIZE, with_computed_columns

_RESULT_SCHEMA = (
    "text string, pii_spans array<struct<kind: string, start: int, end: int>>"
)


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII throughout the ``text`` column with pseudonyms and add a ``pii_spans`` column.

    Each span holds the PII ``kind`` and its ``start`` and exclusive ``end`` as code point offsets into the new text.
    Text outside the spans is unchanged. Null and empty texts pass through with no spans. Duplicate rows get identical
    results, and empty input gives empty output. Other columns are preserved unless they share an output column's name.
    """
    return _permute_documents(docs, secret, backwards=False)


def depseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse :func:`pseudonymise`. Date values are restored, but their zero padding or month format may differ."""
    return _permute_documents(docs, secret, backwards=True)


def permute_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with PII replaced, and the ``(kind, start, end)`` span of each replacement in it."""
    segments, spans, output_length = [], [], 0
    for line in text.splitlines(keepends=True):
        cursor = 0
        for start, end, kind, pseudonym in (
            _find_replacements(line, cipher)
            if PII_PREFILTER_PATTERN.search(line)
            else ()
        ):
            segments += line[cursor:start], pseudonym
            output_length += start - cursor + len(pseudonym)
            spans.append((kind, output_length - len(pseudonym), output_length))
            cursor = end
        segments.append(line[cursor:])
        output_length += len(line) - cursor
    return "".join(segments), spans


def _find_replacements(
    line: str, cipher: FeistelCipher
) -> list[tuple[int, int, str, str]]:
    """Return the sorted, non-overlapping ``(start, end, kind, pseudonym)`` replacements for a line.

    An invalid or overlapping match may hide a valid one, so the search resumes inside rejected matches.
    """
    replacements = []
    replaced_mask = bytearray(len(line))
    for kind, pattern, permute_value in PII_FORMATS:
        position = 0
        while match := pattern.search(line, position):
            start, end = match.span(match.lastindex)
            position = match.start() + 1
            if (
                not any(replaced_mask[start:end])
                and (pseudonym := permute_value(line[start:end], cipher)) is not None
            ):
                replacements.append((start, end, kind, pseudonym))
                replaced_mask[start:end] = b"\x01" * (end - start)
                position = end
    return sorted(replacements)


def _permute_documents(docs: DataFrame, secret: str, backwards: bool) -> DataFrame:
    if not secret:
        raise ValueError("Pseudonyms need a secret")
    cipher = FeistelCipher(secret.encode(), backwards)

    def permute_batch(texts: pa.Array) -> list:
        candidate_mask = pc.match_substring_regex(
            texts, PII_PREFILTER_PATTERN.pattern
        ).to_pylist()
        pairs = zip(texts.to_pylist(), candidate_mask)
        return list(
            zip(
                *(
                    permute_text(text, cipher) if is_candidate else (text, [])
                    for text, is_candidate in pairs
                )
            )
        )

    return with_computed_columns(
        docs, "text", permute_batch, _RESULT_SCHEMA, slice_size=SMALL_SLICE_SIZE
    )
