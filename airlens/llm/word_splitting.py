"""The normalization and pre-tokenization steps of a ``tokenizer.json``, which run before the BPE merges."""

import functools
import json
import unicodedata
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

# The built-in regex of the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN1_ALNUM_PATTERN = regex.compile(r"(?V1)[[^\x00-\xff]&&[\p{L}\p{M}\p{N}]]")


class WordSplitter:
    """Normalize text and split it into words. Raises ``ValueError`` if the config contains unsupported steps.

    Whether a recently added character is a letter or has a lowercase mapping depends on the Unicode version. The rare
    texts with such characters fall back to the ``tokenizers`` package, whose Unicode tables define the reference
    behaviour. The fallback tokenizer is loaded without a vocabulary.
    """

    def __init__(self, config: dict):
        self._steps = _build_normalizer_steps(config["normalizer"])
        self._words = regex.compile(_get_pre_tokenizer_pattern(config["pre_tokenizer"]))
        config_without_vocab = {
            **config,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._definitive = Tokenizer.from_str(json.dumps(config_without_vocab))

    def split(self, text: str) -> list[str]:
        if not text.isascii() and any(
            map(
                _is_unicode_version_dependent,
                set(_NON_LATIN1_ALNUM_PATTERN.findall(text)),
            )
        ):
            normalizer = self._definitive.normalizer
            pre_tokenizer = self._definitive.pre_tokenizer
            pre_tokens = pre_tokenizer.pre_tokenize_str(
                text if normalizer is None else normalizer.normalize_str(text)
            )
            return [bytes_of(token).decode() for token, _ in pre_tokens]
        for step in self._steps:
            text = step(text)
        return self._words.findall(text, concurrent=False)


@functools.cache
def byte_characters() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Visible Latin-1 maps to itself; the rest start at U+0100."""
    visible_bytes = [
        value for value in range(256) if chr(value).isprintable() and value != ord(" ")
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {chr(value): value for value in visible_bytes} | {
        chr(256 + offset): value for offset, value in enumerate(remapped_bytes)
    }


def bytes_of(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    byte_values = list(map(byte_characters().get, token))
    return token.encode() if None in byte_values else bytes(byte_values)


def _is_unicode_version_dependent(character: str) -> bool:
    return (
        unicodedata.ucd_3_2_0.category(character) != unicodedata.category(character)
        or not character.isprintable()
    )


def _build_normalizer_steps(normalizer: dict | None) -> list[Callable[[str], str]]:
    match normalizer:
        case None:
            return []
        case {"type": "Sequence", "normalizers": children}:
            return [
                step for child in children for step in _build_normalizer_steps(child)
            ]
        case {"type": "NFC" | "NFD" as form}:
            return [functools.partial(unicodedata.normalize, form)]
        case {"type": "Lowercase"}:
            # ``tokenizers`` lowercases each character independently, so the final-sigma rule does not apply.
            return [lambda text: text.replace("Σ", "σ").lower()]
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": replacement}:
            return [
                functools.partial(
                    regex.compile(pattern).sub,
                    replacement.replace("\\", r"\\"),
                    concurrent=False,
                )
            ]
    raise ValueError(f"The normaliser {normalizer} is not supported")


def _get_pre_tokenizer_pattern(pre_tokenizer: dict | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"The pre-tokenizer {pre_tokenizer} is not supported")
