"""Pre-tokenization and subword counting for a Hugging Face ``tokenizer.json``."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from corvane.llm.support.weighted_sums import Occurrences

# Sentinel for any added token, such as EOS. It is invalid UTF-8, so no pre-token collides with it.
_ADDED_TOKEN_MARKER = b"\xff"


class JsonTokenizer:
    """The model sees one pre-token at a time, so a text's count is the sum over its pre-tokens.

    A tokenizer whose added tokens or word marks depend on their surroundings raises ValueError.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._raw = _compile_alternation(
            [token.content for token in added_tokens if not token.normalized]
        )
        self._normal = _compile_alternation(
            [self._normalised(t.content) for t in added_tokens if t.normalized]
        )

        probe = "a  B\n".join(["", *(token.content for token in added_tokens), ""])
        token_counts = self.n_pieces(list(self._pre_tokens(probe)))
        is_additive = sum(token_counts) == len(
            self._tokenizer.encode(probe, add_special_tokens=False)
        )
        if not is_additive or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ):
            raise ValueError(
                "The tokenizer's count of a text is not the sum over its pre-tokens"
            )

    def occurrences(self, texts: pa.Array) -> Occurrences:
        """Return the dictionary-encoded pre-tokens of a batch. Null texts have none."""
        vocab: dict[bytes, int] = {}
        codes = [
            np.array(
                [vocab.setdefault(key, len(vocab)) for key in self._pre_tokens(text)],
                int,
            )
            for text in texts.fill_null("").to_pylist()
        ]
        lengths = np.array([len(text_codes) for text_codes in codes])
        row_indices = np.repeat(np.arange(len(texts)), lengths)
        return Occurrences(
            pa.array(list(vocab), pa.binary()), row_indices, np.hstack(codes), lengths
        )

    def n_pieces(self, keys: list[bytes]) -> list[int]:
        """Return the number of tokens in each pre-token."""
        tokenize = self._tokenizer.model.tokenize
        return [
            1 if key == _ADDED_TOKEN_MARKER else len(tokenize(key.decode()))
            for key in keys
        ]

    def _normalised(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _pre_tokens(self, text: str) -> Iterator[bytes]:
        """Yield a marker per added token, then the pre-tokens between them (not in text order)."""
        normalized = map(self._normalised, self._raw.split(text))
        segments = [
            segment for part in normalized for segment in self._normal.split(part)
        ]
        yield from [_ADDED_TOKEN_MARKER] * (len(segments) - 1)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            raise ValueError("The tokenizer does not split texts into pre-tokens")
        for segment in filter(None, segments):
            yield from (
                word.encode() for word, _ in pre_tokenizer.pre_tokenize_str(segment)
            )


def _compile_alternation(strings: list[str]) -> re.Pattern[str]:
    """Compile a leftmost-longest regex for ``strings``. It never matches if the list is empty."""
    return re.compile(
        "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
    )
