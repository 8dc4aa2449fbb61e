"""Convert text to token IDs with the ``tokenizers`` library inside a Spark task."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from string import ascii_letters, ascii_lowercase

from tokenizers import Tokenizer

from logloom.llm.workers import WordCache

BYTES_PER_TOKEN_ID = 4

_PLAIN_WORD = re.compile(rb"([A-Za-z]+)([.,]?)")
_PRE_TOKEN_CACHE_SIZE = 100_000


def build_text_tokeniser(
    tokenizer_json: bytes, by_word: bool, memo_bytes: int | None = None
) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text as token IDs packed by :func:`ids_to_bytes`.

    No special tokens are added and the output is not truncated.

    :param by_word: cache token IDs per word; only valid if the tokenizer discards whitespace
    :param memo_bytes: approximate memory limit for the word cache
    """
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        return lambda text: ids_to_bytes(_encode_text(tokenizer, text))
    cache = WordCache(_build_word_tokeniser(tokenizer), memo_bytes)
    return lambda text: cache.encode_all(text.split())


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Pack token IDs as unsigned little-endian integers of :data:`BYTES_PER_TOKEN_ID` bytes each."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_word_tokeniser(tokenizer: Tokenizer) -> Callable[[list[bytes]], list[bytes]]:
    """Build a function that returns the packed token IDs of each word in a list.

    Normalisation and pre-tokenisation cost more than the subword merges, so plain ASCII words take a
    fast path that calls the model directly.
    """
    match_plain_word = (
        _PLAIN_WORD.fullmatch
        if _supports_ascii_fast_path(tokenizer)
        else lambda word: None
    )
    # Words never contain spaces, so a dedicated space token can delimit each word's IDs.
    tokenizer.add_special_tokens([" "])
    space_id = tokenizer.token_to_id(" ")
    model = tokenizer.model

    @lru_cache(_PRE_TOKEN_CACHE_SIZE)
    def encode_pre_token(pre_token: bytes) -> bytes:
        return ids_to_bytes(
            [token.id for token in model.tokenize(pre_token.decode())]
            if pre_token
            else []
        )

    def encode_with_pipeline(words: list[bytes]) -> Iterator[bytes]:
        ids = _encode_text(tokenizer, b" ".join(words))
        space_indices = [
            index for index, token_id in enumerate(ids) if token_id == space_id
        ]
        for left, right in pairwise([-1, *space_indices, len(ids)]):
            yield ids_to_bytes(ids[left + 1 : right])

    def tokenise(words: list[bytes]) -> list[bytes]:
        matches = list(map(match_plain_word, words))
        fallback_ids = encode_with_pipeline(
            [word for word, match in zip(words, matches) if not match]
        )
        return [
            (
                encode_pre_token(match[1].lower()) + encode_pre_token(match[2])
                if match
                else next(fallback_ids)
            )
            for match in matches
        ]

    return tokenise


def _supports_ascii_fast_path(tokenizer: Tokenizer) -> bool:
    """Check that preprocessing only lowercases ASCII words and splits off a trailing full stop or comma."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    adds_plain_tokens = any(
        re.fullmatch("[A-Za-z.,]+", token.content) for token in added_tokens
    )
    if (
        adds_plain_tokens
        or tokenizer.normalizer is None
        or tokenizer.pre_tokenizer is None
    ):
        return False
    probe = tokenizer.normalizer.normalize_str(f"{ascii_letters}. {ascii_lowercase},")
    pre_tokens = [text for text, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
    return pre_tokens == [2 * ascii_lowercase, ".", ascii_lowercase, ","]


def _encode_text(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )[0].ids
