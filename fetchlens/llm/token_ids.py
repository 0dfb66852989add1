"""Encode batches of text as token ids."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

# Byte-level pre-tokenization pattern. The atomic group avoids backtracking on words.
_PRETOKENIZE_PATTERN = (
    r"(?>'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s"
)
# Input that tiktoken and tokenizers may split differently: recent Unicode characters that only one
# of them supports, and whitespace runs long enough to overflow the regex backtracking stack.
_FALLBACK_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]|[\pZ\p{Cc}]{200}"


class Encoder:
    """Encode text using a ``tokenizers`` JSON definition, without adding special tokens.

    Plain byte-level BPE tokenizers run on ``tiktoken``, which produces the same ids in a quarter of
    the time. Other tokenizers, and texts matching ``_FALLBACK_PATTERN``, use ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._twin = _build_tiktoken_encoding(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        fallback_mask = pc.match_substring_regex(texts, _FALLBACK_PATTERN).to_pylist()
        return [
            (
                np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids,
                    TOKEN_ID_DTYPE,
                )
                if needs_fallback or self._twin is None
                else self._twin.encode_to_numpy(text, allowed_special="all")
            )
            for text, needs_fallback in zip(
                texts.to_pylist(), fallback_mask, strict=True
            )
        ]


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    if not _is_plain_byte_level_bpe(config):
        return None
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), start=0x100)
    )
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "twin",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check that the ids are the 256 bytes followed by the merges in order, with no extra options."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if pre_tokenizer.get("type") != "ByteLevel" or model.get("type") != "BPE":
        return False
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        ),
    ]
    merge_ids = [
        model["vocab"].get("".join(merge).replace(" ", "")) for merge in model["merges"]
    ]
    base_vocab = model["vocab"].keys() - {token["content"] for token in added_tokens}
    return not any(unsupported_options) and merge_ids == list(
        range(256, len(base_vocab))
    )
