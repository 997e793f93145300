"""Encode text as token ids using a Hugging Face ``tokenizers`` JSON definition."""

import json
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Split pattern used by the ByteLevel pre-tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_VISIBLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))


def load_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Return a function that encodes text as token ids without adding special tokens.

    Plain byte-level BPE uses tiktoken, which produces the same ids about seven times as fast.
    """
    tokenizer = None

    def encode_fallback(text: str) -> np.ndarray:
        nonlocal tokenizer
        if tokenizer is None:
            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.no_truncation()
            tokenizer.no_padding()
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    config = json.loads(tokenizer_json)
    if not _is_plain_byte_bpe(config):
        return encode_fallback
    encoding = _as_tiktoken(config)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine fails on very long runs of whitespace.
            return encode_fallback(text)

    return encode


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    for token in config["added_tokens"]:
        unsupported += map(token.get, ("single_word", "lstrip", "rstrip"))
    # tiktoken applies merges in token id order, which must match the file's merge order.
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return not any(unsupported) and merge_ids == sorted(merge_ids)


def _as_tiktoken(config: dict) -> tiktoken.Encoding:
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
