"""Batch encoding of text to token ids using a ``tokenizers`` JSON definition."""

import json
import os
from contextlib import suppress

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from termweave.llm.batches import lengths_to_offsets

# The pre-tokenization regex of a byte-level BPE, and the bytes that its vocabulary maps to themselves.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)`` for a tokenizer's JSON definition.

    Plain byte-level BPE tokenizers run on ``tiktoken``, which returns the same ids in about a quarter of the time.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._merger = _to_tiktoken_encoding(json.loads(definition))
        self._tokenizer: Tokenizer | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. Null texts are treated as empty."""
        ids = [self._ids_of(text or "") for text in texts.to_pylist()]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            np.array(list(map(len, ids)), np.int64)
        )

    def _ids_of(self, text: str) -> np.ndarray:
        if self._merger:
            # tiktoken's regex engine fails on about a million consecutive spaces; fall back to tokenizers in that case.
            with suppress(ValueError):
                return self._merger.encode_to_numpy(text, allowed_special="all")
        if self._tokenizer is None:
            # Avoid oversubscription: Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert to a ``tiktoken`` encoding. Return None unless it is a plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex") is False,
    ]
    unsupported_options += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    unsupported_options += (
        token[name]
        for token in added_tokens
        for name in ("lstrip", "rstrip", "single_word")
    )
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        return None

    non_printable_bytes = (code for code in range(256) if code not in PRINTABLE_BYTES)
    unicode_to_byte = dict(enumerate(non_printable_bytes, 256))
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        text.translate(unicode_to_byte).encode("latin-1"): i
        for text, i in model["vocab"].items()
        if text not in special_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
