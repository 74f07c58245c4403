"""Byte-level BPE token ids: from a vocabulary of ranks, and of many words at once where a vocabulary marks word ends."""

from __future__ import annotations

import json
from base64 import b64decode
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary was made to split texts: contractions, then letters, digits or signs with one space before.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a file with a base64 token and its id in each line."""
    return {b64decode(token): int(rank) for token, rank in map(str.split, Path(path).read_text("ascii").splitlines())}


def encoder(ranks: dict[bytes, int], special: dict[str, int] | None = None) -> tiktoken.Encoding:
    """An encoder whose ``special`` strings become one id; without them all text is plain."""
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special or {})


class WordEncoder:
    """Token ids of words for a lower-case tokenizer whose vocabulary marks word ends with ``</w>``.

    Words of printable characters up to Latin Extended-B, nearly all there are in most texts, are encoded
    together by a faster library: a control character ends each part of a word, and tokens that end a word end
    with it.  All other words go through the tokenizer itself.  Both ways give the same ids.
    """

    _PLAIN = r"^[!-~\x{a1}-\x{ac}\x{ae}-\x{24f}]+$"
    _PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
    _END = "\x7f"

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # the vocabulary writes other bytes as characters from 256 on
        bytes_of = {chr(c): bytes([c]) for c in shown} | {
            chr(256 + k): bytes([c]) for k, c in enumerate(sorted(set(range(256)) - set(shown)))}
        ranks = {}
        for token, rank in json.loads(tokenizer_json)["model"]["vocab"].items():
            word = token.removesuffix("</w>")
            if set(word) <= bytes_of.keys() and not (word.startswith("<|") and word.endswith("|>")):
                ranks[b"".join(map(bytes_of.__getitem__, word)) + self._END.encode() * (word != token)] = rank
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x7f\n]+\x7f|\n", mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n"]

    def encode(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, joined, and how many each has."""
        is_plain = pc.and_(pc.match_substring_regex(words, self._PLAIN), pc.invert(pc.match_substring(words, "<|")))
        plain, chosen = np.array(is_plain, bool), words.filter(is_plain)
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(chosen)], chosen), "\n")[0].as_py()
        lines = normalize("NFC", lines).lower() + "\n" * bool(len(chosen))
        parts = pc.replace_substring_regex(pa.scalar(lines), self._PARTS, r"\0" + self._END).as_py()
        ids = self.fast.encode_to_numpy(parts, disallowed_special=())
        ends = np.flatnonzero(ids == self.line_end)
        slow = [e.ids for e in self.tokenizer.encode_batch_fast(words.filter(pc.invert(is_plain)).to_pylist(),
                                                                add_special_tokens=False)]
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(ends, prepend=-1) - 1
        sizes[~plain] = [len(found) for found in slow]
        out = np.zeros(sizes.sum(), np.int64)
        from_plain = np.repeat(plain, sizes)
        out[from_plain] = ids[ids != self.line_end]
        out[~from_plain] = [k for found in slow for k in found]
        return out, sizes
