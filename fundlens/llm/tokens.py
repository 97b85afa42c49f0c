"""Token ids of whole texts from a tokenizer file, as little-endian 32-bit ids.

Texts repeat their words, so each distinct chunk between spaces is encoded
once and kept; a text's ids are its chunks' ids put together.
"""

from __future__ import annotations

import json
import os

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Chunks kept at most; then the store starts anew, which changes no result.
KEPT_CHUNKS = 400_000
#: Characters that normalising leaves alone but for case: printable ones up to U+024F.
PLAIN = "!-~¡-įı-ɏ"


def default_folder() -> str:
    """The folder of tokenizer files that ``TOKENIZER_DIR`` names."""
    return os.environ["TOKENIZER_DIR"]


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take characters from
    U+0100 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def encode_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordEncoder:
    """Ids as the tokenizers library gives them, for a vocabulary with word ends.

    Chunks of plain characters go through a byte-pair encoder that runs over
    all of them at once; a NUL after each word stands for the vocabulary's
    word end.  Chunks with other characters or with a special token's
    beginning are left to the tokenizers library.
    """

    WORD_END = "</w>"

    def __init__(self, path: str):
        self.reference = Tokenizer.from_file(path)
        self.reference.no_truncation()
        self.reference.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        alphabet, ranks = byte_alphabet(), {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self.specials:
                body = token.removesuffix(self.WORD_END)
                ranks[bytes(alphabet[c] for c in body) + b"\0" * (body != token)] = i
        self.line_feed = ranks[b"\n"]
        special = "|".join(map(regex.escape, self.specials)) or "(?!)"
        self.unusual = regex.compile(rf"^.*?(?:[^{PLAIN}\n]|{special}).*$", regex.MULTILINE)
        self.pairs = tiktoken.Encoding("words", pat_str=r"[^ \n]+|\n", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, chunks: set[str]) -> None:
        if len(self.known) > KEPT_CHUNKS:
            self.known = {"": b""}
        other = self.unusual.findall("\n".join(chunks))
        plain = list(chunks.difference(other))
        marked = self.pieces.sub("\\g<0>\0 ", "\n".join(plain).lower())
        ids = self.pairs.encode_to_numpy(marked + "\n", disallowed_special=()).astype("<u4")
        ends = np.flatnonzero(ids == self.line_feed) * 4
        data, starts = ids.tobytes(), [0, *(ends[:-1] + 4).tolist()]
        self.known.update(zip(plain, map(data.__getitem__, map(slice, starts, ends.tolist()))))
        for chunk, found in zip(other, self.reference.encode_batch(other, add_special_tokens=False)):
            self.known[chunk] = encode_ids(found.ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split)
        if len(self.known) > KEPT_CHUNKS:
            self._learn(new)
        elif new := new.difference(self.known):
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]
