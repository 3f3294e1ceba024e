"""Token ids of whole texts, with each distinct word encoded once per Python worker.

A byte-pair vocabulary merges characters only inside the parts that its tokenizer
cuts a text into: words, numbers, runs of signs and white space.  Prose repeats its
parts, so their ids are remembered.  Texts in Latin letters are cut here, as the
tokenizers' own way of cutting takes several times as long as the merges; texts with
any other character are encoded as a whole.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer, pre_tokenizers

KNOWN_PARTS = 1_200_000  # forgotten together beyond this number, to bound memory
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
SIGNS = "‐-‧‰-⁞"  # besides the ASCII ones: dashes, quotation marks, dots
OTHERS = re.compile(rf"[^\x00-\x7F{LETTERS}{SIGNS}]")
SUFFIXES = "'s|'t|'re|'ve|'m|'ll|'d"
NO_SIGN = rf"\t-\r {LETTERS}0-9"
PARTS = re.compile(rf" ?[{LETTERS}]+| ?[0-9]+|{SUFFIXES}| ?[^{NO_SIGN}]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
PARTS_WITHOUT_SPACE = re.compile(rf"[{LETTERS}]+|[0-9]|{SUFFIXES}|[^{NO_SIGN}]+")


class PartIds(dict):
    """Ids of parts as bytes, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenize = tokenizer.model.tokenize
        # Vocabularies spell every byte as a printable character.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {n: spell(chr(n))[0][0] for n in (*range(0x250), *range(0x2010, 0x205F))}

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = array("I", [t.id for t in self.tokenize(part.translate(self.spelling))]).tobytes()
        return ids


class WordEncoder:
    """Encodes texts into little-endian unsigned 32-bit ids, without special tokens.

    ``keeps_spaces`` is true for vocabularies whose tokens start with the space
    before a word, and false for those that drop white space and upper case.
    """

    def __init__(self, vocabulary: str, keeps_spaces: bool):
        # The vocabulary travels with the job, so executors need no file of their own.
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.keeps_spaces = keeps_spaces
        self.cut = (PARTS if keeps_spaces else PARTS_WITHOUT_SPACE).findall
        self.known = PartIds(self.tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as bytes."""
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        out = []
        for text in texts:
            plain = text if self.keeps_spaces else text.lower()
            if not plain.isascii() and OTHERS.search(plain):
                ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
                out.append(array("I", ids).tobytes())
            else:
                out.append(b"".join(map(self.known.__getitem__, self.cut(plain))))
        return out


_ENCODERS: dict[tuple[int, bool], WordEncoder] = {}


def shared_encoder(vocabulary: str, keeps_spaces: bool) -> WordEncoder:
    """The encoder of this Python process, kept between tasks so that its words stay known."""
    key = (hash(vocabulary), keeps_spaces)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(vocabulary, keeps_spaces)
    return _ENCODERS[key]


def batches_of(values: list[str], characters: int = 2_000_000):
    """Lists of consecutive texts of about so many characters, so that long texts bound memory."""
    part, size = [], 0
    for v in values:
        part.append(v)
        size += len(v)
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def read_vocabulary(path: str) -> str:
    """A tokenizer's JSON file, read where the job is started."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
