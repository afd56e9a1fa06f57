"""Token ids of whole texts, fast enough for a corpus of mostly known words."""

from __future__ import annotations

import hashlib
import os
import struct

#: Words whose ids a worker keeps at most; about 200 bytes each.
KEPT_WORDS = 1_000_000
_ENCODERS: dict[str, WordEncoder] = {}


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    Only for tokenizers that drop white space, so that a text's ids are those
    of its words one after the other; others are refused.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {}
        if self._ids(["to be", " be"]) != [b"".join(self._ids(["to", "be"])), *self._ids(["be"])]:
            raise ValueError("this tokenizer keeps white space; its texts can't be encoded word by word")

    def _ids(self, words: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [struct.pack(f"<{len(x.ids)}I", *x.ids) for x in found]

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit numbers; none for null."""
        words = (text or b"").split()
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        if new := list({w for w in words if w not in self._known}):
            self._known.update(zip(new, self._ids([w.decode("utf-8", "replace") for w in new])))
        return b"".join(map(self._known.__getitem__, words))


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition, built once per process."""
    key = hashlib.sha1(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
