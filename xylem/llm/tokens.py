"""Token ids of texts, with the ids of each word kept for the next time.

Public tokenizers that drop white space and end each word with a marker give a
word the same ids wherever it stands.  For those, a text's ids are looked up
word by word, and only unseen words are encoded.  Texts that hold one of the
tokenizer's special tokens, and all texts of other tokenizers, are encoded whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from xylem.llm.corpus import FOLD

WORD_END = "</w>"
# Words kept at a time.  A full table makes room, and keeps those that are used again;
# it and the one before take up to 100 MB in each Python worker.
KEPT_WORDS = 300_000
# Texts whose words are looked up together hold about this many bytes.
GROUP_BYTES = 200_000
# Words encoded in one call.
JOINED = 2_000


def read_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """The encoder of a tokenizer, which the tasks of a Python worker share."""
    return TextEncoder(definition)


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, four bytes each."""

    def __init__(self, definition: str):
        self.model = Tokenizer.from_str(definition)
        shape = json.loads(definition)
        self.by_word = (shape["model"].get("end_of_word_suffix") == WORD_END
                        and '"Removed"' in json.dumps(shape.get("pre_tokenizer")))
        self.folds = '"Lowercase"' in json.dumps(shape.get("normalizer"))
        vocab = self.model.get_vocab()
        self.ends = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocab.items() if token.endswith(WORD_END)]] = True
        added = shape.get("added_tokens", [])
        # Words are encoded in lower case, so texts that hold a special token in any case are encoded whole.
        self.special = [t["content"].encode("utf-8").translate(FOLD) for t in added]
        self.by_word &= not any(t["normalized"] for t in added)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as the tokenizer gives them without adding special tokens."""
        if not self.by_word:
            return self._whole(texts)
        out: list[bytes] = []
        group, held = [], 0
        for text in texts:
            raw = text.encode("utf-8")
            group.append(raw)
            held += len(raw)
            if held >= GROUP_BYTES:
                out += self._by_word(group)
                group, held = [], 0
        return out + self._by_word(group)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _by_word(self, texts: list[bytes]) -> list[bytes]:
        split: list[list[bytes] | None] = []     # None: to be encoded whole
        for raw in texts:
            folded = raw.translate(FOLD)
            special = any(token in folded for token in self.special)
            split.append(None if special else (folded if self.folds else raw).split())
        words = set().union(*filter(None, split))
        unseen = words.difference(self.known)
        if unseen:
            if len(self.known) + len(unseen) > KEPT_WORDS:
                self.older, self.known = self.known, {}
                unseen = words
            again = {word for word in unseen if word in self.older}
            self.known.update((word, self.older[word]) for word in again)
            self._learn(unseen - again)
        return [self._whole([raw.decode("utf-8")])[0] if found is None
                else b"".join(map(self.known.__getitem__, found)) for raw, found in zip(texts, split)]

    def _learn(self, words: set[bytes]) -> None:
        plain, closed, others = set(), [], []
        for word in words:
            text = word.decode("utf-8")
            if text.isalpha():
                plain.add(word)
            elif text[-1] in ",." and text[:-1].isalpha():
                closed.append(word)      # a word and its closing mark are encoded apart
                plain.update((word[:-1], word[-1:]))
            else:
                others.append(word)
        self._encode_joined([w for w in plain if w not in self.known])
        for word in closed:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1:]]
        self._encode_each(others)

    def _encode_each(self, words: list[bytes]) -> None:
        self.known.update(zip(words, self._whole([w.decode("utf-8") for w in words])))

    def _encode_joined(self, words: list[bytes]) -> None:
        """Encode many words as one text and cut its ids where words end."""
        for i in range(0, len(words), JOINED):
            part = words[i:i + JOINED]
            text = b" ".join(part).decode("utf-8")
            ids = np.frombuffer(self._whole([text])[0], dtype="<u4")
            cuts = 4 * (np.flatnonzero(self.ends[ids]) + 1)
            if len(cuts) != len(part):   # a letter that the tokenizer splits
                self._encode_each(part)
                continue
            raw, start = ids.tobytes(), 0
            for word, end in zip(part, cuts.tolist()):
                self.known[word] = raw[start:end]
                start = end
