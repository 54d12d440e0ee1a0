"""Token ids of texts, word by word, for tokenizers that drop white space."""

from __future__ import annotations

import os
import re

from tallyhouse.llm.common import ship_by_value

ship_by_value(__name__)

#: Words, and stems, after which a task starts a new generation of remembered ids; the one before stays.
REMEMBERED = 200_000
#: A word of Latin-1 letters, with or without marks behind it.
PLAIN = re.compile(r"([A-Za-zªµºÀ-ÖØ-öø-ÿ]+)([.,;:!?*&%$#|()]*)")


class Remembered(dict):
    """Ids by word, found when first asked for. Words of the last generation that are still in use move on to the next."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.older = tokenizer, {}
        self.coded = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.find(word)
        self[word] = ids
        return ids

    def age(self) -> None:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()


class Stems(Remembered):
    """Lower-case words of Latin-1 letters, which only the tokenizer's model sees."""

    def __init__(self, tokenizer):
        from tokenizers import pre_tokenizers

        super().__init__(tokenizer)
        self.model = tokenizer.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(i) for i in range(256) if chr(i).isalpha()]
        self.letters = str.maketrans({c: level.pre_tokenize_str(c)[0][0] for c in letters})

    def find(self, stem: str) -> bytes:
        return b"".join([self.coded[t.id] for t in self.model.tokenize(stem.translate(self.letters))])


class Words(Remembered):
    """Any words; plain ones are put together from their stem and marks."""

    def __init__(self, tokenizer):
        super().__init__(tokenizer)
        self.stems = Stems(tokenizer)
        self.direct = all(self.stems.find(w.lower()) == self.pipeline(w) for w in ("Naïve", "caffÈ", "Words"))

    def find(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word) if self.direct else None
        if not plain:
            return self.pipeline(word)
        stem, marks = plain.groups()
        ids = self.stems[stem.lower()]
        return ids + self[marks] if marks else ids

    def pipeline(self, word: str) -> bytes:
        return b"".join([self.coded[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])


class WordTokens:
    """Encodes texts as little-endian unsigned 32-bit ids.

    Such a tokenizer never joins across white space, so a text's ids are those
    of its words one after another, and each word is encoded once as long as
    it is remembered. Plain Latin words, with or without marks behind them, go
    straight to the tokenizer's model in lower case; everything else takes its
    whole pipeline. A tokenizer that doesn't lower-case gets the pipeline for
    all words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.words = Words(Tokenizer.from_file(path))

    def encode(self, texts: list[str]) -> list[bytes]:
        self.words.age()
        self.words.stems.age()
        ids = self.words.__getitem__
        return [b"".join(map(ids, text.replace("\n", " ").split(" "))) for text in texts]
