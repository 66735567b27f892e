"""Token ids of whole Arrow text columns with a word-level BPE tokenizer file.

For tokenizers that drop white space, a text's ids are those of its white-space-separated
words one after another, so each distinct word is encoded once and texts are put together
from the words' ids. Ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from canopy.llm.words import split_words, spread

#: Words and parts of words remembered in a task. Beyond that the memory starts afresh, which costs time only.
REMEMBERED = 800_000

#: A Latin word with the punctuation that follows it. Word-level tokenizers split such a
#: string in two, so the word and the signs can be looked up without parsing the string.
_PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[!-&(-/:-@\[-`{-~]*)$"
_PART = re.compile(r"[a-zß-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+")
_PROBES = ["Straße,", "été", "Ñandú...", "WORD", "the", "x###", "naïveté!?", "Unbelievable);"]


class WordEncoder:
    """Encodes texts with a tokenizer, given as the content of its file, which has to drop white space."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._known: dict[str, bytes] = {"": b""}
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self._in_parts = True
        ids, _ = self._word_ids(pa.array(_PROBES))
        self._in_parts = ids.tobytes() == b"".join(self._parse(_PROBES))
        self._known = {"": b""}

    def _parse(self, words: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        whole = words
        if self._in_parts:
            whole, tokenize = [], self._tokenizer.model.tokenize
            for word in words:
                if _PART.fullmatch(word):
                    tokens = tokenize(word if word.isascii() else word.translate(self._letters))
                    self._known[word] = array("I", [t.id for t in tokens]).tobytes()
                else:
                    whole.append(word)
        self._known.update(zip(whole, self._parse(whole)))

    def _look_up(self, words: list[str]) -> list[bytes]:
        missing = [w for w in words if w not in self._known]
        if missing and len(self._known) + len(missing) > REMEMBERED:
            self._known = {"": b""}
            missing = [w for w in words if w]
        self._learn(missing)
        return [self._known[w] for w in words]

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has."""
        if not self._in_parts:
            return _joined(self._look_up(words.to_pylist()))
        letters, signs = pc.extract_regex(words, _PLAIN).flatten()
        parts = pa.concat_arrays([pc.coalesce(pc.utf8_lower(letters), words), pc.fill_null(signs, "")]).dictionary_encode()
        code = spread(parts.indices).reshape(2, -1).T.ravel()
        ids, size = _joined(self._look_up(parts.dictionary.to_pylist()))
        return _gather(ids, size, code), size[code].reshape(-1, 2).sum(axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in one array, and how many each text has; a null text has none."""
        row, code, distinct = split_words(texts)
        ids, size = self._word_ids(distinct)
        return _gather(ids, size, code), np.bincount(row, size[code], minlength=len(texts)).astype(np.int64)


def _joined(coded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(coded), np.uint32), np.fromiter(map(len, coded), np.int64, len(coded)) // 4


def _gather(ids: np.ndarray, size: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The ids of the words numbered ``code``, one after another; ``ids`` holds ``size`` ids of each word."""
    sizes = size[code]
    ends = np.cumsum(sizes)
    begin = np.cumsum(size) - size
    return ids[np.repeat(begin[code] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer, so that its words serve all tasks of the worker."""
    return WordEncoder(definition)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, read on the driver and sent to the tasks; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def with_end(ids: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with the id ``end`` after each."""
    return np.insert(ids, np.cumsum(lengths), end).astype(np.uint32), lengths + 1
