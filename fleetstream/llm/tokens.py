"""Token ids of whole texts, with a memo of words.

Sub-word tokenizers spend most of their time on words they have seen before.
A text is cut before single spaces and line breaks, where tokenizers that
attach a space to the next word, or drop it, never join tokens; each distinct
piece is then encoded once per Python worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: By default, the memo is cut to half beyond this many pieces (about 200 MB).
MEMO_PIECES = 1_000_000
_TWO_SPACES = re.compile(r"\s\s")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
#: Marks that tokenizers part from the letters before them.
_MARKS = ".,:;!?#$%&*"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in the given folder, by default in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with one tokenizers file, without adding special tokens.

    A smaller memo takes less memory and more time; the ids are the same.
    """

    def __init__(self, path: str, memo_pieces: int = MEMO_PIECES) -> None:
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self._memo_pieces = memo_pieces
        self._after_space: dict[str, bytes] = {}
        self._as_is: dict[str, bytes] = {}
        self._model = self._tokenizer.model
        self._lead, self._lowers = self._plain_words()

    def _plain_words(self) -> tuple[str | None, bool]:
        """What the model gets before a word of plain letters that follows a space, and whether in lower case.

        The first is None where such a word does not reach the model whole.
        """
        steps, found = self._tokenizer, set()
        for word in ("Probe", "Is", "UPPER"):
            text = steps.normalizer.normalize_str(" " + word) if steps.normalizer else " " + word
            parts = [p for p, _ in steps.pre_tokenizer.pre_tokenize_str(text)] if steps.pre_tokenizer else [text]
            ends = [w for w in (word, word.lower()) if len(parts) == 1 and parts[0].endswith(w)]
            found.add((parts[0].removesuffix(ends[0]), ends[0] != word) if ends else (None, False))
        return found.pop() if len(found) == 1 else (None, False)

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _piece(self, text: str) -> bytes:
        if text not in self._as_is:
            self._as_is[text] = self._ids(text)
        return self._as_is[text]

    def _learn(self, words: list[str]) -> None:
        """Encode many new words as one text; offsets tell whose each token is."""
        texts = [w if w[0] == "\n" else " " + w for w in words]
        ends = np.cumsum([len(t) for t in texts])
        found = self._tokenizer.encode("".join(texts), add_special_tokens=False)
        ids = np.array(found.ids, self.dtype)
        owner = np.searchsorted(ends, np.array([a for a, _ in found.offsets], np.int64), side="right")
        cuts = (np.searchsorted(owner, np.arange(len(texts) + 1)) * self.dtype.itemsize).tolist()
        raw = ids.tobytes()
        self._after_space.update(zip(words, [raw[a:b] for a, b in zip(cuts, cuts[1:])]))

    def _learn_plain(self, words: list[str]) -> None:
        """Encode new words of plain letters by the model alone: there is nothing to normalize or to part."""
        lead, tokenize, ids, cuts = self._lead, self._model.tokenize, [], [0]
        for word in words:
            ids += [t.id for t in tokenize(lead + (word.lower() if self._lowers else word))]
            cuts.append(len(ids) * self.dtype.itemsize)
        raw = np.array(ids, self.dtype).tobytes()
        self._after_space.update(zip(words, [raw[a:b] for a, b in pairwise(cuts)]))

    def _learn_all(self, new: list[str]) -> None:
        memo = self._after_space
        plain, words, stems = [], [], {}
        for word in new:
            if word.isalpha():
                (plain if self._lead is not None and word.isascii() else words).append(word)
            elif not word or word[-1].isspace():
                # What ends in a space would run into the next word.
                memo[word] = self._ids(word if word[:1] == "\n" else " " + word)
            # A letter that lower-casing turns into several characters may end in a mark of its own.
            elif (stem := word.rstrip(_MARKS)) != word and stem[-1:].isalpha() and len(stem[-1].lower()) == 1:
                stems[word] = stem
            else:
                words.append(word)
        for stem in set(stems.values()).difference(new):
            if stem not in memo:
                (plain if self._lead is not None and stem.isascii() and stem.isalpha() else words).append(stem)
        self._learn_plain(plain)
        for i in range(0, len(words), 2000):
            self._learn(words[i:i + 2000])
        for word, stem in stems.items():
            memo[word] = memo[stem] + self._piece(word[len(stem):])

    def _shorten(self) -> None:
        """Forget the pieces learned last: frequent ones come early and stay."""
        if len(self._after_space) > self._memo_pieces:
            self._after_space = dict(islice(self._after_space.items(), self._memo_pieces // 2))
        if len(self._as_is) > self._memo_pieces:
            self._as_is.clear()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids per text as little-endian integers of ``dtype``; a null has none."""
        self._shorten()
        spaced = [bool(t) and _TWO_SPACES.search(t) is not None for t in texts]
        usual = self._by_words([t for t, s in zip(texts, spaced) if t and not s])
        return [b"".join(map(self._piece, _BEFORE_SPACE.split(t))) if s else next(usual) if t else b""
                for t, s in zip(texts, spaced)]

    def _by_words(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of texts without two spaces in a row; each distinct word is looked up once."""
        if not texts:
            return
        if self._lowers:
            # In other texts, an accent may join with a small letter only.
            texts = [t.lower() if t.isascii() else t for t in texts]
        parts = pc.split_pattern(pa.array([t.replace("\n", " \n") for t in texts], pa.large_string()), " ")
        bounds = parts.offsets.to_numpy()
        coded = parts.values.dictionary_encode()
        codes = coded.indices.to_numpy()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # The first word of a text has no space before it.
        later = np.ones(len(codes), bool)
        later[bounds[:-1]] = False
        needed = np.zeros(len(words), bool)
        needed[codes[later]] = True
        found = list(map(self._after_space.get, words))
        new = [i for i in np.flatnonzero(needed).tolist() if found[i] is None]
        if new:
            self._learn_all([words[i] for i in new])
            for i in new:
                found[i] = self._after_space[words[i]]
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        ends, data = np.frombuffer(ends, np.int64), memoryview(data or b"")
        for first, a, b in zip(codes[bounds[:-1]].tolist(), ends[bounds[:-1] + 1].tolist(), ends[bounds[1:]].tolist()):
            yield self._piece(words[first]) + data[a:b]


@lru_cache(maxsize=2)
def encoder(path: str, memo_pieces: int = MEMO_PIECES) -> Encoder:
    """One encoder per file and Python worker."""
    return Encoder(path, memo_pieces)
