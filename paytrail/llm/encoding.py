"""Token ids of texts, with a cache of the pieces that texts are made of."""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# White space as tokenizers see it, letters that never combine with what follows, and
# punctuation that always starts a new token after a letter. A text may be cut before
# white space and between such a letter and such a mark without changing its ids.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARK = r"!\"#$%&()*+,./:;=?@\\\[\]_{|}~\-"
_WORD = f"[{_LETTER}]+(?=[{_MARK}{_SPACE}]|\\Z)"
_PIECE = re.compile(f"[{_SPACE}]*{_WORD}|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_PLAIN_WORD = re.compile(f" ?[{_LETTER}]+")
# Byte-level tokenizers write every byte as one character: printable ones as themselves,
# the others, in order, as those from 256 on.
_HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
_HIDDEN = {byte: 256 + i for i, byte in enumerate(_HIDDEN_BYTES)}
_BYTE_CHARACTERS = "".join(chr(_HIDDEN.get(byte, byte)) for byte in range(256))
_SPACE_CHARACTER = _BYTE_CHARACTERS[32]


def _byte_table(letter: int, digit: int, mark: int, apostrophe: int, other: int) -> bytes:
    """A value for every byte by its kind; white space has 0, bytes beyond ASCII are ``other``."""
    table = bytearray([mark] * 128 + [other] * 128)
    for byte in range(128):
        if chr(byte).isalpha():
            table[byte] = letter
        elif chr(byte).isdigit():
            table[byte] = digit
    table[ord("'")] = apostrophe
    for byte in b"\t\n\v\f\r ":
        table[byte] = 0
    return bytes(table)


# Two neighbouring bytes may share a token if the first one's value in _BEFORE and the second
# one's in _AFTER have a bit in common. An apostrophe may open a contraction; characters
# beyond ASCII can be of any kind, or combine with the character before them.
_BEFORE = _byte_table(letter=0b1001, digit=0b1000, mark=0b1010, apostrophe=0b1110, other=0b1011)
_AFTER = _byte_table(letter=0b0101, digit=0, mark=0b0010, apostrophe=0b0010, other=0b1000)
_LOWER = bytes(range(256)).lower()
_BATCH_BYTES = 1 << 22


class PieceEncoder:
    """Encodes texts piece by piece; ids equal those of encoding each text whole.

    The tokenizer must be a byte-level one, such as those with GPT-2's or CLIP's rules.
    ``cached`` bounds the pieces that are remembered, and so the memory.
    """

    def __init__(self, tokenizer_file: str, cached: int = 1_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._known: dict[str, bytes] = {}
        self._cached = cached
        special = self._tokenizer.get_added_tokens_decoder()
        self._end, token = max(special.items(), key=lambda x: x[0])
        self._mark = token.content
        # Some tokenizers drop white space and case, so they need fewer pieces.
        a, b = (self._tokenizer.encode(x, add_special_tokens=False).ids for x in (" A", "a"))
        self._folds = a == b

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: plain words by the model alone, the others in joint calls.

        In a joint call the tokenizer's end mark sets the pieces apart.
        """
        others = []
        tokenize = self._tokenizer.model.tokenize
        for piece in pieces:
            if _PLAIN_WORD.fullmatch(piece):
                word = piece.lower() if self._folds else piece
                if not word.isascii():
                    word = charmap_decode(word.encode(), "strict", _BYTE_CHARACTERS)[0]
                elif word[0] == " ":
                    word = _SPACE_CHARACTER + word[1:]
                self._known[piece] = array("I", [token.id for token in tokenize(word)]).tobytes()
            else:
                others.append(piece)
        pieces = others
        for start in range(0, len(pieces), 256):
            part = [p for p in pieces[start : start + 256] if "<|" not in p]
            self._tokenizer.encode_special_tokens = False
            ids = self._tokenizer.encode(self._mark.join(part), add_special_tokens=False).ids
            ids = np.array(ids, np.uint32)
            marks = np.flatnonzero(ids == self._end)
            starts = np.concatenate(([0], marks + 1))
            ends = np.concatenate((marks, [len(ids)]))
            for piece, a, b in zip(part, starts.tolist(), ends.tolist()):
                self._known[piece] = ids[a:b].tobytes()
        self._tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        for piece in (p for p in pieces if "<|" in p):
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
            self._known[piece] = np.array(ids, np.uint32).tobytes()

    def _forget(self) -> None:
        if len(self._known) > self._cached:
            self._known.clear()

    def _encode_folded(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of texts for a tokenizer that drops white space and case.

        Texts are cut wherever such a tokenizer always starts a new token, all at once.
        """
        joined = b" ".join([*texts, b""])
        data = np.frombuffer(joined, np.uint8)
        before = np.frombuffer(bytearray(joined.translate(_BEFORE)), np.uint8)
        after = np.frombuffer(bytearray(joined.translate(_AFTER)), np.uint8)
        accented = np.flatnonzero(data == 0xC3)  # from À to ÿ, but for two signs, all are letters
        accented = accented[(data[accented + 1] & 0xDF) != 0x97]
        for place in (accented, accented + 1):
            before[place], after[place] = _BEFORE[ord("a")], _AFTER[ord("a")]

        # A capital may combine with what follows in another way than its small letter.
        lower = np.frombuffer(bytearray(joined.translate(_LOWER)), np.uint8)
        combining = np.flatnonzero(after[1:] == _AFTER[0xFF])
        lower[combining] = data[combining]

        solid = before != 0
        starts = solid.copy()
        starts[1:] &= (before[:-1] & after[1:]) == 0
        offsets = np.append(np.flatnonzero(starts[solid]), np.count_nonzero(solid))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(lower[solid])]
        pieces = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
        pieces = pieces.dictionary_encode()
        number = pieces.indices.to_numpy()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._forget()
        self._learn([p for p in distinct if p not in self._known])

        known = [self._known[p] for p in distinct]
        ids = np.frombuffer(b"".join(known), np.uint32)
        sizes = np.array([len(k) for k in known], np.int64) // ids.itemsize
        shift = np.cumsum(sizes) - sizes
        sizes = sizes[number]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = ids[np.repeat(shift[number] - ends[:-1], sizes) + np.arange(ends[-1])]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        return np.split(ids, ends[np.searchsorted(np.flatnonzero(starts), text_ends)])[:-1]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit numbers; none for a null text."""
        done = []
        if self._folds:
            batch, size = [], 0
            for text in texts:
                batch.append((text or "").encode())
                size += len(batch[-1])
                if size >= _BATCH_BYTES:
                    done += self._encode_folded(batch)
                    batch, size = [], 0
            return done + self._encode_folded(batch)
        for start in range(0, len(texts), 256):
            split = [_PIECE.findall(t or "") for t in texts[start : start + 256]]
            self._forget()
            self._learn(list(set(chain.from_iterable(split)).difference(self._known)))
            get = self._known.__getitem__
            done += [np.frombuffer(b"".join(map(get, p)), np.uint32) for p in split]
        return done


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder per Python worker, so that later tasks know the pieces of earlier ones."""
    return PieceEncoder(tokenizer_file)
