"""Token ids of whole text columns with a ready-made tokenizer file.

Prose repeats its words, so a slice of rows is cut between words, and a process
encodes each distinct piece once as long as it remembers it.  A cut lies only

* before a single space that follows a printable ASCII character, or that stands
  between any character and a printable ASCII one,
* on both sides of a single line break between printable ASCII characters, and
* between an ASCII letter and ASCII punctuation after it, apostrophes excepted.

There, every tokenizer that splits text at white space and punctuation before
merging gives the same ids for the pieces as for the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from fieldbook.llm.words import span_hashes, text_bytes

#: Text bytes to encode together: large enough for words to repeat.
ENCODE_BYTES = 2 << 20
#: New pieces given to the tokenizer at once; its results take about a kilobyte each.
ENCODE_PIECES = 1 << 12
#: Pieces whose ids a process remembers (about 40 bytes each).
KNOWN_PIECES = 1 << 20


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a file, once per process; control strings in texts are ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[k for k in range(0x21, 0x7F) if not chr(k).isalnum() and chr(k) != "'"]] = True


def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of pieces (ends are the next starts) and each row's first piece."""
    printable = (data > 0x20) & (data < 0x7F)
    word = printable | (data >= 0x80)
    cut = np.zeros(len(data), bool)
    if len(data) > 2:
        cut[1:-1] = (data[1:-1] == 0x20) & ((printable[:-2] & word[2:]) | (word[:-2] & printable[2:]))
        breaks = 1 + np.flatnonzero((data[1:-1] == 0x0A) & printable[:-2] & printable[2:])
        cut[breaks] = cut[breaks + 1] = True
        cut[1:] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    edges = bounds[1:-1]
    edges = edges[edges < len(data)]
    cut[edges] = True
    if len(data):
        cut[0] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, bounds)


class PieceIds:
    """Ids of pieces met before, by hash; starts anew when it holds too many pieces."""

    def __init__(self, tokenizer, most: int = KNOWN_PIECES):
        self.tokenizer, self.most = tokenizer, most
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands or belongs, and whether it is known."""
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        return at, known

    def learn(self, hashes: np.ndarray, read) -> np.ndarray:
        """Make all of the sorted, distinct ``hashes`` known and return their places.

        ``read`` gives the texts of the pieces at some indexes.
        """
        if len(self.hashes) > self.most:
            self._clear()
        at, known = self.find(hashes)
        if known.all():
            return at
        new = np.flatnonzero(~known)
        encoded = [e.ids for k in range(0, len(new), ENCODE_PIECES) for e in self.tokenizer.encode_batch_fast(
            read(new[k:k + ENCODE_PIECES]), add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        self.at = np.insert(self.at, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at[new], sizes)
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        self.ids = np.concatenate([self.ids, ids])
        return np.searchsorted(self.hashes, hashes)


@lru_cache(maxsize=2)
def _known_pieces(path: str) -> PieceIds:
    return PieceIds(load_tokenizer(path))


def encode_column(column: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows (uint32) one after another, and each row's bounds in them.

    Null and empty texts have no ids.
    """
    data, bounds = text_bytes(column)
    starts, first = _pieces(data, bounds)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
    ends = np.append(starts[1:], len(data))
    hashes, chosen, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)

    def read(rows: np.ndarray) -> list[str]:
        spans = zip(starts[chosen[rows]].tolist(), ends[chosen[rows]].tolist(), strict=True)
        return [data[a:b].tobytes().decode() for a, b in spans]

    pieces = _known_pieces(path)
    places = pieces.learn(hashes, read)[which]
    lengths = pieces.sizes[places]
    ends_out = np.cumsum(lengths)
    take = np.repeat(pieces.at[places] - (ends_out - lengths), lengths) + np.arange(int(ends_out[-1]))
    return pieces.ids[take], np.concatenate([[0], ends_out])[first]
