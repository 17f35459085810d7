"""Token ids of texts, with the tokenizers library.

Before it merges anything, a tokenizer cuts a text into pieces, such as words and marks. Texts
are cut at places where it always cuts, and the ids of each part are remembered, as most parts
of a corpus have been seen before. The library then only has to merge new parts, many at a time.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfwise.llm.worker_cache import stage_cache

REMEMBERED = 500_000
TEXT_BYTES = 4 << 20  # texts encoded together; parts that repeat among them are looked up once
# handed to the library at once: it needs far more memory for a part than the ids that are kept of it
PLAIN_PARTS, PARTS = 8192, 256
_SPACES = re.compile(r" \s")
_LETTERS = string.ascii_letters + "".join(x for x in map(chr, range(0xC0, 0x100)) if x.isalpha())
_MARKS = string.punctuation.replace("'", "")  # an apostrophe can belong to the letters after it
_PLAIN = re.compile(rf" ?(?:[{_LETTERS}]+|[{re.escape(_MARKS)}]+)|\n").fullmatch
_LETTER, _MARK, _LINE_END = 1, 2, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(string.ascii_letters.encode())] = _LETTER
_KINDS[list(_MARKS.encode())] = _MARK
_KINDS[10] = _LINE_END


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def _plain_cuts(data: np.ndarray) -> np.ndarray:
    """Whether UTF-8 text can be cut before each byte: between letters and marks, and around single line ends."""
    kinds = np.zeros(len(data) + 2, np.uint8)
    kinds[1:-1] = _KINDS[data]
    # letters from U+00C0 to U+00FF have two bytes; two signs stand among them
    at = np.flatnonzero(data[:-1] == 0xC3)
    at = at[(data[at + 1] != 0x97) & (data[at + 1] != 0xB7)]
    kinds[at + 1] = kinds[at + 2] = _LETTER
    cuts = np.zeros(len(data) + 1, bool)
    cuts[:] = (kinds[:-1] | kinds[1:]) == _LETTER | _MARK
    ends = np.flatnonzero(kinds == _LINE_END)
    ends = ends[((kinds[ends - 1] | kinds[ends + 1]) < _LINE_END) & (kinds[ends - 1] > 0) & (kinds[ends + 1] > 0)]
    cuts[ends - 1] = cuts[ends] = True
    return cuts[:-1]


class _Merges:
    """A tokenizer's merges alone, for pieces of plain letters, marks or a line end."""

    def __init__(self, tokenizer: Tokenizer, definition: str) -> None:
        self.tokenizer = tokenizer
        model = json.loads(definition)["model"]
        self.usable = model["type"] == "BPE" and not model.get("unk_token") and tokenizer.pre_tokenizer is not None
        if not self.usable:
            return
        self.merge = tokenizer.model.tokenize
        self.spelling = {ord(x): "".join(self._cut(x)) for x in _LETTERS + _MARKS + "\n"}
        self.blank = "".join(self._cut(" a"))[:-1]
        self.usable = self._cuts_plainly()

    def _cut(self, text: str) -> list[str]:
        """The pieces that the tokenizer cuts a text into, as it spells them."""
        rule = self.tokenizer.normalizer
        return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(rule.normalize_str(text) if rule else text)]

    def _cuts_plainly(self) -> bool:
        """Whether the tokenizer cuts between letters, marks and line ends, and nowhere else."""
        mixed = "".join(map("".join, zip(_LETTERS, reversed(_LETTERS))))
        runs = [mixed, _MARKS, mixed, "\n", mixed, _MARKS, "\n", mixed, "\n", _MARKS, "\n"]
        runs += [x for mark in _MARKS for x in ("a", mark, "A", mark, "\n")]
        expected = [self.blank + _MARKS, self.blank + mixed, *runs[1:]]
        return self._cut(f" {_MARKS} {''.join(runs)}") == [x for x in (x.translate(self.spelling) for x in expected) if x]

    def encode(self, pieces: Sequence[str]) -> list[bytes]:
        spelled = "\0".join(pieces).translate(self.spelling).replace(" ", self.blank).split("\0")
        found = list(map(self.merge, spelled))
        ids = np.array([x.id for piece in found for x in piece], "<u4").tobytes()
        ends = np.cumsum([0, *map(len, found)]) * 4
        return list(map(ids.__getitem__, map(slice, ends[:-1].tolist(), ends[1:].tolist())))


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    As in the library, the name of a special token inside a text, such as
    ``<|endoftext|>``, becomes that token. With ``plain_names`` it is ordinary text, which is
    safer where texts come from strangers.
    """

    def __init__(self, definition: str, plain_names: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain_names
        self.names = [] if plain_names else [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.merges = _Merges(self.tokenizer, definition)

    def _raw(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for some in batched(texts, PARTS)
                for x in self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False)]

    def _ids(self, parts: list[str]) -> list[bytes]:
        """Ids of different parts of texts."""
        known = self.known
        out = list(map(known.get, parts))
        new = [x for x, ids in zip(parts, out) if ids is None]
        if not new:
            return out
        rest = new
        if self.merges.usable:
            plain = [x for x in new if _PLAIN(x)]
            for some in batched(plain, PLAIN_PARTS):
                known.update(zip(some, self.merges.encode(some)))
            if plain:
                rest = [x for x in new if x not in known]
        known.update(zip(rest, self._raw(rest)))
        out = [known[x] if ids is None else ids for x, ids in zip(parts, out)]
        if len(known) > REMEMBERED:  # the latest texts have the common parts
            self.known = dict(zip(parts, out)) if len(parts) <= REMEMBERED // 2 else {}
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        # a text with several blanks in a row, or with a special token, is encoded as a whole
        whole = [i for i, x in enumerate(texts) if _SPACES.search(x) or any(name in x for name in self.names)]
        cut = [x.encode() for x in texts]
        for i in whole:
            cut[i] = b""
        joined = b"".join(cut)
        data = np.frombuffer(joined, np.uint8)
        bounds = np.cumsum([0, *map(len, cut)])
        cuts = data == 32
        if self.merges.usable and len(data):
            cuts |= _plain_cuts(data)
        cuts[bounds[bounds < len(data)]] = True
        starts = np.append(np.flatnonzero(cuts), len(data))
        parts = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(joined)]).dictionary_encode()
        ids = pa.array(self._ids(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(parts.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64) if len(ids) else np.zeros(1, np.int64)
        at = ends[np.searchsorted(starts, bounds)].tolist()
        found = memoryview(ids.buffers()[2] or b"")
        out = [np.frombuffer(found[a:b], "<u4") for a, b in zip(at, at[1:])]
        for i, raw in zip(whole, self._raw([texts[i] for i in whole])):
            out[i] = np.frombuffer(raw, "<u4")
        return out


@stage_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """This process's encoder for a tokenizer definition."""
    return Encoder(definition)
