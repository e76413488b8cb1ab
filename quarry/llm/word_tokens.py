"""Word-level BPE token ids of whole texts, through the ``tokenizers`` library.

White space separates tokens in these vocabularies and is dropped, so a text's ids
are those of its words, one after the other.  Most words recur: a bounded memo keeps
the encoded words of a Python worker, and the library encodes the new ones together.
Arrow finds the distinct words of many texts and strings their ids together again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words a worker remembers; the memo starts afresh beyond that.  A worker keeps them after its task.
MEMO_WORDS = 200_000

#: Visible ASCII and precomposed Latin-1 letters, which normalization only turns to lower case.
_PLAIN = "!-~À-ÖØ-öø-ÿ"
#: The tokenizer's own split, for lower-case words of those characters, one a line.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9\n]+|\n")


def _joined(parts: pa.Array, bounds: np.ndarray, memo: dict[str, bytes], learn: Callable[[list[str]], None]) -> list[bytes]:
    """The ids of ``parts`` joined between every two ``bounds``; ``learn`` adds parts that ``memo`` lacks."""
    coded = parts.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    known = list(map(memo.get, distinct))
    if None in known:
        learn([p for p, ids in zip(distinct, known) if ids is None])
        known = list(map(memo.get, distinct))
    ids = pa.array(known, pa.large_binary()).take(coded.indices)
    if not len(ids):
        return [b""] * (len(bounds) - 1)
    _, stops, data = ids.buffers()
    at = np.frombuffer(stops, dtype=np.int64)[bounds].tolist()
    data = data.to_pybytes() if data else b""
    return [data[i:j] for i, j in zip(at, at[1:])]


class WordTokens:
    """Encoder for a lower-casing vocabulary whose words end in a marked token."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_str(definition)
        # the same model for pieces that are already normalized, split and mapped to byte letters
        self.model = Tokenizer(self.full.model)
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in (*range(0x21, 0x7F), *range(0xDF, 0x100))}
        vocabulary = self.full.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        special = {t.content[0] for t in self.full.get_added_tokens_decoder().values()}
        letters = [c for c in map(chr, range(0x100)) if re.match(f"[{_PLAIN}]", c) and c not in special]
        self.plain = re.compile(f"[{re.escape(''.join(letters))}]+")
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {"\n": b""}

    def encode(self, texts: Sequence[str | None] | pa.Array) -> list[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers; a null text has none."""
        if not len(texts):
            return []
        if len(self.words) > MEMO_WORDS:
            self.words = {}
        if len(self.pieces) > MEMO_WORDS:
            self.pieces = {"\n": b""}
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        ids = _joined(split.values, split.offsets.to_numpy(), self.words, self._learn_words)
        del split
        pa.default_memory_pool().release_unused()  # else the worker keeps it through all its later tasks
        return ids

    def _learn_words(self, words: list[str]) -> None:
        plain = list(filter(self.plain.fullmatch, words))
        if len(plain) < len(words):
            for word in set(words).difference(plain):
                ids = self.full.encode(word, add_special_tokens=False).ids
                self.words[word] = np.array(ids, dtype="<u4").tobytes()
        pieces = pa.array(_PIECES.findall("\n".join(plain).lower()), pa.string())
        ends = np.flatnonzero(pc.equal(pieces, "\n").to_numpy(zero_copy_only=False))
        if plain:
            self.words.update(zip(plain, _joined(pieces, np.array([0, *ends, len(pieces)]), self.pieces, self._learn_pieces)))

    def _learn_pieces(self, new: list[str]) -> None:
        lines = [" ".join(new[i:i + 64]).translate(self.letters) for i in range(0, len(new), 64)]
        for i, line in enumerate(self.model.encode_batch_fast(lines, add_special_tokens=False)):
            ids = np.array(line.ids, dtype="<u4")
            stops = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            data = ids.tobytes()
            for piece, start, stop in zip(new[64 * i:64 * i + 64], [0, *stops], stops, strict=False):
                self.pieces[piece] = data[start:stop]


_LOADED: dict[str, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """This worker's encoder for a tokenizer definition (the text of its JSON file)."""
    key = hashlib.sha1(definition.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordTokens(definition)
    return _LOADED[key]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
