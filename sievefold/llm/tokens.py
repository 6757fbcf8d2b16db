"""Turning texts into token ids inside tasks, asking the tokenizer about each distinct word only once."""

import os
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sievefold.llm.words import as_list, lengths_to_bounds, split_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_CACHE_BYTES = 48 << 20
# The Latin, Greek and Cyrillic blocks end here. Unicode normalisation never joins two of their letters.
PLAIN_LETTERS_END = 0x530
# Has every kind of ASCII white space, next to letters, digits, marks and punctuation.
PROBE_TEXT = " One  word's\tEnd.\r\nnext:\v1 23\f(é) Größe, camelCase... жук ́a , -- ?.\n\n".encode()


def get_tokenizer_path(name: str) -> str:
    """The path of a vocabulary file in the folder that the environment names."""
    return str(Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / name)


class Encoder:
    """A `tokenizers` definition with a bounded memory of words; broadcast it to keep one per worker.

    A tokenizer that drops white space gives a text the ids of its words, end to end, and most
    words of a corpus have been seen before. A new word of plain letters goes straight to the
    tokenizer's model, which takes a third of the time. A probe tells whether these short cuts give
    the tokenizer's own ids; if not, it is handed whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.spellings = self._letter_spellings()
        self.letters = frozenset(map(chr, self.spellings))
        self.endings = {
            ending: self._encode_text(ending.encode()) for ending in ("", ".", ",")
        }
        self.known = self._table(pa.array([], pa.large_binary()))
        self.by_word = self._encode_text(PROBE_TEXT) == b"".join(
            map(self._encode_word, PROBE_TEXT.split())
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.definition,)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end and with no special tokens added, and the bounds between texts."""
        if not self.by_word:
            whole = _to_token_id_lists([self._encode_text(text) for text in texts])
            return whole.values.to_numpy(), whole.offsets.to_numpy()
        words = split_words(texts)
        spelled = self._recall(words.vocabulary).take(words.codes)
        return spelled.values.to_numpy(), spelled.offsets.to_numpy()[words.bounds]

    def _recall(self, words: pa.Array) -> pa.Array:
        """The ids of each of some distinct words."""
        places = pc.index_in(self.known["word"], words)
        recalled = places.drop_null().to_numpy()
        missing = np.delete(np.arange(len(words)), recalled)
        new = self._table(words.take(missing))
        ids = pa.concat_arrays(
            [*self.known["ids"].filter(places.is_valid()).chunks, *new["ids"].chunks]
        )
        # Common words turn up early, so a full memory keeps what it has.
        if len(new) and self.known.nbytes + new.nbytes <= WORD_CACHE_BYTES:
            self.known = pa.concat_tables([self.known, new])
        return ids.take(np.argsort(np.append(recalled, missing)))

    def _table(self, words: pa.Array) -> pa.Table:
        return pa.table(
            {
                "word": words,
                "ids": _to_token_id_lists(
                    [self._encode_word(word) for word in as_list(words)]
                ),
            }
        )

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        stem = text.rstrip(".,")
        ending = self.endings.get(text[len(stem) :])
        if ending is None or not self.letters.issuperset(stem):
            return self._encode_text(word)
        tokens = self.model.tokenize(stem.translate(self.spellings))
        return array("I", [token.id for token in tokens]).tobytes() + ending

    def _encode_text(self, text: bytes) -> bytes:
        return array(
            "I",
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
        ).tobytes()

    def _letter_spellings(self) -> dict[int, str]:
        """How each plain letter inside a word reaches the model."""
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        spellings = {}
        for letter in filter(
            str.isalpha, map(chr, range(PLAIN_LETTERS_END) if splitter else ())
        ):
            word = (
                normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
            )
            match splitter.pre_tokenize_str(word):
                case [(piece, _)] if piece[0] == piece[-1] == "a":
                    spellings[ord(letter)] = piece[1:-1]
        return spellings


def _to_token_id_lists(encoded: list[bytes]) -> pa.Array:
    bounds = lengths_to_bounds(map(len, encoded)) // TOKEN_ID_DTYPE.itemsize
    return pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(encoded), np.uint32))
