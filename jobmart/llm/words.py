"""Dictionary-encoded words for a batch of texts, so that per-word computations run once per distinct word."""

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jobmart.llm.batches import (
    to_list_array,
    concat_ranges,
    start_offsets,
    to_python_strings,
)

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class Words(NamedTuple):
    """Tokenized texts: ``codes`` index the ``distinct`` words in text order, and ``counts`` gives words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded = tokens.flatten().filter(non_empty).dictionary_encode()
        counts = np.bincount(
            pc.list_parent_indices(tokens).to_numpy()[non_empty], minlength=len(texts)
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), counts
        )

    def respelled(self, replacements: pa.Array) -> "Words":
        """Replace each distinct word with the zero or more words of its replacement string."""
        new_words = self.of(replacements)
        lengths = new_words.counts[self.codes]
        codes = new_words.codes[
            concat_ranges(start_offsets(new_words.counts)[self.codes], lengths)
        ]
        return self._make((new_words.distinct, codes, self.sums(lengths)))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return -concat_ranges(-self.counts, self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        totals = np.zeros(len(self.counts), np.result_type(values, np.int64))
        non_empty = self.counts > 0
        totals[non_empty] = np.add.reduceat(
            values, start_offsets(self.counts)[non_empty], dtype=totals.dtype
        )
        return totals

    def ngram_hashes(self, word_hashes: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each word. N-grams are truncated at the end of a text."""
        positions = np.arange(len(word_hashes)) + self.owners() * (length - 1)
        padded = np.zeros(
            len(word_hashes) + (len(self.counts) + 1) * (length - 1), np.uint64
        )
        padded[positions] = word_hashes
        hashes = np.zeros(len(padded) - length + 1, np.uint64)
        for offset in range(length):
            hashes *= np.uint64(_STEP)
            hashes += padded[offset : offset + len(hashes)]
        return scrambled(hashes[positions])


class CharacterArray:
    """The characters of non-empty words, flattened into one array for NumPy's string functions."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy()
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), ""
        )[0].as_py()
        self.all = np.frombuffer(joined.encode("utf-32-le"), "<U1")

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each word."""
        return np.diff(
            np.cumsum(mask, dtype=np.int32)[np.cumsum(self.lengths) - 1], prepend=0
        )

    def among(self, chars: str) -> np.ndarray:
        return np.isin(self.all.view(np.uint32), list(map(ord, chars)), kind="sort")


def join_words(
    vocabulary: pa.Array, codes: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Decode ``codes`` into space-separated texts, where ``lengths`` gives the number of words in each text."""
    return pc.binary_join(
        to_list_array(vocabulary.cast(pa.string()).take(codes), lengths), " "
    )


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_strings(words.cast(pa.binary()))),
        np.uint64,
        len(words),
    )


def scrambled(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


class WordCache:
    """Cache of the numeric row that ``compute`` returns for each word, cleared when it exceeds its size limits."""

    MOST_WORDS, MOST_BYTES = 300_000, 32 << 20

    def __init__(self, compute: Callable[[list[str]], np.ndarray]):
        self.compute = compute
        self._forget()

    def _forget(self) -> None:
        self.places, self.rows, self.characters = {}, self.compute([]), 0

    def __call__(self, vocabulary: pa.Array) -> np.ndarray:
        if (
            len(self.places) > self.MOST_WORDS
            or self.rows.nbytes + self.characters > self.MOST_BYTES
        ):
            self._forget()
        words = to_python_strings(vocabulary)
        word_to_index = self.places
        if uncached := [word for word in words if word not in word_to_index]:
            self.rows = np.concatenate([self.rows, self.compute(uncached)])
            self.characters += sum(map(len, uncached))
            word_to_index.update(zip(uncached, count(len(word_to_index))))
        return self.rows[
            np.fromiter(map(word_to_index.__getitem__, words), np.int64, len(words))
        ]
