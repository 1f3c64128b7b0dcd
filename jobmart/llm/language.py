"""Language identification with unigram models over the pieces of a fixed SentencePiece vocabulary.

Each language assigns a probability to every piece, learned by expectation-maximisation (EM). The likelihood of a text
is the sum over all its segmentations into pieces. No piece spans two words, so the sum factorises over words and the
forward algorithm runs once per distinct word. Only lowercased letters are used, because digits and symbols say more
about the type of a page than about its language.

Texts and words are never truncated. A very long text needs tens of times its size in Python worker memory.
Empty input produces no rows, and extra columns are ignored regardless of their names.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from jobmart.llm.batches import (
    apply_text_udf,
    concat_ranges,
    slice_by_size,
    to_python_strings,
    iter_text_slices,
    sanitize_text,
)
from jobmart.llm.bounded import share
from jobmart.llm.words import WordCache, Words
from jobmart.sources.workspace import stage

UNDETERMINED = "und"

# Longer words (e.g. in scripts without spaces) are split into parts of about this size, at offsets that no piece spans.
# Every segmentation has a boundary there, so the word's likelihood is the product of its parts' likelihoods.
PART_BYTES = 256
# Parts that still exceed this size (e.g. "hahaha...") are processed in blocks of this size.
BLOCK_BYTES = 4096

# Bytes of words per lattice, before dividing by the number of languages scored.
_LATTICE_CELLS = 1 << 18
# Most trie transitions start at a node id below this limit, so those use a lookup table instead of a binary search.
_MAX_LATTICE_DEPTH = 2048
# Interpolation weight of the distribution pooled over all languages, so that no piece has zero probability.
_BACKOFF = 0.01


def tokenize_letter_runs(texts: pa.Array) -> Words:
    """Tokenize texts into lowercased runs of letters, including their combining marks."""
    words = Words.of(texts)
    lowercased = pc.utf8_lower(words.distinct)
    has_non_letters = pc.invert(pc.utf8_is_alpha(lowercased))
    letters = pc.replace_substring_regex(
        lowercased.filter(has_non_letters), r"[^\pL\pM][^\pL]*|^[^\pL]+", " "
    )
    return words.respelled(pc.replace_with_mask(lowercased, has_non_letters, letters))


class Pieces:
    """The vocabulary as an array-backed byte trie. Words start with a space, and every single byte is a piece."""

    def __init__(self, pieces: set[bytes]):
        self.spellings = sorted(pieces | {bytes([byte]) for byte in range(256)})
        self.longest = max(map(len, self.spellings))
        prefixes = {
            piece[:end] for piece in self.spellings for end in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        # Breadth-first numbering keeps the (parent, byte) transitions sorted, and transition i leads to node i + 1.
        self.steps = np.array(
            [nodes[prefix[:-1]] << 9 | prefix[-1] for prefix in nodes if prefix]
            + [1 << 62]
        )
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in self.spellings]] = np.arange(
            len(self.spellings)
        )

    @classmethod
    def from_file(cls, path: str) -> "Pieces":
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = (
            n
            for n in range(len(model))
            if not any(is_special(n) for is_special in special_checks)
        )
        return cls(
            {model.id_to_piece(n).replace("▁", " ").encode() for n in regular_ids}
        )

    def occurrences(self, symbols: np.ndarray) -> np.ndarray:
        """Return the start, end and id of every piece match in a byte sequence where 256 terminates each word."""
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        matches = []
        while len(starts):
            keys = nodes << 9 | symbols[starts + len(matches)]
            steps = self._shallow_steps.take(keys, mode="clip")
            deep = np.flatnonzero(nodes >= _MAX_LATTICE_DEPTH)
            steps[deep] = np.searchsorted(self.steps, keys[deep])
            active = np.flatnonzero(self.steps.take(steps) == keys)
            starts = starts[active]
            nodes = steps[active] + np.int64(1)
            terminal = np.flatnonzero(self.piece_at[nodes] >= 0)
            matches.append(
                [
                    starts[terminal],
                    starts[terminal] + len(matches) + 1,
                    self.piece_at[nodes[terminal]],
                ]
            )
        return np.concatenate(matches, axis=1)

    @cached_property
    def _shallow_steps(self) -> np.ndarray:
        return np.searchsorted(self.steps, np.arange(_MAX_LATTICE_DEPTH << 9)).astype(
            np.int32
        )

    def parts(self, word: bytes) -> list[bytes]:
        """Split a word at the first offset in each PART_BYTES interval that no piece spans."""
        splits = [0]
        for offset in range(PART_BYTES, len(word), _LATTICE_CELLS):
            window_start = max(offset - self.longest, 0)
            window = np.frombuffer(
                word[window_start : offset + _LATTICE_CELLS + self.longest], np.uint8
            )
            start, end, _ = self.occurrences(np.append(window.astype(np.int64), 256))
            opened, closed = (
                np.bincount(positions, minlength=len(window) + 1)
                for positions in (start + 1, end)
            )
            boundaries = window_start + np.flatnonzero(np.cumsum(opened - closed) == 0)
            boundaries = boundaries[
                (boundaries >= offset)
                & (boundaries < min(offset + _LATTICE_CELLS, len(word)))
            ]
            splits += boundaries[
                np.diff(boundaries // PART_BYTES, prepend=-1) > 0
            ].tolist()
        return [word[start:end] for start, end in pairwise([*splits, len(word)])]


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and edges are piece matches."""

    def __init__(self, pieces: Pieces, words: list[bytes]):
        node_counts = np.array([len(word) + 1 for word in words])
        self.lasts = np.cumsum(node_counts) - 1
        self.depth = concat_ranges(0, node_counts)
        symbols = np.frombuffer(b"\0".join(words) + b"\0", np.uint8).astype(np.int64)
        symbols[self.lasts] = 256
        self.start, self.end, self.piece = pieces.occurrences(symbols)
        self.word = np.repeat(np.arange(len(words)), node_counts)[self.start]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations, given one or more log probabilities per edge."""
        return self.forward(weights)[self.lasts]

    def edge_posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        forward = self.forward(weights)
        backward = self.backward(weights)
        return np.exp(
            forward[self.start]
            + weights
            + backward[self.end]
            - forward[self.lasts][self.word]
        )

    def forward(
        self, weights: np.ndarray, initial: np.ndarray = np.zeros(1)
    ) -> np.ndarray:
        """Sum the paths from the word start to each node in log space. ``initial`` fixes the first nodes' scores."""
        total = np.zeros((len(self.depth), *weights.shape[1:]))
        total[: len(initial)] = initial
        return _propagate_by_depth(
            total, weights, self.start, self.end, self.depth, self.end >= len(initial)
        )

    def backward(
        self, weights: np.ndarray, initial: np.ndarray = np.zeros(1)
    ) -> np.ndarray:
        """Sum the paths from each node to the word end in log space. ``initial`` fixes the last nodes' scores."""
        total = np.zeros((len(self.depth), *weights.shape[1:]))
        total[-len(initial) :] = initial
        return _propagate_by_depth(
            total,
            weights,
            self.end,
            self.start,
            -self.depth,
            self.start < len(total) - len(initial),
        )


def _propagate_by_depth(
    total: np.ndarray,
    weights: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    depth: np.ndarray,
    mask: np.ndarray,
) -> np.ndarray:
    """Update ``total`` at the targets of the edges selected by ``mask``, one depth at a time across all words."""
    order = np.argsort(depth[targets] * len(depth) + targets, kind="stable")
    order = order[mask[order]]
    weights, sources, targets = (
        values.take(order, axis=0) for values in (weights, sources, targets)
    )
    offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
    nodes = targets[offsets[:-1]]
    for low, high in pairwise(
        np.flatnonzero(
            np.diff(depth[nodes], prepend=len(depth), append=len(depth))
        ).tolist()
    ):
        edges = slice(offsets[low], offsets[high])
        path_scores = total.take(sources[edges], axis=0) + weights[edges]
        total[nodes[low:high]] = np.logaddexp.reduceat(
            path_scores, offsets[low:high] - edges.start
        )
    return total


class ChunkedLattice:
    """Blockwise lattice for an oversized part. Blocks overlap by the longest piece and carry over boundary scores."""

    def __init__(self, pieces: Pieces, part: bytes):
        self.pieces = pieces
        self.part = part
        self.blocks = range(0, len(part), BLOCK_BYTES)

    def log_likelihood(self, log_probabilities: np.ndarray) -> np.ndarray:
        return self._handed_on(log_probabilities)[-1][-1]

    def expected_counts(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece in this part, given one language's log probabilities."""
        *checkpoints, final = self._handed_on(log_probabilities)
        counts = np.zeros(len(log_probabilities))
        carry = np.zeros(1)
        for offset in reversed(self.blocks):
            lattice, overlap = self._lattice(offset)
            weights = log_probabilities[lattice.piece]
            start = lattice.start
            end = lattice.end
            forward = lattice.forward(weights, checkpoints.pop())
            backward = lattice.backward(weights, carry)
            in_block = (end > overlap) & (end <= overlap + BLOCK_BYTES)
            np.add.at(
                counts,
                lattice.piece[in_block],
                np.exp(forward[start] + weights + backward[end] - final[-1])[in_block],
            )
            carry = backward[overlap:][: self.pieces.longest + 1]
        return counts

    def _handed_on(self, log_probabilities: np.ndarray) -> list[np.ndarray]:
        checkpoints = [np.zeros(1)]
        for lattice, overlap in map(self._lattice, self.blocks):
            forward = lattice.forward(log_probabilities[lattice.piece], checkpoints[-1])
            checkpoints.append(
                forward[: overlap + BLOCK_BYTES + 1][-self.pieces.longest - 1 :].copy()
            )
        return checkpoints

    def _lattice(self, offset: int) -> tuple[Lattice, int]:
        overlap = min(offset, self.pieces.longest)
        return (
            Lattice(
                self.pieces,
                [
                    self.part[
                        offset - overlap : offset + BLOCK_BYTES + self.pieces.longest
                    ]
                ],
            ),
            overlap,
        )


def _build_lattices(
    pieces: Pieces, words: list[str], width: int = 1
) -> Iterator[tuple[np.ndarray, Lattice | ChunkedLattice]]:
    """Yield size-bounded or chunked lattices, each with the indices that map its parts back to ``words``."""
    parts, word_ids = [f" {word}".encode() for word in words], list(range(len(words)))
    for word_id in [
        word_id for word_id, word in enumerate(parts) if len(word) > PART_BYTES
    ]:
        parts[word_id], *rest = pieces.parts(parts[word_id])
        parts += rest
        word_ids += [word_id] * len(rest)
    word_ids, sizes = np.array(word_ids, np.int64), np.array(
        [len(part) for part in parts], np.int64
    )
    yield from (
        (word_ids[i], ChunkedLattice(pieces, parts[i]))
        for i in np.flatnonzero(sizes > BLOCK_BYTES)
    )
    short_ids = np.flatnonzero(sizes <= BLOCK_BYTES)
    for chunk in slice_by_size(sizes[short_ids], _LATTICE_CELLS // max(width, 1)):
        yield word_ids[short_ids[chunk]], Lattice(
            pieces, [parts[index] for index in short_ids[chunk].tolist()]
        )


def word_log_likelihoods(
    pieces: Pieces, log_probabilities: np.ndarray, words: list[str]
) -> np.ndarray:
    """Return a log likelihood matrix with one row per word and one column per language."""
    scores = np.zeros((len(words), log_probabilities.shape[1]))
    for word_ids, lattice in _build_lattices(pieces, words, scores.shape[1]):
        if isinstance(lattice, ChunkedLattice):
            scores[word_ids] += lattice.log_likelihood(log_probabilities)
        else:
            np.add.at(
                scores,
                word_ids,
                lattice.log_likelihoods(log_probabilities.take(lattice.piece, axis=0)),
            )
    return scores


def expected_piece_counts(
    pieces: Pieces, log_probabilities: np.ndarray, counts: pa.RecordBatch
) -> np.ndarray:
    """Compute expected piece counts per language from rows of ``language``, ``word`` and word count ``n``."""
    expected = np.zeros(log_probabilities.shape)
    language = counts["language"].to_numpy()
    n = counts["n"].to_numpy()
    for word_ids, lattice in _build_lattices(pieces, to_python_strings(counts["word"])):
        if isinstance(lattice, ChunkedLattice):
            expected[:, language[word_ids]] += n[word_ids] * lattice.expected_counts(
                log_probabilities[:, language[word_ids]]
            )
        else:
            rows = word_ids[lattice.word]
            cells = lattice.piece * expected.shape[1] + language[rows]
            np.add.at(
                expected.ravel(),
                cells,
                n[rows] * lattice.edge_posteriors(log_probabilities.flat[cells]),
            )
    return expected


class LanguageModel:
    """Unigram language identifier. ``log_probabilities`` has shape (pieces, languages), regardless of corpus size."""

    def __init__(
        self,
        pieces: Pieces,
        languages: list[str],
        log_priors: np.ndarray,
        log_probabilities: np.ndarray,
    ):
        self.pieces, self.languages = pieces, languages
        self.log_priors = log_priors
        self.log_probabilities = log_probabilities

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pieces: Pieces,
        iterations: int = 3,
        max_languages: int = 1000,
    ) -> "LanguageModel":
        """Train on all words of the rows with a non-null ``lang``. Rows are not deduplicated.

        The corpus is aggregated once into per-language word counts; each EM iteration is one job over those counts.
        """
        labelled_df = docs.select(col("lang").cast("string"), "text").where(
            "lang IS NOT NULL"
        )
        doc_counts = dict(
            labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
        )
        if len(doc_counts) > max_languages:
            raise ValueError(f"lang has more than {max_languages} distinct values")
        languages = list(doc_counts)
        log_probabilities = np.full(
            (len(pieces.spellings), len(languages)), -np.log(len(pieces.spellings))
        )
        if languages:
            texts_df = labelled_df.withColumn("text", sanitize_text())
            counts = texts_df.mapInArrow(
                partial(_count_words, languages),
                "language bigint, word string, n bigint",
            )
            counts = stage(
                counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
            )
            for _ in range(iterations):
                log_probabilities = _run_em_step(counts, pieces, log_probabilities)
        return cls(
            pieces, languages, np.log(list(doc_counts.values())), log_probabilities
        )

    def predict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct column with the full text's most likely ``lang`` and its posterior probability, ``score``.

        Ties are broken by language name. Null texts and texts without letters get ``und`` with a score of 0,
        as does every text if the model had no training data.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        log_priors = self.log_priors
        cache = share(
            spark,
            WordCache(
                partial(word_log_likelihoods, self.pieces, self.log_probabilities)
            ),
        )

        def predict(texts: pa.Array) -> pa.Array:
            best = np.full(len(texts), len(log_priors))
            score = np.zeros(len(texts))
            if len(log_priors):
                words = tokenize_letter_runs(texts)
                totals = np.array(
                    [
                        words.sums(column[words.codes])
                        for column in cache.value(words.distinct).T
                    ]
                ).T
                totals = totals + log_priors
                has_words = words.counts > 0
                best[has_words] = totals.argmax(axis=1)[has_words]
                score[has_words] = (
                    1
                    / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)[
                        has_words
                    ]
                )
            return pa.StructArray.from_arrays(
                [labels.take(best), pa.array(score)], ["lang", "score"]
            )

        return apply_text_udf(predict, "struct<lang: string, score: double>", text)


def _count_words(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = tokenize_letter_runs(batch["text"])
        language = np.repeat(
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy(), words.counts
        )
        keys, counts = np.unique(
            words.codes * len(languages) + language, return_counts=True
        )
        codes, language = np.divmod(keys, len(languages))
        yield pa.record_batch(
            {"language": language, "word": words.distinct.take(codes), "n": counts}
        )


def _run_em_step(
    counts: DataFrame, pieces: Pieces, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration: sum expected piece counts on the executors, then normalise them on the driver."""
    shared_model = share(counts.sparkSession, (pieces, log_probabilities))

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, weights = shared_model.value
        expected = np.zeros(weights.size)
        for batch in iter_text_slices(batches, "word"):
            expected += expected_piece_counts(pieces, weights, batch).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(expected), "n": expected[expected > 0]}
        )

    totals = (
        counts.mapInArrow(run_e_step, "cell bigint, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    expected = np.zeros_like(log_probabilities)
    expected.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    pooled = (expected.sum(axis=1, keepdims=True) + 1) / (
        expected.sum() + len(expected)
    )
    per_language = (expected + pooled) / (expected.sum(axis=0) + 1)
    return np.log((1 - _BACKOFF) * per_language + _BACKOFF * pooled)
