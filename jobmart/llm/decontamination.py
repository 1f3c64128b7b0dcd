"""Detect benchmark items in training documents, including edited or reworded copies.

Texts are normalized to lowercase words without punctuation or accents. An item's *seeds* are its word trigrams that
are too rare to occur by chance, based on word counts over the whole corpus. Rarity is estimated from unigram
frequencies, so an item that leaked into a third of the corpus keeps its seeds. The passage around each seed hit in a
document is then aligned with the item using the Smith-Waterman algorithm. A seed is used no matter how many items
contain it: duplicate items are indexed once, and items that share a passage share the work of aligning it.

*Spaced* trigrams skip a word or two in the item, the document or both. They detect copies with no three consecutive
words intact, such as when every third word is substituted, deleted or inserted. Candidate passages first go through a
vectorized alignment that stops once it can tell which ones match, so a chance seed hit or a question stem shared by
all items is cheap.

Each text is loaded whole regardless of length and uses tens of times its size in Python worker memory. An empty
documents table yields no rows, and an empty benchmark yields no matches. Other columns are ignored or passed through.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    octet_length,
    struct,
    when,
    xxhash64,
)

from jobmart.llm.alignment import (
    MATCH,
    Stretches,
    next_row,
    meets_alignment_threshold,
    smith_waterman,
)
from jobmart.llm.batches import (
    apply_text_udf,
    concat_ranges,
    slice_by_size,
    start_offsets,
    iter_text_slices,
    sanitize_text,
)
from jobmart.llm.bounded import iter_hash_blocks, share, anti_join_keys
from jobmart.llm.words import Words, scrambled
from jobmart.operators.frames import union_all

# Approximate text size of each benchmark block that is indexed and broadcast. Each block costs two corpus scans.
BLOCK_BYTES = 8 << 20

_STEM_LENGTH = 5
_FILTER_BITS = 23
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Batch size for seed hits and matches, and size in bytes of the alignment row cache.
_AT_A_TIME, _KEPT_ROW_BYTES = 1 << 16, 32 << 20
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_ALIGNMENT_FIELDS = {
    "score": "bigint",
    "similarity": "double",
    "first_word": "bigint",
    "end_word": "bigint",
}


class MatchCriteria(NamedTuple):
    """Thresholds for selecting seeds and accepting an alignment as a match.

    A seed is an n-gram of ``seed_words`` words expected at most ``max_chance`` times per corpus word. Some n-grams are
    always seeds: an item's ``min_seeds`` rarest, the ``min_seeds`` it shares least with other items, and the rarest in
    every window long enough to be a match, so that no verbatim copy is missed. Skipping words makes chance hits much
    more likely, so spaced seeds must meet ``max_spaced_chance`` instead.

    A match must reach ``min_similarity`` of the item's maximum score. This threshold is capped at the score of
    ``enough_words`` matching words and floored at that of ``least_words`` (or of the whole item, if shorter).
    The default of 13 words is the overlap that counts as contamination in Brown et al., "Language Models are Few-Shot
    Learners" (2020), so an excerpt of a long item also matches.

    An item with fewer than ``least_words`` words may be a common phrase, like "none of these". It can match only
    if its full word sequence is expected at most ``max_item_chance`` times per corpus word.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    min_seeds: int = 4
    min_similarity: float = 0.5
    enough_words: int = 13
    least_words: int = 8
    max_item_chance: float = 1e-16
    max_spaced_chance: float = 1e-8

    def shapes(self) -> list[tuple[int, ...]]:
        """Return each seed shape's word offsets: contiguous, a gap before the last word, and gaps between all words."""
        n = self.seed_words
        return list(
            dict.fromkeys(
                [tuple(range(n)), (*range(n - 1), n), tuple(range(0, 2 * n, 2))]
            )
        )

    def needed_score(self, item_words: int) -> float:
        required_words = min(
            max(self.min_similarity * item_words, self.least_words),
            self.enough_words,
            item_words,
        )
        return MATCH * required_words


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the best alignment of each row of ``docs`` with each benchmark item (``item_id``, ``text``) it matches.

    Returns ``doc_id``, ``item_id``, ``score``, ``similarity`` (1 for a verbatim copy) and the match span from
    ``first_word`` to ``end_word`` (exclusive), as zero-based offsets in normalized words. Null ids are passed through.
    Null texts, and texts or items shorter than a seed, match nothing. Duplicate items count once, and ties go to the
    first alignment.
    """
    return _match_seed_indexes(
        docs, benchmark, _build_seed_indexes(docs, benchmark, criteria, block_bytes)
    )


def _build_seed_indexes(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria, block_bytes: int
) -> list[Broadcast]:
    """Build and broadcast a ``SeedIndex`` for each block of the benchmark."""
    texts = docs.select(sanitize_text().alias("text"))
    items = benchmark.select("item_id", sanitize_text().alias("text"))

    def build_index(block: pa.Table) -> SeedIndex:
        encoded = block["text"].combine_chunks().dictionary_encode()
        words = tokenize_normalized(encoded.dictionary)
        word_probs = _unigram_probabilities(texts, words.distinct)
        return SeedIndex(
            block["item_id"], encoded.indices.to_numpy(), words, word_probs, criteria
        )

    blocks = iter_hash_blocks(items, octet_length("text") + 8, block_bytes)
    return [share(docs.sparkSession, build_index(block)) for block in blocks]


def _match_seed_indexes(
    docs: DataFrame, benchmark: DataFrame, indexes: list[Broadcast]
) -> DataFrame:
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    types = {
        "doc_id": dict(docs.dtypes)["doc_id"],
        "item_id": dict(benchmark.dtypes)["item_id"],
    } | _ALIGNMENT_FIELDS
    schema = ", ".join(map(" ".join, types.items()))

    def find_matches(index: Broadcast) -> DataFrame:
        return texts.mapInArrow(
            lambda batches: chain.from_iterable(
                map(index.value.copies_in, iter_text_slices(batches))
            ),
            schema,
        )

    return union_all(
        [
            docs.sparkSession.createDataFrame([], schema).limit(0),
            *map(find_matches, indexes),
        ]
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the ``contaminated`` flag, number of matched items and best match for each distinct ``doc_id``.

    Ties go to the largest item id. A clean document has a null item and span, and a score and similarity of 0.
    """
    best_match = F.max(
        struct("similarity", "score", "item_id", "first_word", "end_word")
    ).alias("closest")
    item_count = count_distinct(
        when(col("score").isNotNull(), struct("item_id"))
    ).alias("n_items")
    rows = find_benchmark_matches(docs, benchmark, criteria).unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    report = rows.groupBy("doc_id").agg(item_count, best_match)
    report = report.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "closest.*"
    )
    return report.fillna(0, ["similarity", "score"])


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows whose text matches no benchmark item, with all their columns. Ids may be null or duplicated.

    If the benchmark fits in one block, texts are filtered map-side with no shuffle, however many rows are dropped.
    """
    indexes = _build_seed_indexes(docs, benchmark, criteria, block_bytes)
    if len(indexes) == 1:
        return docs.where(
            apply_text_udf(
                lambda texts: indexes[0].value.are_clean(texts), "boolean", "text"
            )
        )
    join_key = xxhash64("doc_id", "text")
    matches = _match_seed_indexes(
        docs.select(join_key.alias("doc_id"), "text"), benchmark, indexes
    )
    return anti_join_keys(docs, join_key, matches.select("doc_id"))


def tokenize_normalized(texts: pa.Array) -> Words:
    words = Words.of(texts)
    return words.respelled(_normalize_words(words.distinct))


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase, strip accents, replace punctuation with spaces and separate the characters of unspaced scripts."""
    normalized = pc.ascii_trim(
        pc.utf8_lower(pc.utf8_normalize(words, "NFKD")), punctuation
    )
    # Regex replacement is slow, so apply each pattern only to the words that still need it.
    for pattern, replacement in (
        (r"\p{Mn}", ""),
        (rf"([{_UNSPACED_SCRIPTS}])|[^\pL\pN\pM]+", r" \1 "),
    ):
        needs_regex = pc.invert(pc.ascii_is_alnum(normalized))
        replaced = pc.replace_substring_regex(
            normalized.filter(needs_regex), pattern, replacement
        )
        normalized = pc.replace_with_mask(normalized, needs_regex, replaced)
    return normalized


def _vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary. Out-of-vocabulary words map to ``len(vocabulary)``."""
    return (
        pc.index_in(words, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.int64)
    )


def _unigram_probabilities(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return each vocabulary word's relative frequency in the corpus, smoothed to avoid zeros."""
    broadcast_vocab = share(texts.sparkSession, vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_vocab.value) + 1, np.int64)
        for batch in iter_text_slices(batches):
            raw_words = Words.of(batch["text"])
            normalized = Words.of(_normalize_words(raw_words.distinct))
            occurrences = np.repeat(np.bincount(raw_words.codes), normalized.counts)
            np.add.at(
                counts,
                _vocabulary_indices(normalized.distinct, broadcast_vocab.value)[
                    normalized.codes
                ],
                occurrences,
            )
        yield pa.record_batch({"word": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        texts.select("text")
        .mapInArrow(count_words, "word bigint, n bigint")
        .groupBy("word")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(len(vocabulary) + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return (counts[:-1] + 1) / (counts.sum() + 100_000)


def _argmin_per_range(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the index of the minimum value in each range. Ranges should be short and may overlap."""
    min_indices = starts
    for shift in range(1, lengths.max(initial=0)):
        candidates = np.where(shift < lengths, starts + shift, starts)
        min_indices = np.where(
            values[candidates] < values[min_indices], candidates, min_indices
        )
    return min_indices


def _spaced_seed_hashes(
    tokens: np.ndarray, shapes: list[tuple[int, ...]]
) -> Iterator[np.ndarray]:
    """Yield the n-gram hash at every position for each shape. The same words have the same hash in all shapes."""
    hashes_by_slot = [
        scrambled(np.append(tokens, np.zeros(max(map(max, shapes)), np.uint64)))
    ]
    while len(hashes_by_slot) < len(shapes[0]):
        hashes_by_slot.append(hashes_by_slot[-1] * _HASH_BASE)
    for shape in shapes:
        yield sum(
            hashes[shift : shift + len(tokens)]
            for hashes, shift in zip(hashes_by_slot, shape)
        )


class SeedIndex:
    """Inverted index over one benchmark block, holding its distinct items' tokens, seed positions and ids.

    ``item_indices`` maps each of the ``ids`` to its text in ``words``. A document's contiguous n-grams are looked up
    in ``seeds`` by their hash, and its spaced n-grams by the bitwise complement of their hash.
    """

    def __init__(
        self,
        ids: pa.ChunkedArray,
        item_indices: np.ndarray,
        words: Words,
        word_probs: np.ndarray,
        criteria: MatchCriteria,
    ):
        self.ids = ids.combine_chunks().take(np.argsort(item_indices))
        self.id_counts = np.bincount(item_indices)
        self.id_starts = start_offsets(self.id_counts)
        self.vocabulary = words.distinct
        self.criteria = criteria
        self.tokens = self._tokens_of(words)
        self.starts = start_offsets(words.counts)
        self.lengths = words.counts
        self.needed = np.array(
            [criteria.needed_score(length) for length in words.counts.tolist()]
        )
        is_rare_item = words.sums(np.log(word_probs)[words.codes]) <= np.log(
            criteria.max_item_chance
        )
        seeds, positions = map(np.concatenate, zip(*self._seeds(words, word_probs)))
        items = words.owners()[positions]
        order = np.flatnonzero(
            (is_rare_item | (words.counts >= criteria.least_words))[items]
        )
        order = order[np.argsort(seeds[order])]
        self.seeds = seeds[order]
        self.items = items[order].astype(np.int32)
        self.offsets = (positions - self.starts[items])[order].astype(np.int32)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.seeds >> 64 - _FILTER_BITS] = True

    def _seeds(
        self, words: Words, word_probs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield seed keys and their positions in the concatenated words of all items."""
        shapes = self.criteria.shapes()
        for shape, hashes in zip(shapes, _spaced_seed_hashes(self.tokens, shapes)):
            positions = np.flatnonzero(words.remaining() > shape[-1])
            ngram_probs = np.prod(
                [word_probs[words.codes[positions + shift]] for shift in shape], axis=0
            )
            rare = positions[ngram_probs <= self.criteria.max_spaced_chance]
            selected = (
                positions[
                    self._plain_seeds(words, positions, hashes[positions], ngram_probs)
                ]
                if shape == shapes[0]
                else rare
            )
            yield hashes[selected], selected
            yield ~hashes[rare], rare

    def _plain_seeds(
        self,
        words: Words,
        positions: np.ndarray,
        ngrams: np.ndarray,
        ngram_probs: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the items' contiguous n-grams that are selected as seeds."""
        criteria = self.criteria
        items = words.owners()[positions]
        _, ngram_ids, ngram_counts = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        is_seed = ngram_probs <= criteria.max_chance
        for ranking in (
            np.lexsort((ngram_probs, items)),
            np.lexsort((ngram_probs, ngram_counts[ngram_ids], items)),
        ):
            is_seed[ranking[positions - self.starts[items] < criteria.min_seeds]] = True
        min_match_words = np.ceil(self.needed / MATCH).astype(np.int64)[items]
        window_starts = np.flatnonzero(words.remaining()[positions] >= min_match_words)
        is_seed[
            _argmin_per_range(
                ngram_probs,
                window_starts,
                min_match_words[window_starts] - criteria.seed_words + 1,
            )
        ] = True
        return is_seed

    def _tokens_of(self, words: Words) -> np.ndarray:
        """Encode each word as a 64-bit token whose upper 32 bits depend only on its stem (a fixed-length prefix)."""
        stems = (
            pc.utf8_slice_codeunits(terms, 0, _STEM_LENGTH)
            for terms in (words.distinct, self.vocabulary)
        )
        return (
            _vocabulary_indices(*stems) << 32
            | _vocabulary_indices(words.distinct, self.vocabulary)
        ).view(np.uint64)[words.codes]

    def copies_in(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the best match of each item in each text, with one row per item id."""
        best_matches = (
            (doc, item, *alignment)
            for doc, matches in self._candidates(batch["text"])
            for item, alignment in dict(matches).items()
        )
        while chunk := list(islice(best_matches, _AT_A_TIME)):
            match_rows = np.array(chunk, np.int64)
            starts = self.id_starts[match_rows[:, 1]]
            counts = self.id_counts[match_rows[:, 1]]
            for part in slice_by_size(counts, _AT_A_TIME):
                docs, items, scores, first_words, end_words = np.repeat(
                    match_rows[part], counts[part], axis=0
                ).T
                alignments = [
                    scores,
                    scores / (MATCH * self.lengths[items]),
                    first_words,
                    end_words,
                ]
                ids = [
                    batch["doc_id"].take(docs),
                    self.ids.take(concat_ranges(starts[part], counts[part])),
                ]
                yield pa.record_batch(
                    ids + alignments, ["doc_id", "item_id", *_ALIGNMENT_FIELDS]
                )

    def are_clean(self, texts: pa.Array) -> pa.Array:
        is_clean = np.ones(len(texts), bool)
        is_clean[[doc for doc, matches in self._candidates(texts) if any(matches)]] = (
            False
        )
        return pa.array(is_clean)

    def _candidates(self, texts: pa.Array) -> Iterator[tuple[int, Iterator[tuple]]]:
        """Yield the index of each matching text with an iterator that lazily computes its full alignments."""
        words = tokenize_normalized(texts)
        tokens = self._tokens_of(words)
        borders = np.append(0, np.cumsum(words.counts))
        positions, posting_starts, posting_counts = self._hits(tokens, borders)
        hit_offsets = np.searchsorted(positions, borders)
        for doc_slice in slice_by_size(
            np.diff(np.append(0, np.cumsum(posting_counts))[hit_offsets]), _AT_A_TIME
        ):
            hits = slice(hit_offsets[doc_slice.start], hit_offsets[doc_slice.stop])
            passages = self._passages(
                positions[hits], posting_starts[hits], posting_counts[hits], borders
            )
            docs, starts, ends, items = passages.T
            item_spans = Stretches(self.tokens, self.starts, self.lengths).take(items)
            passage_spans = Stretches(tokens, borders[docs] + starts, ends - starts)
            matches = passages[
                meets_alignment_threshold(item_spans, passage_spans, self.needed[items])
            ]
            matches = matches[np.lexsort(matches.T[::-1])]
            docs, match_offsets = np.unique(matches[:, 0], return_index=True)
            for doc, doc_passages in zip(
                docs.tolist(), np.split(matches[:, 1:], match_offsets[1:])
            ):
                yield doc, self._alignments(
                    tokens[borders[doc] : borders[doc + 1]], doc_passages
                )

    def _hits(self, tokens: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Return each seed hit's position and the start and length of its posting list, sorted by position."""
        shapes, hits = self.criteria.shapes(), []
        for shape, hashes in zip(shapes, _spaced_seed_hashes(tokens, shapes)):
            keys = hashes if shape == shapes[0] else ~hashes
            positions = np.flatnonzero(
                self.filter[(keys >> 64 - _FILTER_BITS).view(np.int64)]
            )
            positions = positions[
                positions + shape[-1]
                < borders[np.searchsorted(borders, positions, "right")]
            ]
            low, high = (
                np.searchsorted(self.seeds, keys[positions], side)
                for side in ("left", "right")
            )
            hits.append(np.stack([positions, low, high - low])[:, high > low])
        hits = np.hstack(hits)
        return hits[:, np.argsort(hits[0])]

    def _passages(
        self,
        positions: np.ndarray,
        posting_starts: np.ndarray,
        posting_counts: np.ndarray,
        borders: np.ndarray,
    ) -> np.ndarray:
        """Return (doc, start, end, item) for the passages around seed hits, merging overlaps for each item."""
        # Pad each text by one position so that passages from adjacent texts never merge.
        doc_offsets = borders + np.arange(len(borders))
        hit_docs = np.searchsorted(borders, positions, "right") - 1
        starts = ends = np.zeros(0, np.int64)
        for part in slice_by_size(posting_counts, _AT_A_TIME):
            postings = concat_ranges(posting_starts[part], posting_counts[part])
            docs = np.repeat(hit_docs[part], posting_counts[part])
            items = self.items[postings].astype(np.int64)
            match_starts = (
                np.repeat(positions[part], posting_counts[part])
                - borders[docs]
                - self.offsets[postings]
            )
            # Round passage bounds outward so that items of similar length get an identical passage.
            lengths = self.lengths[items]
            step = 1 << np.log2(lengths // 2 + 1).astype(np.int64)
            start = (match_starts - lengths) // step * step
            end = -(-(match_starts + 2 * lengths) // step) * step
            start = np.maximum(start, 0)
            end = np.minimum(end, borders[docs + 1] - borders[docs])
            starts = np.sort(np.append(starts, items << 32 | doc_offsets[docs] + start))
            ends = np.sort(np.append(ends, items << 32 | doc_offsets[docs] + end))
            has_gap = starts[1:] > ends[:-1]
            starts = starts[np.append(True, has_gap)]
            ends = ends[np.append(has_gap, True)]
        items = starts >> 32
        starts = starts & 0xFFFFFFFF
        ends = ends & 0xFFFFFFFF
        docs = np.searchsorted(doc_offsets, starts, "right") - 1
        return np.column_stack(
            [docs, starts - doc_offsets[docs], ends - doc_offsets[docs], items]
        )

    def _alignments(
        self, text: np.ndarray, passages: np.ndarray
    ) -> Iterator[tuple[int, tuple[int, int, int]]]:
        """Yield (item, (score, first word, end word)) for each match. An item repeats only with a higher score."""
        best_scores = {}
        for (start, end), group in groupby(
            map(np.ndarray.tolist, passages), key=lambda passage: passage[:2]
        ):
            passage = text[start:end]
            cached_next_row = lru_cache(_KEPT_ROW_BYTES // passage.nbytes)(next_row)
            for *_, item in group:
                item_tokens = self.tokens[
                    self.starts[item] : self.starts[item] + self.lengths[item]
                ]
                if best_scores.get(item, 0) < MATCH * len(item_tokens):
                    score, item_end, passage_end = smith_waterman(
                        item_tokens, passage, cached_next_row
                    )
                    if score > best_scores.get(item, 0):
                        length = smith_waterman(
                            item_tokens[:item_end][::-1],
                            passage[:passage_end][::-1],
                            cached_next_row,
                        )[2]
                        best_scores[item] = score
                        yield item, (
                            score,
                            start + passage_end - length,
                            start + passage_end,
                        )
