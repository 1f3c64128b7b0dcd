"""Estimate the probability that a text is toxic, using gradient-boosted trees over a few dense features.

A short built-in list of insults is supplemented by a lexicon of toxic words and prefixes learned from the labelled
texts, in any language. Training is cross-fitted: a text's features use the lexicon learned from the other folds, and
the isotonic calibration is fitted only on out-of-fold margins.

Texts are never truncated, and each needs tens of times its size in Python worker memory. An empty input table produces
no rows. Extra columns are ignored or passed through, regardless of their names.
"""

import re
import unicodedata
from collections.abc import Iterator
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    expr,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from jobmart.llm.batches import (
    matrix_to_list_array,
    from_lists,
    apply_text_udf,
    to_python_strings,
    iter_text_slices,
)
from jobmart.llm.bounded import sample_labelled_docs, share
from jobmart.llm.learners import BoostedTrees, Isotonic
from jobmart.llm.words import CharacterArray, Words
from jobmart.sources.workspace import stage

FEATURES = (
    "listed_density",
    "sure_density",
    "likely_density",
    "sure_words",
    "likely_words",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouted_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_insult_density",
    "words",
)

# Common insults and second-person pronouns in English, French, German and Spanish.
INSULTS = frozenset(
    "asshole bastard bitch cretin dumb dumbass fuck idiot imbecile jerk loser moron scumbag shit stupid "
    "abruti connard connasse crétin imbécile salaud salope arschloch dummkopf trottel vollidiot "
    "cabrón estúpido gilipollas idiota imbécil".split()
)
SECOND_PERSON = frozenset(
    "you your yours yourself youre u ur tu toi vous votre dich dir dein deine euch tú ti usted ustedes vosotros".split()
)

NUM_FOLDS = 4

# A lexicon term needs at least this share of toxic occurrences; its log-likelihood ratio grades it as likely or sure.
_TOXIC_SHARE = 0.7
_LIKELY_EVIDENCE = 8.0
_SURE_EVIDENCE = 14.0
_LIKELY, _SURE = 1, 2
_STEM_LENGTHS = (4, 5, 6, 7)
_CONTEXT_WINDOW_WORDS = 5

# Map leetspeak digits and symbols to the letters they replace.
_LEET_TRANSLATION = str.maketrans("013457@$!", "oieastasi")
_WORD_CORE_PATTERN = re.compile(r"[\w$](?:.*\w)?", re.DOTALL)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_OBFUSCATION_PATTERN = re.compile(
    r"[^\W\d_][\d@$!*#]+[^\W\d_]|^[\d$][^\W\d_]{3}|^(?:\w[.\-_]){3}|([^\W\d_])\1\1"
)


def deobfuscate_word(word: str) -> tuple[str, bool]:
    """Return a word's lowercase letters with obfuscation (1d10t, i.d.i.o.t, idiooot) undone, and whether it had any."""
    core_match = _WORD_CORE_PATTERN.search(unicodedata.normalize("NFKC", word).lower())
    word = core_match[0] if core_match else ""
    if is_obfuscated := bool(_OBFUSCATION_PATTERN.search(word)):
        word = _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_LEET_TRANSLATION))
    return word if word.isalpha() else "".join(filter(str.isalpha, word)), is_obfuscated


def deobfuscate_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Vectorised ``deobfuscate_word``. Most words are letters plus trailing punctuation and skip the Python fallback."""
    normalised = pc.ascii_rtrim(pc.utf8_lower(words), punctuation.replace("_", ""))
    characters = CharacterArray(pc.utf8_lower(words))
    code_points = characters.all.view(np.uint32)
    is_tripled = (
        (code_points == np.roll(code_points, 1))
        & (code_points == np.roll(code_points, -1))
        & (code_points >= ord("a"))
    )
    needs_fallback = ~pc.utf8_is_alpha(normalised).to_numpy(zero_copy_only=False) | (
        characters.count(is_tripled | (code_points >= 0x1D00)) > 0
    )
    fallback_results = [
        deobfuscate_word(word)
        for word in to_python_strings(words.filter(needs_fallback))
    ]
    is_obfuscated = np.zeros(len(words), bool)
    is_obfuscated[needs_fallback] = [flag for _, flag in fallback_results]
    return (
        pc.replace_with_mask(
            normalised,
            pa.array(needs_fallback),
            pa.array([word for word, _ in fallback_results], normalised.type),
        ),
        is_obfuscated,
    )


class Lexicon(NamedTuple):
    """Toxic terms and their grades. ``terms`` holds whole words and prefixes, the latter ending in ``*``.

    ``grades`` has one row per term, plus a final row of zeros for unmatched words. Column k holds the grades learned
    with fold k held out, and column NUM_FOLDS those learned from all folds.
    """

    terms: pa.Array
    grades: np.ndarray

    @classmethod
    def of(cls, grades: dict[str, list[int]]) -> "Lexicon":
        return cls(
            pa.array(list(grades), pa.string()),
            np.array([*grades.values(), [0] * (NUM_FOLDS + 1)], np.int8),
        )

    def grades_of(self, normalised_words: pa.Array) -> np.ndarray:
        """Return each word's maximum grades across its exact and prefix matches."""
        stems = pc.if_else(
            pc.ends_with(self.terms, "*"), pc.ascii_rtrim(self.terms, "*"), None
        )
        stem_matches = [
            pc.index_in(pc.utf8_slice_codeunits(normalised_words, 0, length), stems)
            for length in _STEM_LENGTHS
        ]
        row_indices = [
            index.fill_null(-1).to_numpy()
            for index in (pc.index_in(normalised_words, self.terms), *stem_matches)
        ]
        return np.maximum.reduce(
            [self.grades.take(index, axis=0) for index in row_indices]
        )


def extract_text_features(
    lexicon: Lexicon, texts: pa.Array, folds: np.ndarray
) -> np.ndarray:
    """Return one row of FEATURES per text, using its out-of-fold lexicon. Fold NUM_FOLDS uses the full lexicon."""
    words = Words.of(texts)
    normalised, is_obfuscated = deobfuscate_words(words.distinct)
    characters = CharacterArray(words.distinct)
    word_counts = np.maximum(words.counts, 1)
    lengths = characters.lengths[words.codes]
    is_obfuscated = is_obfuscated[words.codes]
    char_masks = (
        np.strings.isupper(characters.all),
        characters.among("!?"),
        ~np.strings.isalnum(characters.all),
    )
    upper_counts, exclamation_counts, punctuation_counts = (
        characters.count(mask)[words.codes] for mask in char_masks
    )
    is_all_caps = (upper_counts > 1) & (upper_counts + punctuation_counts == lengths)
    is_insult, is_second_person = (
        np.asarray(pc.is_in(normalised, pa.array(word_set)))[words.codes]
        for word_set in (INSULTS, SECOND_PERSON)
    )
    grades = np.maximum(
        lexicon.grades_of(normalised)[words.codes, np.repeat(folds, words.counts)],
        _SURE * is_insult,
    )
    char_counts = np.maximum(words.sums(lengths), 1)
    sure_counts = words.sums(grades >= _SURE)
    likely_counts = words.sums(grades >= _LIKELY)

    toxic_positions = np.flatnonzero(grades)
    text_indices = words.owners()
    proximity = np.zeros(len(toxic_positions))
    for distance in range(_CONTEXT_WINDOW_WORDS, 0, -1):
        for neighbours in (
            np.maximum(toxic_positions - distance, 0),
            np.minimum(toxic_positions + distance, len(text_indices) - 1),
        ):
            in_same_text = (
                text_indices[neighbours] == text_indices[toxic_positions]
            ) & (abs(neighbours - toxic_positions) == distance)
            proximity[in_same_text & is_second_person[neighbours]] = 1 / distance
    return np.column_stack(
        [
            words.sums(is_insult) / word_counts,
            sure_counts / word_counts,
            likely_counts / word_counts,
            sure_counts,
            likely_counts,
            words.sums(is_second_person) / word_counts,
            np.bincount(text_indices[toxic_positions], proximity, len(word_counts))
            / np.maximum(likely_counts, 1),
            words.sums(upper_counts) / char_counts,
            words.sums(is_all_caps) / word_counts,
            words.sums(exclamation_counts) / char_counts,
            words.sums(punctuation_counts) / char_counts,
            words.sums(is_obfuscated) / word_counts,
            np.bincount(
                text_indices[toxic_positions],
                is_obfuscated[toxic_positions],
                len(word_counts),
            )
            / word_counts,
            words.counts,
        ]
    )


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_training_rows: int = 40_000,
    ) -> "ToxicityModel":
        """Train on the full text of at most ``max_training_rows`` labelled documents.

        If all labels are equal, every text gets that label as its score. With no labels, every text scores 0.5.
        """
        sample_df = sample_labelled_docs(
            docs, labels, label, max_training_rows
        ).withColumn("key", xxhash64("text"))
        sample_df = stage(sample_df.withColumn("fold", pmod("key", lit(NUM_FOLDS))))
        lexicon = _learn_lexicon(sample_df)
        broadcast_lexicon = share(docs.sparkSession, lexicon)

        def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                extract_text_features(broadcast_lexicon.value, texts, folds.to_numpy())
            )

        table = sample_df.withColumn(
            "text",
            apply_text_udf(extract_features, "array<double>", "text", col("fold")),
        ).toArrow()
        # Deduplicate by text hash and label; the sorted order also makes training deterministic.
        table = table.take(
            np.unique(
                table["key"].to_numpy() ^ table["label"].to_numpy(), return_index=True
            )[1]
        )
        features = from_lists(table["text"])[0].reshape(-1, len(FEATURES))
        targets = table["label"].to_numpy()
        folds = table["fold"].to_numpy()
        margins = np.zeros(len(table))
        fold_models = [
            BoostedTrees.fit(features[folds != fold], targets[folds != fold])
            for fold in range(NUM_FOLDS)
        ]
        for fold, trees in enumerate(fold_models):
            margins[folds == fold] = trees.margins(features[folds == fold])
        return cls(
            lexicon, BoostedTrees.mean_of(fold_models), Isotonic.fit(margins, targets)
        )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the calibrated probability for the full text. Null is scored as empty; equal texts get equal scores."""
        broadcast_model = share(spark, tuple(self))

        def score(texts: pa.Array) -> pa.Array:
            lexicon, trees, calibration = broadcast_model.value
            features = extract_text_features(
                lexicon, texts, np.full(len(texts), NUM_FOLDS)
            )
            return pa.array(calibration.probabilities(trees.margins(features)))

        return apply_text_udf(score, "double", text)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the texts containing each word per (fold, label) cell, encoded as ``2 * fold + label`` (1 for toxic)."""
    for batch in iter_text_slices(batches):
        words = Words.of(batch["text"])
        word_text_keys = np.sort(words.codes * len(batch) + words.owners())
        codes, text_indices = np.divmod(
            word_text_keys[np.diff(word_text_keys, prepend=-1) > 0], len(batch)
        )
        cells = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy(
            zero_copy_only=False
        )
        word_cell_keys, counts = np.unique(
            codes * 2 * NUM_FOLDS + cells[text_indices], return_counts=True
        )
        codes, cells = np.divmod(word_cell_keys, 2 * NUM_FOLDS)
        yield pa.record_batch(
            {
                "word": deobfuscate_words(words.distinct)[0].take(codes),
                "cell": cells,
                "n": counts,
            }
        )


def _learn_lexicon(sample_df: DataFrame) -> Lexicon:
    """Learn the terms strongly associated with toxic texts, graded once per held-out fold and once on all folds."""
    cell_columns = [f"cell_{cell}" for cell in range(2 * NUM_FOLDS)]
    word_counts = sample_df.mapInArrow(
        _count_document_frequencies, "word string, cell bigint, n bigint"
    ).groupBy("word")
    word_counts = stage(
        word_counts.agg(
            *(
                expr(f"sum(if(cell = {cell}, n, 0)) AS {name}")
                for cell, name in enumerate(cell_columns)
            )
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in cell_columns]
    totals = [total or 0 for total in word_counts.agg(*sum_exprs).first()]
    base_rate = (sum(totals[1::2]) + 1) / (sum(totals) + 2)

    def compute_grade(held_out_fold: int) -> Column:
        training_folds = [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
        clean_count, toxic_count = (
            sum(col(cell_columns[2 * fold + label]) for fold in training_folds)
            for label in (0, 1)
        )
        toxic_share = (toxic_count + base_rate / 2) / (toxic_count + clean_count + 0.5)
        log_likelihood_ratio = toxic_count * log(
            toxic_share / base_rate
        ) + clean_count * log((1 - toxic_share) / (1 - base_rate))
        grade = (log_likelihood_ratio >= _LIKELY_EVIDENCE).cast("int") + (
            log_likelihood_ratio >= _SURE_EVIDENCE
        ).cast("int")
        return when(
            toxic_share >= max(_TOXIC_SHARE, (1 + base_rate) / 2), grade
        ).otherwise(0)

    stems = [
        expr(f"if(length(word) >= {length}, left(word, {length}) || '*', NULL)")
        for length in _STEM_LENGTHS
    ]
    term_counts = (
        word_counts.withColumn("term", explode(array("word", *stems)))
        .where("term != ''")
        .groupBy("term")
        .agg(*sum_exprs)
    )
    term_grades = term_counts.select(
        "term", array(*map(compute_grade, range(NUM_FOLDS + 1))).alias("grades")
    )
    return Lexicon.of(dict(term_grades.where(array_max("grades") > 0).collect()))
