"""Streaming byte-pair encoding and decoding, implemented as transducers that consume chunks and keep bounded state.

Based on Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023): appended text can change earlier tokens
only within a lookahead distance that depends on the merge list alone.
"""

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Sequence

import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map these bytes to their own code points, and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# Split pattern of the byte-level pre-tokenizer when the tokenizer config does not define one.
_DEFAULT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# Latin letters and common punctuation are already in NFC and behave the same in all Unicode versions.
_NON_LATIN_PATTERN = re.compile("[^\x00-\u024f\u2010-\u2027]")

_SHORT_PIECE = 48
_CACHE_BYTES = 80 << 20
_BYTES_PER_ENTRY = 150
# Number of trailing characters of a run that are re-split with the next chunk; longer than any contraction.
_RUN_CONTEXT = 4


def compute_lookahead_bytes(
    merges: Sequence[tuple[int, int, int]], lengths: Sequence[int]
) -> int:
    """Return how many bytes must follow a token before it is stable. Merges are (left, right, result) in rank order.

    The unstable suffix starts at the end of the known text. It extends over the token on its left only if a merge joins
    that token to one that can appear at the suffix boundary, and merges apply in rank order. ``max_reach`` holds, for
    each token, the furthest the boundary can have moved while that token is at the boundary.
    """
    max_reach, seen_tokens = [0] * len(lengths), set()
    for left, right, result in merges:
        if result in seen_tokens:
            raise ValueError(
                "a merge makes a token that an earlier merge makes or uses, so no lookahead is known"
            )
        seen_tokens.update((left, right, result))
        max_reach[left] = max_reach[result] = max(
            max_reach[left], max_reach[right] + lengths[left]
        )
    return max(max_reach, default=0)


class Vocabulary:
    """A byte-level BPE model in the JSON format of the tokenizers library, with or without an end-of-word suffix.

    That library is used only to normalise and pre-tokenize non-Latin text, where Unicode versions differ.
    """

    def __init__(self, description: str):
        settings = json.loads(description)
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        _validate_tokenizer_settings(settings)
        token_to_id = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {token["content"]: token["id"] for token in added_tokens}
        self.decodes_bytes = settings["decoder"] is not None
        self.spellings = [""] * (max((token_to_id | self.special).values()) + 1)
        for token, token_id in (token_to_id | self.special).items():
            self.spellings[token_id] = token
        self.lengths = [
            len(token.removesuffix(self.suffix)) for token in self.spellings
        ]
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self.inner, self.final = (
            [token_to_id[character + suffix] for character in alphabet]
            for suffix in ("", self.suffix)
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        self.ranks = [{} for _ in self.spellings]
        self.results = [result for _, _, result in merges]
        for rank, (left, right, _) in enumerate(merges):
            self.ranks[left][right] = rank
        self.lookahead = compute_lookahead_bytes(merges, self.lengths)
        self.window = 4 * (self.lookahead + max(self.lengths))
        tokenizer = Tokenizer.from_str(
            json.dumps(settings | {"model": model | {"vocab": {}, "merges": []}})
        )
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.lower_case = {"type": "Lowercase"} in _get_pipeline_steps(
            settings["normalizer"]
        )
        split_step = _get_pipeline_steps(settings["pre_tokenizer"])[0]
        self.pattern = regex.compile(
            split_step["pattern"]["Regex"]
            if "pattern" in split_step
            else _DEFAULT_PATTERN
        )
        self.special_pattern = re.compile(
            "|".join(map(re.escape, sorted(self.special, key=len)[::-1])) or "(?!)"
        )

    def normalised(self, text: str) -> str:
        if self.normalizer is not None and _NON_LATIN_PATTERN.search(text):
            return self.normalizer.normalize_str(text)
        return text.lower() if self.lower_case else text

    def pieces(self, normalised: str) -> list[str]:
        """Pre-tokenize text into the pieces within which merges apply. Only whitespace may be dropped between them."""
        if _NON_LATIN_PATTERN.search(normalised):
            return [
                normalised[start:end]
                for _, (start, end) in self.splitter.pre_tokenize_str(normalised)
            ]
        return self.pattern.findall(normalised)

    def merged(self, data: bytes, ends_word: bool = True) -> list[int]:
        """Encode at most one window of bytes by repeatedly applying the lowest-ranked merge, leftmost first."""
        merge_ranks = self.ranks
        results = self.results
        sentinel_rank = len(self.results)
        tokens = list(map(self.inner.__getitem__, data))
        if ends_word:
            tokens[-1] = self.final[data[-1]]
        ranks = [
            merge_ranks[left].get(right, sentinel_rank)
            for left, right in zip(tokens, tokens[1:])
        ]
        while ranks and (rank := min(ranks)) < sentinel_rank:
            index = ranks.index(rank)
            tokens[index] = token = results[rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = merge_ranks[tokens[index - 1]].get(
                    token, sentinel_rank
                )
            if index < len(ranks):
                ranks[index] = merge_ranks[token].get(tokens[index + 1], sentinel_rank)
        return tokens

    def token_bytes(self, as_text: bool) -> list[bytes]:
        """Return the decoded bytes for each token id.

        With ``as_text`` these are the token's raw bytes, with a space for an end-of-word suffix. Otherwise they are
        its vocabulary string followed by a space.
        """
        if not as_text:
            return [f"{token} ".encode() for token in self.spellings]
        return [
            (
                token.encode() + b" " * bool(self.suffix)
                if token in self.special
                else bytes(map(_CHAR_TO_BYTE.get, token[:length]))
                + b" " * (length < len(token))
            )
            for token, length in zip(self.spellings, self.lengths)
        ]


def _get_pipeline_steps(component: dict | None) -> list[dict]:
    return (
        component.get("normalizers", component.get("pretokenizers", [component]))
        if component
        else []
    )


def _validate_tokenizer_settings(settings: dict) -> None:
    """Require plain BPE with either the default ByteLevel split or a whitespace-dropping Split and then ByteLevel."""
    model = settings["model"]
    pre_tokenizers = _get_pipeline_steps(settings["pre_tokenizer"])
    layout = [
        (step["type"], step.get("behavior", step.get("use_regex")))
        for step in pre_tokenizers
    ]
    drops_whitespace = layout == [("Split", "Removed"), ("ByteLevel", False)]
    supported_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}] + [
        _COLLAPSE_WHITESPACE_NORMALIZER
    ] * drops_whitespace
    unsupported_options = [
        step not in supported_normalizers
        for step in _get_pipeline_steps(settings["normalizer"])
    ]
    unsupported_options += [step.get("add_prefix_space") for step in pre_tokenizers]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in settings["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or not (drops_whitespace or layout == [("ByteLevel", True)])
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


class _PieceCache(dict):
    """Cache of packed token ids by piece, cleared when it exceeds its size limit."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.size = vocabulary, 0

    def __missing__(self, piece: str) -> bytes:
        if self.size > _CACHE_BYTES:
            self.clear()
            self.size = 0
        self[piece] = packed = array(
            "i", self.vocabulary.merged(piece.encode())
        ).tobytes()
        self.size += len(packed) + _BYTES_PER_ENTRY
        return packed


class StreamingEncoder:
    """Incrementally encode text into token ids. The output does not depend on how input is chunked across ``feed`` calls.

    Between calls it buffers a few characters and at most one window of bytes, which is a multiple of the lookahead.
    Only an unbroken run of combining marks is buffered in full, since normalisation may reorder it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._cache = _PieceCache(vocabulary)
        self._special_length = max(map(len, vocabulary.special), default=0)
        self._raw = ""
        self._normalised = ""
        self._unmerged = b""

    def held(self) -> int:
        """Return the number of characters and bytes buffered until more input arrives."""
        return len(self._raw) + len(self._normalised) + len(self._unmerged)

    def feed(self, text: str, final: bool = False) -> array:
        """Consume a chunk and return the newly stable tokens. ``final`` flushes, so the next call starts a new text."""
        text = self._raw + text
        tokens = array("i")
        start = 0
        stable_end = len(text) if final else len(text) - self._special_length
        for special_match in self.vocabulary.special_pattern.finditer(text):
            if special_match.start() <= stable_end:
                self._read_text(text[start : special_match.start()], tokens, final=True)
                tokens.append(self.vocabulary.special[special_match[0]])
                start = special_match.end()
        stable_end = max(stable_end, start)
        self._raw = (
            self._read_text(text[start:stable_end], tokens, final) + text[stable_end:]
        )
        return tokens

    def _read_text(self, text: str, tokens: array, final: bool) -> str:
        """Encode complete pieces and the stable prefix of the next. Return the suffix that cannot be normalised yet."""
        boundary = (
            len(text)
            if final
            else next(
                (
                    index
                    for index in reversed(range(len(text)))
                    if _is_normalisation_boundary(text[index])
                ),
                0,
            )
        )
        normalised = self._normalised + self.vocabulary.normalised(text[:boundary])
        pieces = self.vocabulary.pieces(normalised)
        start = len(normalised)
        while not final and pieces and start > len(normalised) - _RUN_CONTEXT:
            piece_start = normalised.rindex(pieces[-1], 0, start)
            if piece_start + len(pieces[-1]) <= len(normalised) - _RUN_CONTEXT:
                break
            start = piece_start
            pieces.pop()
        self._read_pieces(pieces, tokens)
        stable_end = max(start, len(normalised) - 2 * _RUN_CONTEXT)
        self._read_bytes(normalised[start:stable_end].encode(), tokens, final=False)
        self._normalised = normalised[stable_end:]
        return text[boundary:]

    def _read_pieces(self, pieces: list[str], tokens: array) -> None:
        """Encode complete pieces. All tokens are stable once a piece ends, so short pieces can be cached."""
        if not self._unmerged and max(map(len, pieces), default=0) <= _SHORT_PIECE:
            return tokens.frombytes(b"".join(map(self._cache.__getitem__, pieces)))
        for piece in pieces:
            if self._unmerged or len(piece) > _SHORT_PIECE:
                self._read_bytes(piece.encode(), tokens, final=True)
            else:
                tokens.frombytes(self._cache[piece])

    def _read_bytes(self, data: bytes, tokens: array, final: bool) -> None:
        """Encode a piece in sliding windows, emitting tokens that end at least the lookahead before the window's end."""
        vocabulary = self.vocabulary
        data = self._unmerged + data
        start = 0
        window_size = vocabulary.window
        while len(data) - start > window_size:
            stable_end = start + window_size - vocabulary.lookahead
            for token in vocabulary.merged(
                data[start : start + window_size], ends_word=False
            ):
                if start + vocabulary.lengths[token] > stable_end:
                    break
                tokens.append(token)
                start += vocabulary.lengths[token]
        self._unmerged = b"" if final else data[start:]
        if final:
            tokens.extend(vocabulary.merged(data[start:]))


def _is_normalisation_boundary(character: str) -> bool:
    """Return whether a character never composes with preceding text, unlike combining marks and Hangul jamo."""
    return (
        unicodedata.category(character)[0] != "M"
        and not "\u1160" <= character <= "\u11ff"
    )


class StreamingDecoder:
    """Incrementally decode token ids into text, buffering only an incomplete UTF-8 sequence or a trailing space.

    With ``as_text``, tokens decode to their bytes; otherwise to their vocabulary strings, separated by spaces.
    Invalid UTF-8 decodes to the replacement character, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary, as_text: bool):
        self._bytes = dict(enumerate(vocabulary.token_bytes(as_text)))
        self._separator = b" " if vocabulary.suffix or not as_text else b""
        self._pending = b""

    def feed(self, tokens: Sequence[int], final: bool = False) -> str:
        """Consume tokens and return the newly stable text. ``final`` flushes, so the next call starts a new text."""
        data = self._pending + b"".join(filter(None, map(self._bytes.get, tokens)))
        text, bytes_consumed = codecs.utf_8_decode(
            data.removesuffix(self._separator), "replace", final
        )
        self._pending = b"" if final else data[bytes_consumed:]
        return text
