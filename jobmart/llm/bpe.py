"""Column expressions for BPE encoding and decoding. Rows are processed independently, so there is no shuffle."""

import os
from array import array
from copy import copy
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from jobmart.llm.batches import to_list_array, apply_text_udf, to_python_strings
from jobmart.llm.bounded import share
from jobmart.llm.transducers import StreamingDecoder, StreamingEncoder, Vocabulary

# Number of characters or tokens passed to the streaming encoder or decoder per call.
_CHUNK_SIZE = 1 << 16


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BytePairCodec:
    """Encodes and decodes text with the vocabulary from a tokenizer JSON file. Executors need no copy of the file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.vocabulary = Vocabulary(Path(path).read_text("utf-8"))

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without added tokens, truncation or padding. Null or empty text yields no ids.

        Special tokens that appear literally in the text are mapped to their own ids.
        """
        broadcast = share(self.spark, StreamingEncoder(self.vocabulary))
        return apply_text_udf(
            lambda texts: _encode_batch(copy(broadcast.value), texts),
            "array<int>",
            text,
        )

    def decode(self, ids: Column | str, as_text: bool | None = None) -> Column:
        """Decode an array of token ids. Null and unknown ids are skipped, and a null array yields an empty string.

        By default this follows the tokenizer file: if it defines no decoder, the raw token strings are listed. Set
        ``as_text`` to get readable text regardless, missing only what the vocabulary's normalizer dropped.
        """
        broadcast = share(self.spark, self._decoder(as_text))
        return arrow_udf(
            lambda id_lists: _decode_batch(copy(broadcast.value), id_lists), "string"
        )(ids)

    def round_trip(self, text: Column | str, as_text: bool | None = None) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""
        broadcast = share(
            self.spark, (StreamingEncoder(self.vocabulary), self._decoder(as_text))
        )

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoder, decoder = map(copy, broadcast.value)
            ids = _encode_batch(encoder, texts)
            return pa.StructArray.from_arrays(
                [ids, _decode_batch(decoder, ids)], ["ids", "decoded"]
            )

        return apply_text_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: string>", text
        )

    def _decoder(self, as_text: bool | None) -> StreamingDecoder:
        return StreamingDecoder(
            self.vocabulary,
            self.vocabulary.decodes_bytes if as_text is None else as_text,
        )


def _encode_batch(encoder: StreamingEncoder, texts: pa.Array) -> pa.Array:
    tokens, offsets = array("i"), [0]
    for text in to_python_strings(texts):
        for start in range(0, len(text), _CHUNK_SIZE):
            tokens += encoder.feed(
                text[start : start + _CHUNK_SIZE],
                final=start + _CHUNK_SIZE >= len(text),
            )
        offsets.append(len(tokens))
    return to_list_array(np.asarray(tokens), np.diff(offsets))


def _decode_batch(decoder: StreamingDecoder, id_lists: pa.Array) -> pa.Array:
    def decode_tokens(tokens: np.ndarray) -> str:
        parts = [
            decoder.feed(tokens[start : start + _CHUNK_SIZE].tolist())
            for start in range(0, len(tokens), _CHUNK_SIZE)
        ]
        return "".join(parts) + decoder.feed([], final=True)

    ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    return pa.array(
        list(
            map(
                decode_tokens,
                np.split(id_lists.flatten().fill_null(-1).to_numpy(), ends)[:-1],
            )
        ),
        pa.string(),
    )
