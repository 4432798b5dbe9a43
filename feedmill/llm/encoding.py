"""SentencePiece encoding and decoding, with deterministic BPE-dropout.

Skipping some merges exposes a model to multiple tokenizations of each word. Each dropout decision
is derived from a hash of the seed, the document key, the position in the text and the two pieces.
Token ids are therefore stable across reruns, task retries and repartitioning, and vary with the seed.
No shuffle is required.
"""

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm import arrays
from feedmill.llm.frames import with_fields
from feedmill.llm.piece_model import PieceModel, load_piece_model
from feedmill.session import configure

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_pieces(
    documents: DataFrame,
    model_path: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, adding ``token_ids``, ``n_tokens`` and ``lossless`` (whether the text round-trips).

    Each candidate merge is skipped with probability ``dropout``: 0 gives the standard SentencePiece
    encoding and 1 gives single characters. The only deviation is U+2581, which SentencePiece treats
    as a space but is byte-encoded here so that it round-trips. ``model_path`` is read on the driver
    and defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Texts are never truncated. Empty text yields an empty array and null text yields null. Invalid
    UTF-8 bytes become U+FFFD, and the row is marked as not lossless. Rows with the same text and key
    (including a null key) get the same ids. Existing columns with the output names are overwritten.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    configure(documents.sparkSession)
    model = _load_model(model_path)

    def encode(texts: pa.Array, keys: pa.Array, is_valid_utf8: pa.Array) -> pa.Array:
        ids = model.encode(texts, keys.to_numpy(), dropout)
        lossless = pc.and_(
            is_valid_utf8, pc.equal(model.decode(ids), texts.cast(pa.binary()))
        ).fill_null(True)
        n_tokens = ids.value_lengths().fill_null(0).cast(pa.int64())
        return arrays.to_struct_array(
            token_ids=ids, n_tokens=n_tokens, lossless=lossless
        )

    encode_udf = arrays.make_text_udf(
        encode, "token_ids array<int>, n_tokens long, lossless boolean"
    )
    return with_fields(
        documents,
        encode_udf(
            F.make_valid_utf8(text), F.xxhash64(F.lit(seed), key), F.is_valid_utf8(text)
        ),
    )


def decode_pieces(
    df: DataFrame,
    model_path: str | None = None,
    token_ids: str = "token_ids",
    text: str = "text",
) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column, overwriting it if it exists.

    Null input yields null. Control ids are skipped. Null ids, out-of-vocabulary ids and invalid
    UTF-8 bytes decode to U+FFFD.
    """
    configure(df.sparkSession)
    model = _load_model(model_path)

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return df.withColumn(text, F.make_valid_utf8(decode_udf(token_ids).cast("string")))


def _load_model(model_path: str | None) -> PieceModel:
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass model_path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    return load_piece_model(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
