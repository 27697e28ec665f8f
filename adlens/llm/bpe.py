"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Long texts are encoded in pieces.  A piece ends only between a visible
character and a space or line feed, where the split pattern always starts a new
match, so the ids equal those of the whole text.  The pattern takes a run of white
space as one match, but for its last character before a word; long runs are
encoded as that match, since the pattern's search would run out of memory on them.

Defined cases: a null or empty text gives no ids and decodes to no bytes;
repeated rows are encoded alike; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.batches import with_columns

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SAFE_END = re.compile(r"\S(?=[ \n])")
PIECE_CHARS = 100_000
#: White space as the split pattern means it; Python's own class also holds the separators 1C to 1F.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """An encoding without special tokens from the lines of a ``.tiktoken`` file."""
    pairs = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """The text cut at the first safe boundary after every ``size`` characters."""
    found, start = [], 0
    while len(text) - start > size and (end := SAFE_END.search(text, start + size)):
        found.append(text[start : end.end()])
        start = end.end()
    return [*found, text[start:]]


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[np.ndarray]:
    """The ids of a whole text, piece by piece."""
    found, start = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        found += [encoding.encode_to_numpy(piece) for piece in pieces(text[start : space.start()])]
        found.append(np.array(encoding._encode_single_piece(text[space.start() : end]), np.uint32))
        start = end
    return found + [encoding.encode_to_numpy(piece) for piece in pieces(text[start:])]


def encode(
    docs: DataFrame, rank_path: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """``docs`` with the token ids of the whole text as an array of int.

    With ``decoded``, that column holds the bytes that the ids decode to, in the
    same pass.
    """
    ranks = _shared_file(docs.sparkSession, rank_path)

    def prepare():
        encoding = load_encoding(ranks.value)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found, ends, back = [np.empty(0, np.uint32)], [0], []
            for value in batch.column(text).to_pylist():
                rows = token_ids(encoding, value or "")
                found += rows
                ends.append(ends[-1] + sum(map(len, rows)))
                if decoded:
                    back.append(b"".join(encoding.decode_bytes(row.tolist()) for row in rows))
            values = np.concatenate(found).astype(np.int32)
            values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            return [values, pa.array(back, pa.binary())] if decoded else [values]

        return compute

    added = f"`{ids}` array<int>" + (f", `{decoded}` binary" if decoded else "")
    return with_columns(docs, text, added, prepare)


def decode(tokens: DataFrame, rank_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that the ids stand for; they need not be valid UTF-8."""
    ranks = _shared_file(tokens.sparkSession, rank_path)

    def prepare():
        encoding = load_encoding(ranks.value)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            rows = batch.column(ids)
            return [pa.array([encoding.decode_bytes((row.as_py() or [])) for row in rows], pa.binary())]

        return compute

    return with_columns(tokens, ids, f"`{decoded}` binary", prepare)


def _shared_file(spark: SparkSession, path: str):
    """A vocabulary file of the submitting machine, sent to the executors once."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def round_trip_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document the number of ids and the SHA-256 of the ids and of the decoded bytes."""
    return encode(docs.select("doc_id", "text"), rank_path, decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
