"""Linear-time byte-level BPE encoding and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning
it re-encodes to the same two tokens. Merges therefore need not be replayed: an Aho-Corasick automaton finds
the longest token ending at each byte, and the encoder backtracks until all adjacent pairs are compatible.
Bytes are stored as Latin-1 text, one character per byte, because the automaton requires strings.
"""

import base64
import os
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import list_array, struct_array
from tillhouse.llm.tasks import map_text_batches, ship_library

# Pre-tokenisation pattern of the public 50k vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Letters and digits added after Unicode 16. The regex package recognises them, but tiktoken does not.
_NEWER_UNICODE_PATTERN = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_UNICODE_NONCHARACTER = "\uffff"

# Size limit for each worker's piece and token-pair caches. A cache is cleared when it is full.
_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_PIECE_LENGTH = 40
_DECODE_BATCH_SIZE = 256


class BytePairTokenizer:
    """Column functions that encode text to the same ids as tiktoken's ``encode_ordinary`` and decode ids to bytes.

    Each function reads only its input column, so other columns, duplicate rows and empty DataFrames
    need no special handling.

    Args:
        ranks_path: A local file with a base64 token and its rank on each line. Defaults to
            ``byte_bpe_50k.tiktoken`` in the ``TOKENIZER_DIR`` directory. The vocabulary is broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ):
        ship_library(spark)
        path = ranks_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE
        )
        self._spark = spark
        self._encoder = spark.sparkContext.broadcast(_get_encoder(path, pattern))
        self._spellings = spark.sparkContext.broadcast(
            _get_encoder(path, pattern).spellings()
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation or special tokens. Null or empty text yields no ids."""
        encoder = self._encoder
        return map_text_batches(
            self._spark,
            lambda texts: encoder.value.encode_texts(texts),
            "array<int>",
            text,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        id_to_bytes = self._spellings

        @F.arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            starts = range(0, len(id_lists), _DECODE_BATCH_SIZE)
            return pa.concat_arrays(
                [
                    _decode_token_ids(
                        id_lists.slice(start, _DECODE_BATCH_SIZE), id_to_bytes.value
                    )
                    for start in starts
                ]
            )

        return decode_batch(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single Python UDF, returning a struct of ``ids`` and ``decoded`` bytes."""
        encoder = self._encoder
        id_to_bytes = self._spellings

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode_texts(texts)
            return struct_array(
                ids=ids, decoded=_decode_token_ids(ids, id_to_bytes.value)
            )

        return map_text_batches(
            self._spark,
            encode_and_decode,
            "struct<ids: array<int>, decoded: binary>",
            text,
        )


class Encoder:
    """A backtracking BPE encoder for a vocabulary that maps token bytes to ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._id_limit = max(self._tokens) + 1
        self._halves = {
            rank: self._last_merge(token)
            for token, rank in self._ranks.items()
            if len(token) > 1
        }
        self._shorter = {
            rank: self._longest_proper_suffix(token)
            for token, rank in self._ranks.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, rank)
        self._automaton.make_automaton()
        self._splitter = regex.compile(pattern)
        self._known_pairs: dict[int, bool] = {}
        self._known_pieces: dict[str, bytes] = {}

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        get_cached = self._known_pieces.get
        encode_and_cache = self._learn_piece
        has_newer_unicode = pc.match_substring_regex(
            texts, _NEWER_UNICODE_PATTERN
        ).to_pylist()
        packed = [
            b"".join([get_cached(piece) or encode_and_cache(piece) for piece in pieces])
            for pieces in map(self._split, texts.to_pylist(), has_newer_unicode)
        ]
        return list_array(
            np.frombuffer(b"".join(packed), np.int32),
            np.array([len(ids) // 4 for ids in packed]),
        )

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode a piece from right to left, choosing the longest token compatible with the one after it.

        Each suffix has a unique encoding, so a split position that has failed is never retried.
        """
        chars = piece.decode("latin-1")
        if chars in self._ranks:
            return [self._ranks[chars]]
        # The automaton yields the longest match first at each end position. Reverse so that the dict keeps it.
        longest_by_end = dict(reversed(list(self._automaton.iter(chars))))
        tokens = self._tokens
        suffix_ids = self._shorter
        is_compatible = self._compatible
        ids: list[int] = []
        failed_splits = set()
        end = len(chars)
        token_id = longest_by_end.get(end - 1)
        while end:
            if token_id is None:
                failed_splits.add(end)
                popped_id = ids.pop()
                end = end + len(tokens[popped_id])
                token_id = suffix_ids[popped_id]
            elif (start := end - len(tokens[token_id])) in failed_splits or (
                ids and not is_compatible(token_id, ids[-1])
            ):
                token_id = suffix_ids[token_id]
            else:
                ids.append(token_id)
                end = start
                token_id = longest_by_end.get(start - 1)
        return ids[::-1]

    def spellings(self) -> pa.Array:
        """Return token bytes indexed by id, with null for unused ids."""
        tokens = map(self._tokens.get, range(self._id_limit))
        return pa.array(
            [token and token.encode("latin-1") for token in tokens], pa.binary()
        )

    def _split(self, text: str, has_newer_unicode: bool) -> list[str]:
        """Pre-tokenise ``text``, treating characters unknown to tiktoken as unassigned code points."""
        if not has_newer_unicode:
            return self._splitter.findall(text, concurrent=False)
        masked = regex.sub(_NEWER_UNICODE_PATTERN, _UNICODE_NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in self._splitter.finditer(masked)
        ]

    def _learn_piece(self, piece: str) -> bytes:
        packed = array("i", self.encode_piece(piece.encode())).tobytes()
        if len(self._known_pieces) >= _MAX_CACHE_ENTRIES:
            self._known_pieces.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self._known_pieces[piece] = packed
        return packed

    def _compatible(self, left: int, right: int) -> bool:
        cache_key = left * self._id_limit + right
        is_compatible = self._known_pairs.get(cache_key)
        if is_compatible is None:
            if len(self._known_pairs) >= _MAX_CACHE_ENTRIES:
                self._known_pairs.clear()
            is_compatible = self._known_pairs[cache_key] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing adjacent merges in reverse order."""
        rank_limit = self._id_limit
        while (
            self._ranks.get(self._tokens[left] + self._tokens[right], rank_limit)
            >= rank_limit
        ):
            if left in self._halves and (right not in self._halves or left > right):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                # Ties go to the leftmost merge, so a cross-boundary merge of equal rank would take priority.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: str) -> tuple[int, int]:
        """Return the two token ids that remain after applying all lower-rank merges to the bytes of ``token``."""
        parts = list(token)
        token_rank = self._ranks[token]
        while len(parts) > 2:
            rank, index = min(
                (self._ranks.get(parts[i] + parts[i + 1], token_rank), i)
                for i in range(len(parts) - 1)
            )
            if rank >= token_rank:
                raise ValueError(
                    f"token {token_rank} is not a merge of two tokens of lower rank"
                )
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return self._ranks[parts[0]], self._ranks[parts[1]]

    def _longest_proper_suffix(self, token: str) -> int | None:
        suffixes = (token[start:] for start in range(1, len(token)))
        return next(
            (self._ranks[suffix] for suffix in suffixes if suffix in self._ranks), None
        )


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines if line.strip())
        }


@lru_cache(maxsize=2)
def _get_encoder(path: str, pattern: str) -> Encoder:
    return Encoder(read_ranks(path), pattern)


def _decode_token_ids(id_lists: pa.Array, id_to_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(id_to_bytes))), ids, None
    )
    tokens = list_array(
        id_to_bytes.take(ids), pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None)
