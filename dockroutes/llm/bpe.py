"""Encode texts to token ids and decode them back, using a BPE tokenization automaton.

The driver reads and compiles the tokenizer file once and broadcasts the resulting tables, whose
size depends only on the vocabulary. Texts are never shuffled.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.llm import arrays
from dockroutes.llm.automaton import Automaton, compile_merges
from dockroutes.llm.corpus import select_keyed_texts

DEFAULT_FILE = "byte_bpe_50k.json"
BYTES_AT_ONCE = 1 << 20
WORD_CACHE_SIZE = 1 << 18

# The byte-level BPE pre-tokenization pattern, and the bytes that tokenizer files do not remap.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of whitespace characters.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Code points of letters and numbers added after Unicode 16. The ``regex`` package recognises them,
# but the ``tokenizers`` library splits them like punctuation.
POST_UNICODE_16_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def _word_pattern() -> regex.Pattern:
    """Compile ``WORD_PATTERN`` restricted to Unicode 16 letters and numbers, trying ASCII first."""
    excluded = regex.sub(
        r"\s*(\w+)\s*", lambda m: chr(int(m[1], 16)), POST_UNICODE_16_CHARACTERS
    )
    letter = rf"[a-zA-Z[\p{{L}}--[{excluded}]]]"
    number = rf"[0-9[\p{{N}}--[{excluded}]]]"
    return regex.compile(
        WORD_PATTERN.replace(r"\p{L}", letter).replace(r"\p{N}", number), regex.V1
    )


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    for token in config.get("added_tokens", ()):
        unsupported += [
            " " in token["content"],
            *map(token.get, ("single_word", "lstrip", "rstrip")),
        ]
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported):
        raise ValueError(
            "Only plain byte-level BPE is supported, without normalizers or affixes"
        )


@lru_cache(maxsize=2)
def compile_file(path: str) -> tuple[tuple, list[bytes], dict[str, int]]:
    """Compile a ``tokenizers`` file into automaton tables, token bytes by id and added tokens."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    _require_plain_byte_bpe(config)
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in PRINTABLE), start=256)
    )

    def to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    added_tokens = {
        token["content"]: token["id"] for token in config.get("added_tokens", ())
    }
    vocab = {
        to_bytes(t): i
        for t, i in config["model"]["vocab"].items()
        if t not in added_tokens
    }
    merges = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    automaton = compile_merges(
        [(to_bytes(left), to_bytes(right)) for left, right in merges], vocab
    )
    id_to_token = {i: t for t, i in vocab.items()} | {
        i: t.encode() for t, i in added_tokens.items()
    }
    return (
        tuple(automaton),
        [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
        added_tokens,
    )


class Codec:
    """Encodes and decodes batches within one task."""

    def __init__(
        self, tables: tuple, labels: list[bytes], added_tokens: dict[str, int]
    ) -> None:
        automaton = Automaton(*tables)

        def encode_word(word: str) -> bytes:
            ids = (
                [added_tokens[word]]
                if word in added_tokens
                else automaton.encode(word.encode())
            )
            return array("i", ids).tobytes()

        self._labels = pa.array([*labels, b""], pa.binary())
        self._added = added_tokens
        self._words = _word_pattern().findall
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._split_added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first))})"
        ).split
        self._encode_word = lru_cache(WORD_CACHE_SIZE)(encode_word)
        self.token_bytes = np.array(list(map(len, labels)), np.int32)

    def _split(self, text: str) -> list[str]:
        if not self._added:
            return self._words(text)
        parts = self._split_added(text)
        return [
            *chain(
                *(
                    [part] if part in self._added else self._words(part)
                    for part in parts
                )
            )
        ]

    def _encode_stretches(self, spans: pa.Array, space_prefixed: bool) -> pa.Array:
        """Encode each span. Spans starting at a word's leading space are split in a single pass."""
        data, bounds = arrays.text_bytes(spans)
        texts = [data.tobytes()] if space_prefixed else spans.to_pylist()
        words = chain.from_iterable(self._split(text.decode()) for text in texts)
        ids = np.frombuffer(b"".join(map(self._encode_word, words)), np.int32)
        return arrays.list_array(ids, np.searchsorted(self.byte_bounds(ids), bounds))

    def byte_bounds(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte offsets of consecutive tokens in their decoded text."""
        return arrays.lengths_to_offsets(self.token_bytes[ids])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as a list of token ids.

        A space followed by non-whitespace always starts a word. Texts are split into spans at those
        positions and deduplicated, so each distinct span is pre-tokenized and encoded only once.
        """
        data, bounds = arrays.text_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        is_prefix_space = np.zeros(len(data) + 1, bool)
        is_prefix_space[
            spaces[
                ~np.isin(data[spaces + 1], WHITESPACE_LEAD_BYTES)
                & ~is_boundary[spaces + 1]
            ]
        ] = True
        span_bounds = np.flatnonzero(is_prefix_space | is_boundary)
        spans = arrays.binary_array(data, span_bounds).dictionary_encode()
        dict_indices = spans.indices.to_numpy()
        has_prefix_space = np.zeros(len(spans.dictionary), bool)
        has_prefix_space[dict_indices] = is_prefix_space[span_bounds[:-1]]

        encoded = pa.concat_arrays(
            self._encode_stretches(
                spans.dictionary.filter(has_prefix_space == prefixed), prefixed
            )
            for prefixed in (False, True)
        )
        inverse_order = np.argsort(np.argsort(has_prefix_space, kind="stable"))
        ids, id_bounds = arrays.list_values(encoded.take(inverse_order[dict_indices]))
        return arrays.list_array(ids, id_bounds[np.searchsorted(span_bounds, bounds)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        unknown_id = len(self._labels) - 1
        labels = self._labels.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, label_bounds = arrays.text_bytes(labels)
        decoded_bytes = arrays.binary_array(data, label_bounds[bounds])
        try:
            return decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in decoded_bytes.to_pylist()]
            )


def shared_codec(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Callable[[], Codec]:
    """Broadcast the compiled tokenizer and return a :class:`Codec` factory for use in tasks.

    Only the driver reads the file, which defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        compile_file(str(tokenizer_file))
    )
    return lambda: Codec(*tokenizer_broadcast.value)


def encode(
    docs: DataFrame, tokenizer_file: str | None = None, *, round_trip: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, plus ``decoded`` text if ``round_trip``.

    No tokens are added, and no truncation or padding is applied. Special tokens in the text map to
    their ids. Null or empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD.
    """
    create_codec = shared_codec(docs.sparkSession, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = create_codec()
        for batch in arrays.split_batches(batches, BYTES_AT_ONCE):
            ids = codec.encode(batch["text"])
            decoded = {"decoded": codec.decode(ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    texts = select_keyed_texts(docs).select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, ids array<int>"
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded string" if round_trip else schema
    )


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from ``ids``, keeping special tokens.

    Null lists, null ids and unknown ids decode to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    create_codec = shared_codec(encoded.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = create_codec()
        for batch in filter(len, batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    id_lists = encoded.select(F.col("doc_id").cast("long"), "ids")
    return id_lists.mapInArrow(decode_batches, "doc_id long, text string")
