"""Exact byte-pair encoding in linear time, and decoding.

The usual encoder applies merges one by one.  This one walks the word with the
longest token that fits, found by an Aho-Corasick automaton, and accepts it
only if the pair-compatibility table allows it after the token before; else it
takes the next shorter token or steps back.  Each position is given up once at
most, so the time is linear, and the tokens are those that the merges give.
Decoding cuts token texts out of one string by an offset table.

Defined cases: a null text counts as empty and has no tokens; special tokens'
strings in a text become those tokens; texts of any length are encoded whole;
repeated rows are encoded alike; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# Stands for WORD_END inside words; byte symbols never include it.
END = "\n"
# What the tokenizer's patterns call white space, which differs from str.split() in U+001C to U+001F.
SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]+")
# Words and texts kept per Python worker; the memory is cleared when full.
MEMO_WORDS = 300_000
# Characters of text in one Arrow batch that a task returns.
BATCH_CHARS = 2_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts by a lower-casing byte-level BPE vocabulary with word ends."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.pattern = model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.vocab = model["model"]["vocab"]
        self.merges = model["model"]["merges"]
        self.memo: dict[str, list[int]] = {}
        self.compatible: dict[int, bool] = {}  # by the first token's id times 2**32, plus the second's

    def __getstate__(self) -> dict:
        """Only the vocabulary travels to the workers; each builds its own tables once."""
        return {k: self.__dict__[k] for k in ("special", "pattern", "vocab", "merges")} | {"memo": {}, "compatible": {}}

    @cached_property
    def parts(self) -> dict[int, tuple[int, int]]:
        """The two tokens that each merged token is made of."""
        return {self.vocab[a + b]: (self.vocab[a], self.vocab[b]) for a, b in self.merges}

    @cached_property
    def ranks(self) -> dict[tuple[int, int], int]:
        return {(self.vocab[a], self.vocab[b]): n for n, (a, b) in enumerate(self.merges)}

    @cached_property
    def spelled(self) -> dict[str, int]:
        return {t.removesuffix(WORD_END) + END if t.endswith(WORD_END) else t: i for t, i in self.vocab.items()}

    @cached_property
    def lengths(self) -> dict[int, int]:
        return {i: len(t) for t, i in self.spelled.items()}

    @cached_property
    def shorter(self) -> dict[int, int | None]:
        """For each token, the next shorter one that starts it."""
        starts = self.spelled
        return {i: next((starts[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in starts), None) for t, i in starts.items()}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for t, i in self.spelled.items():
            automaton.add_word(t, i)
        automaton.make_automaton()
        return automaton

    @cached_property
    def symbols(self) -> dict[int, str]:
        return dict(enumerate(byte_symbols()))

    @cached_property
    def words(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def special_texts(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stood at one end of ``token`` while it was merged, with the merge that ended each."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            until = self.ranks[self.parts[token]]
            token = self.parts[token][side]

    def may_follow(self, a: int, b: int) -> bool:
        """Whether the merges leave ``a`` and ``b`` apart when they meet.

        They don't if some merge joins their inner ends while both ends still
        exist.  Of equal merges the left one comes first.
        """
        if len(self.compatible) >= 4 * MEMO_WORDS:
            self.compatible.clear()
        ranks, firsts = self.ranks, self.edge(b, 0)
        apart = True
        for x, x_until in self.edge(a, 1):
            for y, y_until in firsts:
                rank = ranks.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    apart = False
        self.compatible[a << 32 | b] = apart
        return apart

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one word, given in byte symbols with ``END`` at its end."""
        compatible, lengths, shorter, longest = self.compatible, self.lengths, self.shorter, self.automaton.iter_long
        size = len(word)
        open_ends = bytearray(b"\x01") * (size + 1)
        open_ends[size - 1] = 0  # the word's end belongs to its last symbol
        tokens: list[int] = []
        at, token = 0, next(longest(word, 0))[1]
        while at < size:
            end = at + lengths[token]
            fits = open_ends[end]
            if fits and tokens:
                pair = tokens[-1] << 32 | token
                fits = compatible[pair] if pair in compatible else self.may_follow(tokens[-1], token)
            if fits:
                tokens.append(token)
                at = end
                if at < size:
                    token = next(longest(word, at))[1]
            elif shorter[token] is not None:
                token = shorter[token]
            else:
                open_ends[at] = 0
                token = tokens.pop()
                at -= lengths[token]
        return tokens

    def encode_piece(self, piece: str) -> list[int]:
        """Tokens of a piece of text without white space, remembered up to a bound."""
        if len(self.memo) >= MEMO_WORDS:
            self.memo.clear()
        if piece.isalpha():
            words = [piece]
        else:
            words = self.words.findall(piece)
        if words == [piece]:
            known = piece if piece.isascii() and piece.isprintable() else piece.encode("utf-8").decode("latin-1").translate(self.symbols)
            tokens = self.encode_word(known + END)
        else:
            tokens = [t for word in words for t in self.memo.get(word) or self.encode_piece(word)]
        self.memo[piece] = tokens
        return tokens

    def encode(self, text: str) -> list[int]:
        tokens: list[int] = []
        memo = self.memo
        for part in self.special_texts.split(text):
            if part in self.special:
                tokens.append(self.special[part])
                continue
            for piece in SPACE.split(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()):
                tokens += memo[piece] if piece in memo else self.encode_piece(piece)
        return tokens


class Decoder:
    """Token texts by id, joined by spaces, as vocabularies without a decoder of their own give them."""

    def __init__(self, vocab: dict[str, int]):
        texts = {i: t for t, i in vocab.items()}
        self.offsets = [0]
        for i in range(max(texts, default=-1) + 1):
            self.offsets.append(self.offsets[-1] + len(texts.get(i, "")))
        self.texts = "".join(texts.get(i, "") for i in range(len(self.offsets) - 1))

    @cached_property
    def cut(self) -> list[str]:
        return [self.texts[a:b] for a, b in zip(self.offsets, self.offsets[1:])]

    def decode(self, tokens: list[int]) -> str:
        return " ".join(map(self.cut.__getitem__, tokens))


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's text; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def _slices(batch: pa.RecordBatch, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose sizes add up to about ``BATCH_CHARS``."""
    start = total = 0
    for n, size in enumerate(sizes):
        total += size
        if total >= BATCH_CHARS:
            yield batch.slice(start, n + 1 - start)
            start, total = n + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def _as_lists(tokens: pa.ListArray) -> list[list[int]]:
    values = tokens.flatten().to_numpy().tolist()  # of this slice only
    ends = (tokens.offsets.to_numpy() - tokens.offsets[0].as_py()).tolist()
    return [values[a:b] for a, b in zip(ends, ends[1:])]


def _as_array(tokens: list[list[int]]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, tokens)])
    values = np.fromiter(chain.from_iterable(tokens), np.int32, ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``tokens``, an array of token ids."""
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(vocabulary))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, pa.compute.utf8_length(batch["text"]).to_pylist()):
                tokens = [encoder.value.encode(t) for t in part["text"].to_pylist()]
                yield pa.record_batch([part["doc_id"], _as_array(tokens)], ["doc_id", "tokens"])

    schema = T.StructType([rows.schema["doc_id"], T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (``doc_id, tokens``) with the text that the tokens stand for, as ``decoded``."""
    model = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    decoder = encoded.sparkSession.sparkContext.broadcast(Decoder(model["model"]["vocab"] | special))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, [6 * (n or 0) for n in pa.compute.list_value_length(batch["tokens"]).to_pylist()]):
                texts = [decoder.value.decode(t) for t in _as_lists(part["tokens"])]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], ["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of the token ids and of the decoded text."""
    decoded = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again, reported as digests."""
    return token_digests(read_table(spark, data_dir, "documents"), read_vocabulary())
