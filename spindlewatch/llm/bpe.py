"""Vectorized byte-pair encoding (BPE) and decoding.

The symbols of all distinct words in a batch are stored in one flat array. Each iteration looks up
the rank of every new adjacent pair by binary search over the sorted pair keys, merges each word's
lowest-ranked pair (left to right if it repeats), and removes finished words from the array.

Token ids are stored as a binary column of little-endian unsigned 32-bit integers, the format that
training jobs memory-map. No shuffle is required.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from spindlewatch.llm import ragged
from spindlewatch.llm.batches import SLICE_BYTES, apply_in_slices
from spindlewatch.llm.words import split_on_whitespace

TOKEN_ID = np.dtype("<u4")

# Larger slices are more efficient because repeated words are encoded only once per slice.
ENCODE_BYTES = 2 * SLICE_BYTES

_MERGE_BATCH_SYMBOLS = 1 << 17
_NO_RANK = np.iinfo(np.int32).max

# Normalizers and split pattern for vocabularies that mark word ends and discard whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Printable Latin characters are already normalized and behave the same in all Unicode versions.
_PLAIN_CHUNK = r"^[\x{21}-\x{7E}\x{A1}-\x{17F}]+$"


class MergeTable:
    """BPE merge rules in rank order, given as left, right and merged token ids.

    ``longest`` is an upper bound on the number of symbols in a token.
    """

    def __init__(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, longest: int
    ):
        token_ranks = np.full(np.max([left, right, merged], initial=0) + 1, -1)
        np.maximum.at(token_ranks, merged, np.arange(len(merged)))
        if (
            np.maximum(token_ranks[left], token_ranks[right]) >= np.arange(len(merged))
        ).any():
            raise ValueError("a merge must rank after the merges that make its parts")
        keys = self._key(left, right)
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ranks]
        self.merged = merged.astype(np.int32)
        self.reach = longest + 1

    def apply(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's initial symbols and return the token ids and new word bounds."""
        tokens = np.full(len(symbols), -1, np.int32)
        for start, stop in ragged.chunk_ranges(bounds, _MERGE_BATCH_SYMBOLS):
            span = slice(bounds[start], bounds[stop])
            word_ids = ragged.parent_indices(bounds[start : stop + 1]).astype(np.int32)
            self._merge_in_rounds(
                symbols[span].astype(np.int32), word_ids, tokens[span]
            )
        return tokens[tokens >= 0], ragged.bounds_from_lengths(tokens >= 0)[bounds]

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_ids: np.ndarray, out: np.ndarray
    ) -> None:
        """Apply all merges, writing each token to ``out`` at the position of its first symbol."""
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.full(len(symbols), -1, np.int32)
        while len(symbols):
            bounds = ragged.run_bounds(word_ids)
            ranks[bounds[1:] - 1] = _NO_RANK
            unranked = np.flatnonzero(ranks < 0)
            ranks[unranked] = self._ranks_of(symbols[unranked], symbols[unranked + 1])

            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != _NO_RANK
            finished = np.flatnonzero(~is_active)
            out[positions[finished]] = symbols[finished]

            if np.diff(bounds).max() > 3 * self.reach:
                min_ranks = np.maximum(min_ranks, self._lowest_nearby(ranks))
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero((ranks == min_ranks) & (ranks != _NO_RANK)), ranks
            )
            symbols[merge_idx] = self.merged[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols, word_ids, positions, ranks = (
                a[active_idx] for a in (symbols, word_ids, positions, ranks)
            )

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return the minimum rank in a window of at least the maximum token length on each side.

        A merge outside the window cannot consume a pair's symbols. Very long words can therefore
        merge all local minima at once, producing the same tokens in far fewer iterations.
        """
        block_mins = np.minimum.reduceat(ranks, np.arange(0, len(ranks), self.reach))
        window_mins = sliding_window_view(np.pad(block_mins, 1, "edge"), 3).min(axis=1)
        return np.repeat(window_mins, self.reach)[: len(ranks)]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(self._key(left, right)).dictionary_encode()
        key_idx = ragged.find(self.keys, pairs.dictionary.to_numpy())
        ranks = np.full(len(key_idx), _NO_RANK, np.int32)
        ranks[key_idx >= 0] = self.ranks[key_idx[key_idx >= 0]]
        return ranks[pairs.indices.to_numpy()]

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class Tokenizer:
    """A byte-level BPE tokenizer loaded from the JSON format of the ``tokenizers`` library.

    Token ids and decoded text match that library's output without special-token insertion,
    truncation or padding. Because Unicode versions differ, the library is still used to normalize
    and pre-tokenize text that is not plain Latin.
    """

    def __init__(self, path: str | os.PathLike):
        config = json.loads(Path(path).read_text("utf-8"))
        _check_supported(config)
        model = config["model"]
        characters = _byte_characters()
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], int
        ).reshape(-1, 3)
        self.merges = MergeTable(*merges.T, longest=max(map(len, vocab)))
        self.byte_symbols = np.array([vocab[c] for c in characters], np.int32)
        self.last_byte_symbols = np.array(
            [vocab[c + suffix] for c in characters], np.int32
        )
        self.byte_of = {
            ord(character): byte for byte, character in enumerate(characters)
        }
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}

        steps = config["pre_tokenizer"].get("pretokenizers", [{}])
        self.drops_space = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and steps[0].get("pattern") == {"Regex": _WORD_PATTERN}
            and steps[0].get("behavior") == "Removed"
            and not any(
                step.get("use_regex") or step.get("add_prefix_space") for step in steps
            )
        )
        empty_model = {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        self.splitter = json.dumps(config | empty_model)

        self.decodes_bytes = config["decoder"] is not None
        to_bytes = self._raw_bytes if self.decodes_bytes else str.encode
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.added.items()
        }
        self.size = max(id_to_bytes) + 1
        self.spellings = pa.array(map(id_to_bytes.get, range(self.size)), pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts into a flat array of token ids and per-text bounds."""
        if not self.drops_space:
            return self._encode_pieces(*self._split_any(texts.fill_null("")))
        words = split_on_whitespace(texts, lower=False)
        is_plain = self._is_plain(words.vocabulary)
        parts = [
            self._encode_pieces(*self._split_plain(words.vocabulary.filter(is_plain))),
            self._encode_pieces(*self._split_any(words.vocabulary.filter(~is_plain))),
        ]
        ids = np.concatenate([ids for ids, _ in parts])
        bounds = ragged.bounds_from_lengths(
            np.concatenate([np.diff(bounds) for _, bounds in parts])
        )
        code_map = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return _expand_codes(ids, bounds, code_map[words.codes], words.bounds)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to text, skipping out-of-vocabulary ids."""
        in_vocab = np.append(
            self.spellings.is_valid().to_numpy(zero_copy_only=False), False
        )
        is_known = in_vocab[np.minimum(ids, self.size)]
        tokens = pa.ListArray.from_arrays(
            ragged.bounds_from_lengths(is_known)[bounds],
            self.spellings.take(ids[is_known]),
        )
        texts = pc.binary_join(tokens, pa.scalar(b"" if self.decodes_bytes else b" "))
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _is_plain(self, chunks: pa.Array) -> np.ndarray:
        is_plain = pc.match_substring_regex(chunks.view(pa.string()), _PLAIN_CHUNK)
        for token in self.added:
            is_plain = pc.and_not(is_plain, pc.match_substring(chunks, token))
        return is_plain.to_numpy(zero_copy_only=False)

    def _split_plain(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize plain Latin chunks in one regex pass, returning pieces and chunk bounds."""
        lines = (
            b"\n".join([*chunks.to_numpy(zero_copy_only=False), b""]).decode().lower()
        )
        matches = pa.array(regex.findall(f"{_WORD_PATTERN}|\n", lines), pa.binary())
        is_piece = pc.not_equal(matches, b"\n").to_numpy(zero_copy_only=False)
        bounds = np.append(0, np.cumsum(is_piece)[~is_piece])
        return matches.filter(is_piece), bounds

    def _split_any(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize any text. An added token becomes 0xFF (invalid in UTF-8) plus its id."""
        splitter = tokenizers.Tokenizer.from_str(self.splitter)
        longest_first = sorted(self.added, key=len, reverse=True)
        added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        pieces, bounds = [], [0]
        for chunk in chunks.cast(pa.binary()).to_pylist():
            for part in filter(
                None, added_pattern.split(chunk.decode(errors="replace"))
            ):
                if part in self.added:
                    pieces.append(b"\xff%d" % self.added[part])
                    continue
                normalized = (
                    splitter.normalizer.normalize_str(part)
                    if splitter.normalizer
                    else part
                )
                pre_tokens = splitter.pre_tokenizer.pre_tokenize_str(normalized)
                pieces.extend(self._raw_bytes(piece) for piece, _ in pre_tokens)
            bounds.append(len(pieces))
        return pa.array(pieces, pa.binary()), np.array(bounds)

    def _encode_pieces(
        self, pieces: pa.Array, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded = pieces.dictionary_encode()
        is_added = pc.starts_with(encoded.dictionary, b"\xff")
        data, piece_bounds = ragged.from_binary(
            pc.if_else(is_added, b"?", encoded.dictionary)
        )
        symbols = self.byte_symbols[data]
        last_idx = piece_bounds[1:] - 1
        symbols[last_idx] = self.last_byte_symbols[data[last_idx]]
        symbols[last_idx[is_added.to_numpy(zero_copy_only=False)]] = [
            int(piece[1:]) for piece in encoded.dictionary.filter(is_added).to_pylist()
        ]
        return _expand_codes(
            *self.merges.apply(symbols, piece_bounds),
            encoded.indices.to_numpy(),
            bounds,
        )

    def _raw_bytes(self, token: str) -> bytes:
        return token.translate(self.byte_of).encode("latin-1")


def load_tokenizer(
    name: str = "word_bpe_49k.json", folder: str | None = None
) -> Tokenizer:
    """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(Path(folder or os.environ["TOKENIZER_DIR"], name))


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column.

    Every row is kept and encoded independently, without truncation. Null or empty text yields no
    ids. An existing ``token_ids`` column is replaced and all other columns pass through. Empty
    input produces an empty DataFrame.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids, bounds = tokenizer.encode(texts)
        return ragged.to_binary(ids.astype(TOKEN_ID), bounds)

    return docs.withColumn(
        "token_ids", apply_in_slices(encode, "binary", "text", size=ENCODE_BYTES)
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``. Null or empty ids yield empty text."""

    def decode(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(*ragged.from_binary(token_ids, TOKEN_ID))

    return encoded.withColumn("decoded", apply_in_slices(decode, "string", "token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``decoded``, showing each text as a model sees it.

    Equivalent to :func:`encode_documents` followed by :func:`decode_documents`, in a single UDF.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids, bounds = tokenizer.encode(texts)
        columns = [
            ragged.to_binary(ids.astype(TOKEN_ID), bounds),
            tokenizer.decode(ids, bounds),
        ]
        return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    result = apply_in_slices(
        encode_and_decode, "struct<token_ids: binary, decoded: string>", "text"
    )
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def _expand_codes(
    ids: np.ndarray, id_bounds: np.ndarray, codes: np.ndarray, code_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each dictionary code into its token ids and remap ``code_bounds`` to match."""
    lengths = np.diff(id_bounds)[codes]
    return (
        ids[ragged.ranges(id_bounds[codes], lengths)],
        ragged.bounds_from_lengths(lengths)[code_bounds],
    )


def _drop_overlapping_merges(candidates: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other merge in a run of identical pairs, as in "aaaa".

    A run is skipped unless its first pair is a candidate.
    """
    if not (ranks[candidates] == ranks[candidates - 1]).any():
        return candidates
    runs = ragged.run_bounds(candidates - np.arange(len(candidates)))
    starts = np.repeat(candidates[runs[:-1]], np.diff(runs))
    return candidates[
        ((candidates - starts) & 1 == 0) & (ranks[starts] != ranks[starts - 1])
    ]


def _byte_characters() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, others to U+0100 onward."""
    placeholders = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(placeholders)
        for c in map(chr, range(256))
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE with literal added tokens is supported"
        )
