"""Lookup tables and pre-tokenization rules loaded from a byte-level BPE tokenizer file."""

import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from nightmart.llm.arrays import TokenizedTexts, split_words, unpack_rows

# A symbol is a byte, a byte plus WORD_END if it ends a word, or ADDED plus an added token's index.
WORD_END, ADDED = 256, 512
NO_MERGE = np.iinfo(np.int32).max

# Normalizer and pre-tokenizer settings of tokenizers that lowercase text and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Cyrillic, common punctuation and Han: same casing and categories in all Unicode versions.
_STABLE_TEXT_PATTERN = (
    r"^[!-~\x{A1}-\x{24F}\x{400}-\x{45F}\x{2010}-\x{2027}\x{4E00}-\x{9FA5}]*$"
)


def default_tokenizer_file() -> Path:
    """Return the path of the 49,408-token word vocabulary in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"


def _build_byte_decoder() -> dict[int, int]:
    """Map code points to bytes. Printable bytes encode as themselves, the rest from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=256)
    )


class Vocabulary:
    """A ``tokenizer.json`` vocabulary, loaded once on the driver and shipped to the executors."""

    def __init__(self, path: str | os.PathLike | None = None):
        config = json.loads(
            Path(path or default_tokenizer_file()).read_text(encoding="utf-8")
        )
        _validate_tokenizer(config)
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_to_id = model["vocab"] | added_tokens
        self.size = max(token_to_id.values()) + 1
        self._byte_of = _build_byte_decoder()
        self._suffix = model["end_of_word_suffix"] or ""

        byte_encoder = {
            byte: chr(code_point) for code_point, byte in self._byte_of.items()
        }
        byte_symbols = [byte_encoder[byte] for byte in range(256)]
        symbols = [
            *byte_symbols,
            *(char + self._suffix for char in byte_symbols),
            *added_tokens,
        ]
        self.symbol_ids = np.array(
            [token_to_id[symbol] for symbol in symbols], np.int32
        )

        self.occurs_inside_token = np.zeros((len(symbols), len(symbols)), bool)
        token_symbols = (
            self._symbols_of(token)
            for token in model["vocab"].keys() - added_tokens.keys()
        )
        for pair in {pair for token in token_symbols for pair in zip(token, token[1:])}:
            self.occurs_inside_token[pair] = True

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges]
        )
        self.merged_ids = np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        )

        self.decodes_bytes = config["decoder"] is not None
        token_bytes = [b""] * self.size
        for token, token_id in token_to_id.items():
            is_byte_level = self.decodes_bytes and token not in added_tokens
            token_bytes[token_id] = (
                self._bytes_of(token) if is_byte_level else token.encode()
            )
        self.spellings = pa.array(token_bytes, pa.binary())

        self._added = list(added_tokens)
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = regex.compile(
            "(" + ("|".join(map(regex.escape, longest_first)) or "(?!)") + ")"
        )
        self._folds_words = (config["normalizer"] or {}).get(
            "normalizers"
        ) == _NORMALIZERS and (
            config["pre_tokenizer"].get("pretokenizers") == _PRE_TOKENIZERS
        )
        empty_model_overrides = {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._preparation = Tokenizer.from_str(
            json.dumps(config | empty_model_overrides)
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token IDs, or `NO_MERGE`."""
        indices = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (indices & NO_MERGE).astype(np.int32).reshape(left.shape)

    def rank_table(self) -> dict[int, int]:
        """Return merge ranks keyed by ``left << 32 | right``, for single-pair lookups."""
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def chunks(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into dictionary-encoded chunks that can be pre-tokenized independently."""
        if self._folds_words:
            return split_words(texts)
        return TokenizedTexts(
            np.arange(len(texts)), np.arange(len(texts) + 1), texts.fill_null("")
        )

    def symbols(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalize and pre-tokenize chunks into symbols, word offsets and per-word chunk indices."""
        is_stable = np.zeros(len(chunks), bool)
        if self._folds_words:
            is_stable = np.asarray(
                pc.match_substring_regex(chunks, _STABLE_TEXT_PATTERN)
            )
            for token in self._added:
                is_stable = is_stable & ~np.asarray(pc.match_substring(chunks, token))
        stable_indices = np.flatnonzero(is_stable)
        fallback_indices = np.flatnonzero(~is_stable)
        stable_words, stable_word_chunks = _normalize_and_split(
            chunks.take(stable_indices)
        )
        fallback_words = [
            (word, added_index, chunk_index)
            for chunk_index, chunk in zip(
                fallback_indices, chunks.take(fallback_indices).to_pylist()
            )
            for word, added_index in self._words_of(chunk)
        ]
        words, added_indices, word_chunks = (
            zip(*fallback_words) if fallback_words else ((), (), ())
        )

        data, offsets = unpack_rows(
            pa.concat_arrays([pa.array(words, pa.binary()), stable_words])
        )
        symbols = data.astype(np.int16)
        if self._suffix:
            symbols[offsets[1:] - 1] += WORD_END
        added_indices = np.array(added_indices, np.int16)
        symbols[offsets[: len(added_indices)][added_indices >= 0]] = (
            ADDED + added_indices[added_indices >= 0]
        )
        return (
            symbols,
            offsets,
            np.concatenate(
                (np.array(word_chunks, int), stable_indices[stable_word_chunks])
            ),
        )

    def _words_of(self, chunk: str) -> list[tuple[bytes, int]]:
        """Return (bytes, -1) for each word and (placeholder byte, index) for each added token."""
        normalizer = self._preparation.normalizer
        pre_tokenizer = self._preparation.pre_tokenizer
        words = []
        for position, part in enumerate(self._added_pattern.split(chunk)):
            if position % 2:
                words.append((b"\0", self._added.index(part)))
            elif part:
                normalized = normalizer.normalize_str(part) if normalizer else part
                words += [
                    (self._bytes_of(word), -1)
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _bytes_of(self, token: str) -> bytes:
        return token.translate(self._byte_of).encode("latin-1")

    def _symbols_of(self, token: str) -> list[int]:
        stem = token.removesuffix(self._suffix) or token
        symbols = list(self._bytes_of(stem))
        if stem != token:
            symbols[-1] += WORD_END
        return symbols


def _normalize_and_split(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase and split Unicode-stable chunks in one pass; return words and their chunk indices."""
    text = " ".join(chunks.to_numpy(zero_copy_only=False)).lower()
    words = pa.array(regex.findall(_WORD_PATTERN, text), pa.string()).cast(pa.binary())
    # The words cover everything but the spaces, so a word's offset identifies its chunk.
    space_offsets = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == ord(" "))
    return words, np.searchsorted(
        space_offsets - np.arange(len(space_offsets)),
        unpack_rows(words)[1][:-1],
        "right",
    )


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_token_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    )
    if (
        model["type"] != "BPE"
        or any(model.get(name) for name in unsupported_options)
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        or any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_token_flags
        )
        or any(
            regex.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
