"""Byte-level BPE encoding and decoding with a given vocabulary.

Each task splits a few megabytes of text into words and deduplicates them. Their symbols are stored
in one flat array, and each merge step is vectorized across all words: pair ranks are looked up by
binary search over the sorted pair keys, and each word's lowest-ranked pair is merged. No shuffle is needed.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    to_binary_array,
    change_mask,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from clickloom.llm.corpus import add_struct_fields, sanitized_text

# The pre-tokenization pattern that byte-level tokenizers use to split text into words before merging.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points added after Unicode 16 that `regex` classifies as letters or numbers but `tokenizers` does not.
_AFTER_UNICODE_16 = (
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F]"
)
# The possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEADS = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")

_NO_MERGE = np.iinfo(np.int32).max
# Larger slices deduplicate more words and so need fewer merges, but a slice uses over 30 times its size in memory.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    longest_token: int
    special_ids: dict[str, int]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or `_NO_MERGE` if the pair has no merge rule."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        key_idx = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[key_idx] == keys, self.pair_ranks[key_idx], _NO_MERGE
        )


def load_vocabulary(
    path: str | None = None, *, match_special: bool = True
) -> Vocabulary:
    """Read a tokenizer file in the JSON format of the `tokenizers` library.

    `path` defaults to $TOKENIZER_DIR/byte_bpe_50k.json. If `match_special` is False, special token
    strings are encoded as ordinary text. Raises ValueError for any tokenizer other than plain
    byte-level BPE.
    """
    tokenizer_path = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    config = json.loads(tokenizer_path.read_text(encoding="utf-8"))
    _validate_tokenizer_config(config)
    vocab = config["model"]["vocab"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    tokens_to_match = {
        token["content"]
        for token in config["added_tokens"]
        if match_special or not token["special"]
    }

    alphabet = _byte_alphabet()
    char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
    id_to_bytes = {
        id_: bytes(char_to_byte[c] for c in token)
        for token, id_ in vocab.items()
        if token not in added_tokens
    }
    id_to_bytes |= {id_: token.encode() for token, id_ in added_tokens.items()}
    vocab_size = max(id_to_bytes) + 1

    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    left, right, merged = (
        np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64)
        .reshape(-1, 3)
        .T
    )
    id_to_merge_rank = np.full(vocab_size, -1)
    id_to_merge_rank[merged] = np.arange(len(pairs))
    if (
        np.maximum(id_to_merge_rank[left], id_to_merge_rank[right])
        >= np.arange(len(pairs))
    ).any():
        raise ValueError(
            "A merge is ranked before the merge that makes one of its parts."
        )
    keys = left * vocab_size + right
    order = np.argsort(keys)
    return Vocabulary(
        tokens=pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(vocab_size)], pa.binary()
        ),
        byte_ids=np.array([vocab[character] for character in alphabet], np.int32),
        pair_keys=np.append(keys[order], vocab_size * vocab_size),
        pair_ranks=np.append(order, _NO_MERGE).astype(np.int32),
        merged_ids=merged.astype(np.int32),
        longest_token=max(map(len, id_to_bytes.values())),
        special_ids={token: added_tokens[token] for token in sorted(tokens_to_match)},
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, with no inserted tokens, truncation or padding. Null or empty text yields an empty list."""

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return _encode(vocabulary, texts)

    return docs.withColumn("token_ids", bpe_encode(sanitized_text()))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, including special tokens, into a `decoded_text` column.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """

    @F.arrow_udf("string")
    def bpe_decode(token_ids: pa.Array) -> pa.Array:
        return _decode(vocabulary, token_ids)

    return rows.withColumn("decoded_text", bpe_decode("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, for round-trip validation."""

    @F.arrow_udf("token_ids array<int>, decoded_text string")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        token_ids = _encode(vocabulary, texts)
        return pa.StructArray.from_arrays(
            [token_ids, _decode(vocabulary, token_ids)], ["token_ids", "decoded_text"]
        )

    return add_struct_fields(docs, bpe_round_trip(sanitized_text()))


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    def encode_slice(text_slice: pa.Array) -> pa.Array:
        chunks, text_offsets = _split_before_spaces(text_slice)
        chunks = chunks.dictionary_encode()
        words, chunk_offsets = _split_words(
            chunks.dictionary.cast(pa.string()).to_pylist(), vocabulary.special_ids
        )
        words = words.dictionary_encode()
        chunk_token_ids = _concat_token_ids(
            _encode_words(vocabulary, words.dictionary).take(words.indices),
            chunk_offsets,
        )
        return _concat_token_ids(chunk_token_ids.take(chunks.indices), text_offsets)

    return map_slices(encode_slice, texts, limit=_SLICE_BYTES)


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces that are not followed by whitespace, where `WORD_PATTERN` always splits.

    The pattern then only needs to run on distinct chunks.
    """
    data, offsets = flatten_bytes(texts)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_positions[~np.isin(data[space_positions + 1], _WHITESPACE_LEADS)]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _split_words(
    chunks: list[str], special_ids: dict[str, int]
) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize chunks into a flat array of words and per-chunk offsets. Each special token is a separate word."""
    joined_text = "".join(chunks)
    split_chunk = pretokenize = _build_pretokenizer(joined_text)
    if special_tokens := sorted(
        (token for token in special_ids if token in joined_text), key=len, reverse=True
    ):
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens))})"
        )

        def split_chunk(chunk: str) -> list[str]:
            parts = special_pattern.split(chunk)
            return [
                word
                for part in parts
                for word in ([part] if part in special_ids else pretokenize(part))
            ]

    words = list(map(split_chunk, chunks))
    return pa.array(chain.from_iterable(words), pa.string()), lengths_to_offsets(
        np.fromiter(map(len, words), np.int64)
    )


def _build_pretokenizer(text: str) -> Callable[[str], list[str]]:
    """Return a `WORD_PATTERN` matcher that follows the Unicode 16 character classes.

    Restricting the classes is slow, so it is only done in the rare case that `text` needs it.
    """
    if not regex.search(_AFTER_UNICODE_16, "".join(set(text))):
        return regex.compile(WORD_PATTERN).findall
    unicode_16_pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{_AFTER_UNICODE_16}]", WORD_PATTERN
    )
    return regex.compile(unicode_16_pattern, regex.VERSION1).findall


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(words)
    symbols = vocabulary.byte_ids[data]
    word_idx = offsets_to_row_indices(offsets).astype(np.int32)
    keep = np.ones(len(symbols), bool)
    for token, id_ in vocabulary.special_ids.items():
        if (special_idx := words.index(token).as_py()) >= 0:
            symbols[offsets[special_idx]] = id_
            keep[offsets[special_idx] + 1 : offsets[special_idx + 1]] = False
    symbols, word_idx = _apply_merges(vocabulary, symbols[keep], word_idx[keep])
    return to_list_array(
        symbols, lengths_to_offsets(np.bincount(word_idx, minlength=len(words)))
    )


def _apply_merges(
    vocabulary: Vocabulary, symbols: np.ndarray, word_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges until no word has a mergeable pair.

    `ranks[i]` is the merge rank of symbols i and i + 1, and is recomputed when either changes.
    """
    finished = [(symbols[:0], word_idx[:0])]
    ranks = np.full(len(symbols), _NO_MERGE, np.int32)
    is_stale = np.ones(len(symbols), bool)
    while len(symbols):
        is_word_start = change_mask(word_idx)
        stale_pairs = np.flatnonzero(
            (is_stale[:-1] | is_stale[1:]) & ~is_word_start[1:]
        )
        ranks[stale_pairs] = vocabulary.rank(
            symbols[stale_pairs], symbols[stale_pairs + 1]
        )
        merge_idx = _select_merge_pairs(ranks, is_word_start, vocabulary.longest_token)

        word_has_merge = np.zeros(word_idx[-1] + 1, bool)
        word_has_merge[word_idx[merge_idx]] = True
        keep = word_has_merge[word_idx]
        finished.append((symbols[~keep], word_idx[~keep]))

        symbols[merge_idx], ranks[merge_idx] = (
            vocabulary.merged_ids[ranks[merge_idx]],
            _NO_MERGE,
        )
        is_stale = np.zeros(len(symbols), bool)
        is_stale[merge_idx], keep[merge_idx + 1] = True, False
        keep = np.flatnonzero(keep)
        symbols = symbols[keep]
        word_idx = word_idx[keep]
        ranks = ranks[keep]
        is_stale = is_stale[keep]
    symbols, word_idx = map(np.concatenate, zip(*finished))
    order = np.argsort(word_idx, kind="stable")
    return symbols[order], word_idx[order]


def _select_merge_pairs(
    ranks: np.ndarray, is_word_start: np.ndarray, max_token_length: int
) -> np.ndarray:
    """Return the positions of the pairs to merge next: those with the lowest rank in their word.

    A merge cannot consume a symbol more than `max_token_length` positions away. Very long words are
    therefore split into blocks of that size, each compared with its two neighbours, so they can be
    merged at many positions in one pass.
    """
    is_block_start = is_word_start.copy()
    is_block_start[::max_token_length] = True
    block_starts = np.flatnonzero(is_block_start)
    block_min = np.minimum.reduceat(ranks, block_starts)
    local_min = block_min.copy()
    continuation_blocks = np.flatnonzero(~is_word_start[block_starts])
    local_min[continuation_blocks] = np.minimum(
        local_min[continuation_blocks], block_min[continuation_blocks - 1]
    )
    local_min[continuation_blocks - 1] = np.minimum(
        local_min[continuation_blocks - 1], block_min[continuation_blocks]
    )
    candidates = np.flatnonzero(
        (ranks == np.repeat(local_min, np.diff(block_starts, append=len(ranks))))
        & (ranks != _NO_MERGE)
    )

    # Pairs overlap in a run of identical symbols. Merge every other pair, and only if the run's first is a candidate.
    run_start = np.maximum.accumulate(
        np.where(change_mask(candidates - np.arange(len(candidates))), candidates, 0)
    )
    run_start_is_first = (run_start == 0) | (ranks[run_start - 1] != ranks[run_start])
    return candidates[run_start_is_first & ((candidates - run_start) % 2 == 0)]


def _concat_token_ids(id_lists: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    return to_list_array(ids, offsets[group_offsets])


def _decode(vocabulary: Vocabulary, token_ids: pa.Array) -> pa.Array:
    def decode_slice(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
        data, token_offsets = flatten_bytes(vocabulary.tokens.take(valid_ids))
        texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return map_slices(decode_slice, token_ids)


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character table of vocabulary files. Visible bytes map to themselves, others to U+0100 up."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pretokenizer.get("type"), pretokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or pretokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(model.get(name) for name in unsupported_options)
        or any(
            t["single_word"] or t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
