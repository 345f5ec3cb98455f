"""Lempel-Ziv phrase fingerprints, whose similarity indicates how well one text would compress another.

Each text is parsed into an LZ78 dictionary, where each phrase is the shortest prefix of the remaining
text not yet in the dictionary. Phrases are hashed into bins and the fingerprint is the minimum hash of
each bin, so two fingerprints estimate the Jaccard similarity of their phrase sets (Raff and
Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance", 2017; Li, Owen
and Zhang, "One Permutation Hashing", 2012). No shuffle is required.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    flatten_bytes,
    to_list_array,
    map_slices,
    offsets_to_row_indices,
)
from clickloom.llm.corpus import sanitized_text
from clickloom.llm.words import Words

NUM_BINS = 128
_EMPTY_BIN = 0
_MAX_BIN_VALUE = np.iinfo(np.int16).max


def add_fingerprints(docs: DataFrame, bins: int = NUM_BINS) -> DataFrame:
    """Add `fingerprint`: each bin's minimum hash reduced to 15 bits, or 0 if the bin is empty.

    The fingerprint is a pure function of the full text. Null or empty text yields only empty bins.
    """

    @F.arrow_udf("array<smallint>")
    def phrase_signatures(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda text_slice: _compute_signatures(text_slice, bins), texts
        )

    return docs.withColumn("fingerprint", phrase_signatures(sanitized_text()))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bins, ignoring bins that are empty in both. Two empty texts score 1."""
    bin_matches = F.array_compact(
        F.zip_with(
            left, right, lambda a, b: F.when(F.greatest(a, b) != _EMPTY_BIN, a == b)
        )
    )
    return F.coalesce(
        F.try_divide(F.size(F.array_remove(bin_matches, False)), F.size(bin_matches)),
        F.lit(1.0),
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as four lowercase hexadecimal digits per bin."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 4, "0")), ""
        )
    )


def lz78_phrases(text: str) -> set[str]:
    """Return the phrases in the text's LZ78 dictionary."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _compute_signatures(texts: pa.Array, bins: int) -> pa.Array:
    dictionaries = pa.array(
        [list(lz78_phrases(text)) for text in texts.to_pylist()], pa.list_(pa.string())
    )
    data, byte_offsets = flatten_bytes(dictionaries.values)
    phrases = Words(
        data, byte_offsets[:-1], byte_offsets[1:], dictionaries.offsets.to_numpy()
    )

    hashes, bin_indices = np.divmod((phrases.hashes() >> 1).view(np.int64), bins)
    sentinel = np.iinfo(np.int64).max
    min_hashes = np.full(len(texts) * bins, sentinel)
    np.minimum.at(
        min_hashes, offsets_to_row_indices(phrases.offsets) * bins + bin_indices, hashes
    )
    signatures = np.where(
        min_hashes == sentinel, _EMPTY_BIN, min_hashes % _MAX_BIN_VALUE + 1
    ).astype(np.int16)
    return to_list_array(signatures, np.arange(len(texts) + 1) * bins)
