"""Word tokenization into ID arrays, and 64-bit hashing of word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ASCII_SEPARATORS = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
_CJK_CHARACTER_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. Text i has word IDs `ids[offsets[i]:offsets[i + 1]]`, which index `hashes`."""

    ids: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric words. Each Chinese or Japanese character is a separate word."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts),
        rf"({_CJK_CHARACTER_PATTERN})|[^\x00-\x7f\pL\pN\pM]",
        r" \1 ",
    )
    delimited_texts = [
        text.translate(_ASCII_SEPARATORS)
        for text in lowercased.cast(pa.binary()).to_pylist()
    ]
    return _dictionary_encode_words(
        pa.array(delimited_texts, pa.binary()).view(pa.string())
    )


def split_words_and_punctuation(texts: pa.Array) -> TokenizedTexts:
    """Split texts like `split_words`, but preserve case and treat each run of punctuation or symbols as a word."""
    return _dictionary_encode_words(
        pc.replace_substring_regex(
            texts, rf"{_CJK_CHARACTER_PATTERN}|[^\pL\pN\pM\s]+", r" \0 "
        )
    )


def extended(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine n-gram hashes with next-word hashes into (n+1)-gram hashes, using the SplitMix64 mixing steps."""
    mixed = ngram_hashes.view(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    ) + word_hashes.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every n-gram of `length` words, indexed by start position."""
    ngram_hashes = word_hashes
    for position in range(1, length):
        ngram_hashes = extended(ngram_hashes[:-1], word_hashes[position:])
    return ngram_hashes


def _dictionary_encode_words(delimited_texts: pa.Array) -> TokenizedTexts:
    trimmed = pc.ascii_trim_whitespace(delimited_texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        words.offsets.to_numpy().astype(np.int64),
        hashes.view(np.int64),
    )
