"""Split batches of texts into words so that each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyflow.llm.arrays import RaggedArray, lengths_to_bounds, mix64

SPACE, NEWLINE = b" \n"
_MAX_WHITESPACE_CODE_POINT = 0x3000


def _whitespace_endings() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    endings = np.zeros((256, 256), bool)
    for character in filter(
        str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
    ):
        *leading_bytes, last_byte = character.encode()
        endings[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return endings


_ENDS_WHITESPACE = _whitespace_endings()


@dataclass(frozen=True)
class Words:
    """Texts as dictionary-encoded words. Concatenating a text's words reproduces the text."""

    distinct: pa.Array
    """The bytes of each distinct word."""
    by_text: RaggedArray
    """For each text, the indices of its words in ``distinct``."""


def split_into_words(texts: RaggedArray, split: bool = True) -> Words:
    """Split texts before each space or newline that follows a non-whitespace character.

    Each word keeps its leading whitespace. If ``split`` is false, each text is a single word.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.bounds] = True
    if split:
        offsets = np.flatnonzero((data[1:] == SPACE) | (data[1:] == NEWLINE)) + 1
        is_boundary[
            offsets[~_ENDS_WHITESPACE[data[offsets - 2], data[offsets - 1]]]
        ] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = RaggedArray(data, bounds).as_binary().dictionary_encode()
    by_text = RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(bounds, texts.bounds)
    )
    return Words(encoded.dictionary, by_text)


def hash_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Compute a 64-bit hash of each word, splitting on ASCII whitespace and lowercasing A-Z.

    Return the hashes grouped by text, and each word's start offset in ``texts.values``.
    """
    data = texts.values
    in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    lowercased = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    word_bytes = RaggedArray(lowercased, lengths_to_bounds(ends - starts))
    byte_hashes = RaggedArray(
        mix64(word_bytes.positions() << 8 | lowercased), word_bytes.bounds
    )
    return (
        RaggedArray(
            mix64(byte_hashes.sums(np.uint64)), np.searchsorted(starts, texts.bounds)
        ),
        starts,
    )
