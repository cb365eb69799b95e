"""Tokenize text for the kernel into lowercase words, stripped of punctuation and symbols."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import to_list_array

# A fast prefilter and the exact pattern for four or more spaced-out letters, as in "i d i o t".
_SPACED_OUT_PREFILTER = r" \pL \pL \pL"
_SPACED_OUT = re.compile(r"\b[^\W\d_](?: [^\W\d_]){3,}\b")
_PADDING = r"[^\pL\pN\pM]+"
MAX_WORD_LENGTH = 40
# Extend the split point by up to 20 letters to avoid splitting mid-word.
_LONG_TOKEN_PATTERN = (
    rf"[^\x20\x09-\x0D]{{{MAX_WORD_LENGTH}}}" + r"[A-Za-z\x{C0}-\x{1FFF}]{0,20}"
)
MIN_SUBWORD_LENGTH = 4


def split_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the vocabulary of ``texts``, and each text as a list of indices into it.

    Punctuation may obfuscate one word or join several, so "block-head" yields both "blockhead" and
    its sufficiently long subwords. Spaced-out letters are joined. Long tokens are split into
    several words rather than truncated. Null texts have no words.
    """
    texts = texts.fill_null("")
    is_spaced = pc.match_substring_regex(texts, _SPACED_OUT_PREFILTER)
    collapsed = [
        _SPACED_OUT.sub(lambda match: match[0].replace(" ", ""), text)
        for text in texts.filter(is_spaced).to_pylist()
    ]
    texts = pc.replace_with_mask(texts, is_spaced, pa.array(collapsed, texts.type))
    tokens = pc.ascii_split_whitespace(texts)
    if pc.any(pc.greater(pc.binary_length(tokens.values), MAX_WORD_LENGTH)).as_py():
        tokens = pc.ascii_split_whitespace(
            pc.replace_substring_regex(texts, _LONG_TOKEN_PATTERN, r"\0 ")
        )
    encoded = tokens.values.dictionary_encode()
    words = pc.utf8_lower(encoded.dictionary)
    has_separators = pc.invert(pc.utf8_is_alnum(words))
    space_delimited = pc.replace_substring_regex(
        words.filter(has_separators), _PADDING, " "
    )
    words = pc.replace_with_mask(
        words, has_separators, pc.replace_substring(space_delimited, " ", "")
    )
    subwords = pc.split_pattern(space_delimited, " ")
    parent_ids = (
        pc.indices_nonzero(has_separators)
        .cast(pa.int64())
        .take(subwords.value_parent_indices())
    )
    token_ids = type(tokens).from_arrays(tokens.offsets, encoded.indices)
    return _add_subwords(words, token_ids, subwords.flatten(), parent_ids)


def split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the alphanumeric fragments of ``texts`` in order, with their source text indices."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.values.dictionary_encode()
    fragments = pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), _PADDING)
    fragments = fragments.take(encoded.indices)
    text_indices = tokens.value_parent_indices().take(fragments.value_parent_indices())
    is_nonempty = pc.not_equal(fragments.values, "")
    return (
        fragments.values.filter(is_nonempty),
        text_indices.filter(is_nonempty).to_numpy(),
    )


def _add_subwords(
    words: pa.Array, token_ids: pa.ListArray, subwords: pa.Array, parent_ids: pa.Array
) -> tuple[pa.Array, pa.ListArray]:
    """Add sufficiently long ``subwords`` to the vocabulary and wherever their parent words occur."""
    is_long_enough = pc.greater_equal(pc.utf8_length(subwords), MIN_SUBWORD_LENGTH)
    is_subword = pc.and_(is_long_enough, pc.not_equal(subwords, words.take(parent_ids)))
    subwords = subwords.filter(is_subword)
    parent_ids = parent_ids.filter(is_subword).to_numpy()
    subword_counts = np.bincount(parent_ids, minlength=len(words))
    flat_ids = token_ids.values.to_numpy()
    offsets = token_ids.offsets.to_numpy()
    parent_positions = np.flatnonzero((subword_counts > 0)[flat_ids])
    subword_ids = to_list_array(
        len(words) + np.arange(len(subwords)), subword_counts
    ).take(flat_ids[parent_positions])
    insert_positions = parent_positions[subword_ids.value_parent_indices().to_numpy()]
    lengths = np.diff(offsets + np.searchsorted(insert_positions, offsets))
    all_token_ids = to_list_array(
        np.insert(flat_ids, insert_positions, subword_ids.flatten().to_numpy()), lengths
    )
    return pa.concat_arrays([words, subwords]), all_token_ids
