"""Text encoding with a ``tokenizers`` vocabulary, caching token ids per word when that gives identical results."""

import os
import string
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from wattmart.llm.arrays import lengths_to_offsets
from wattmart.llm.texts import binary_array, to_byte_buffers, split_words

_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PROBE_TEXT = f" It's  the\tRivers, the RIVERS.\r\nDon't {_LETTERS.upper()}!? {_LETTERS}'); 12.5% (of 3,000) é 水 x "
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 200


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A tokenizer that uses an end-of-word suffix, ignores case and whitespace, and splits letters from punctuation
    encodes each word independently of its context. If a probe text confirms this, token ids are cached per word;
    otherwise texts are encoded in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_word = bool(suffix and tokenizer.pre_tokenizer) and all(
            map(_is_bracketed, added_tokens)
        )
        if self.by_word:
            # Plain lowercase words can skip normalization and pre-tokenization, which take half of the encoding time.
            self._model_only = Tokenizer(tokenizer.model)
            self._model_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            self._spelling = {
                ord(char): tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0]
                for char in _LETTERS
            }
            self._final_ids = np.array(
                [
                    n
                    for token, n in tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            )
            probe = pa.array([_PROBE_TEXT])
            self.by_word = (
                self.encode(probe)[0].tobytes() == self._of_texts(probe)[0].as_py()
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            data, offsets = to_byte_buffers(self._of_texts(texts))
            return data.view(np.uint32), offsets // 4
        words = split_words(texts)
        distinct = words.values.dictionary_encode()
        data, offsets = to_byte_buffers(
            self._of_words(distinct.dictionary.cast(pa.string())).take(distinct.indices)
        )
        return data.view(np.uint32), offsets[words.offsets] // 4

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Encode words, looking up an all-letter stem and its trailing punctuation separately."""
        letters = _LETTERS + _LETTERS.upper()
        suffixes = pc.utf8_ltrim(words, letters)
        can_split = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
        stems = pc.if_else(
            can_split, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), words
        )
        ids = self._remembered(
            pa.concat_arrays([stems, pc.if_else(can_split, suffixes, "")])
        )
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _remembered(self, pieces: pa.Array) -> pa.Array:
        """Look up token ids and encode cache misses. A full cache keeps its earliest, hence most common, entries."""
        distinct = pieces.dictionary_encode()
        matches = pc.index_in(self._known, distinct.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            distinct.dictionary.take(misses), f"^[{_LETTERS}]+$"
        ).to_numpy(False)
        plain, other = (
            distinct.dictionary.take(indices)
            for indices in (misses[is_plain], misses[~is_plain])
        )
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._known
        ) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._known_ids, self._of_plain_words(plain), self._of_texts(other)]
        )
        if self._known.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, plain, other]),
                ids,
            )
        return ids.take(cache_indices[distinct.indices.to_numpy()])

    def _of_plain_words(self, words: pa.Array) -> pa.Array:
        lines = (
            " ".join(batch).translate(self._spelling)
            for batch in batched(words.to_numpy(False), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(self._model_only.encode(line).ids for line in lines),
            np.uint32,
        )
        word_ends = np.flatnonzero(np.isin(ids, self._final_ids)) + 1
        return binary_array(ids.view(np.uint8), 4 * np.append(0, word_ends))

    def _of_texts(self, texts: pa.Array) -> pa.Array:
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        return binary_array(
            ids.view(np.uint8),
            4 * lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64)),
        )


def _is_bracketed(token: str) -> bool:
    """Return whether an added token looks like ``<|end|>``, which word and punctuation splitting leave intact."""
    return token[0] in "<[" and len(token.split()) == 1 and any(map(str.isalpha, token))
