"""Text tokenization inside Spark tasks using the ``tokenizers`` library.

Most words in a corpus are duplicates, and a byte-level tokenizer never merges across words. Each
batch of texts is therefore split into words, and each distinct word is tokenized once. This gives
the same ids several times faster. Other tokenizer types fall back to encoding whole texts.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tillsight.llm.tasks import apply_batch_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_BATCH_CHARACTERS = 5 * 2**20
_PLAIN_WORD = r"\A [A-Za-zÀ-ÖØ-öø-ɏ]+\z"
_WORDS_PER_CALL = 64
# A byte-level tokenizer maps bytes that are unprintable in Latin-1 to code points starting at 256.
# A space becomes Ġ.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))
# Lookup tables for the possible leading bytes of UTF-8 whitespace, and for ASCII letters.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """Encodes whole texts as token ids, without added special tokens, padding or truncation.

    ``vocabulary`` is the path to a tokenizer file and defaults to one in ``TOKENIZER_DIR``.
    The file is broadcast, so executors need no local copy, and each Python worker loads it once.
    A special token that appears literally in a text is encoded as that token's id.
    """

    def __init__(self, spark: SparkSession, vocabulary: str | None = None):
        path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        self._worker = spark.sparkContext.broadcast(
            {"definition": path.read_text("utf-8")}
        )

    def encode_each(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Yield each text's token ids as a uint32 array, which is empty for a null text."""
        worker_cache = self._worker.value
        if "loaded" not in worker_cache:
            worker_cache["loaded"] = _LoadedTokenizer(worker_cache["definition"])
        batch, batch_chars = [], 0
        for text in texts:
            batch.append(text or "")
            batch_chars += len(batch[-1]) + 64
            if batch_chars >= _BATCH_CHARACTERS:
                yield from worker_cache["loaded"].encode(batch)
                batch, batch_chars = [], 0
        yield from worker_cache["loaded"].encode(batch)

    def token_count(self) -> Column:
        """Return a column with the number of tokens in ``text``."""
        return apply_batch_udf(
            lambda texts: map(len, self.encode_each(texts)), pa.int64()
        )


class _LoadedTokenizer:
    def __init__(self, definition: str):
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # The system allocator lets Arrow reuse memory that NumPy frees instead of keeping a pool.
        pa.set_memory_pool(pa.system_memory_pool())
        self._whole = Tokenizer.from_str(definition)
        self._whole.no_padding()
        self._whole.no_truncation()
        self._by_word = _has_independent_words(json.loads(definition))
        self._merges_only = Tokenizer(self._whole.model)
        vocabulary = self._whole.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith("Ġ")
            ]
        ] = True

    def encode(self, texts: list[str]) -> Iterable[np.ndarray]:
        if not self._by_word or not any(texts):
            return (
                np.array(ids, np.uint32)
                for ids in _encode_in_batches(self._whole, texts)
            )
        words, first_word_indices = _split_into_words(texts)
        words = words.dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD)
        other_words = words.dictionary.filter(pc.invert(is_plain)).to_pylist()
        plain_ids = self._merged(words.dictionary.filter(is_plain))
        ids_by_word = pa.concat_arrays(
            [
                pa.array(
                    list(_encode_in_batches(self._whole, other_words)), plain_ids.type
                ),
                plain_ids,
            ]
        )
        reorder_indices = pc.rank(is_plain, tiebreaker="first").to_numpy() - 1
        ids = ids_by_word.take(reorder_indices).take(words.indices)
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices[1:]]
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        """Encode plain words. They need no pre-tokenization, so many can share one BPE call."""
        data, offsets = _bytes_and_offsets(words)
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        chunks = (
            byte_level_text[start:end]
            for start, end in pairwise([*offsets[::_WORDS_PER_CALL], len(data)])
        )
        ids = np.fromiter(
            chain.from_iterable(_encode_in_batches(self._merges_only, chunks)),
            np.uint32,
        )
        word_starts = np.flatnonzero(self._opens_word[ids])
        return pa.LargeListArray.from_arrays(np.append(word_starts, len(ids)), ids)


def _encode_in_batches(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> Iterator[list[int]]:
    for batch in batched(texts, 64):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            yield encoding.ids


def _bytes_and_offsets(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _split_into_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, and the index of each text's first word.

    Splits before a space that starts a word, and between a letter and a period, comma or newline.
    """
    data, offsets = _bytes_and_offsets(pa.array(texts, pa.large_string()))
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
    # A trailing space never starts a word, regardless of how the next text begins.
    is_boundary[offsets - 1] = False
    delimiters = np.flatnonzero(
        (data == ord(".")) | (data == ord(",")) | (data == ord("\n"))
    )
    is_boundary[delimiters] = _IS_LETTER[data[delimiters - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, boundaries.searchsorted(offsets[:-1])


def _has_independent_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        # Within a token, only whitespace may precede a space.
        and not any(
            "Ġ" in token.replace("Âł", "").lstrip("ĠĊĉč") for token in model["vocab"]
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(r"[\s.,]|^\w+$", token["content"])
            for token in definition["added_tokens"]
        )
    )
